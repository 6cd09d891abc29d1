"""Tests that every batch query expressible in SQL matches its SQL definition."""

import pytest

from duewatch.plans import (
    collections,
    collections_sql,
    ledger,
    ledger_sql,
    pulls,
    pulls_sql,
    reports,
    reports_sql,
    rosters,
    rosters_sql,
    steps,
    steps_sql,
    watcher,
    watcher_sql,
)
from duewatch.sources.tables import SCHEMAS
from duewatch.streaming import results_sql
from tests.helpers import assert_matches_sql, write_tables

SQL_BY_QUERY = {
    ledger.overdue_snapshot: ledger_sql.OVERDUE_SNAPSHOT,
    ledger.write_snapshot: ledger_sql.SNAPSHOT_CONTROL_TOTALS,
    ledger.filter_overdue: ledger_sql.OVERDUE_RECEIVABLES,
    ledger.flatten_customer: ledger_sql.EMBEDDED_CUSTOMERS,
    ledger.clean_amounts: ledger_sql.CLEAN_AMOUNTS,
    ledger.clean_dates: ledger_sql.CLEAN_DATES,
    ledger.latest_receivables: ledger_sql.LATEST_RECEIVABLES,
    ledger.normalize_ids: ledger_sql.NORMALIZED_IDS,
    ledger.bad_value_report: ledger_sql.BAD_VALUES,
    ledger.unmatched_receivables: ledger_sql.UNMATCHED_RECEIVABLES,
    ledger.double_counted_debt: ledger_sql.DOUBLE_COUNTED_DEBT,
    ledger.misdated_overdue_debt: ledger_sql.MISDATED_DEBT,
    pulls.sync_delinquency: pulls_sql.SYNCED_NAMES,
    pulls.sync_run_report: pulls_sql.SYNC_RUN_REPORT,
    pulls.snapshot_from_pages: pulls_sql.LATEST_SNAPSHOTS,
    pulls.validate_pulls: pulls_sql.SCAN_OUTCOMES,
    pulls.scan_receivables: pulls_sql.RECEIVABLE_ITEMS,
    pulls.scan_customers: pulls_sql.CUSTOMER_ITEMS,
    pulls.page_field_drift: pulls_sql.FIELD_DRIFT,
    pulls.snapshot_diff: pulls_sql.PULL_DIFFERENCES,
    pulls.recovery_by_age: pulls_sql.RECOVERY_BY_AGE,
    pulls.snapshot_freshness: pulls_sql.SNAPSHOT_FRESHNESS,
    rosters.reconcile_roster: rosters_sql.RECONCILED_PAGES,
    rosters.upsert_roster: rosters_sql.UPSERT_COUNTS,
    rosters.scan_roster: rosters_sql.ROSTER_PAGES,
    rosters.validate_roster_reads: rosters_sql.ROSTER_READ_OUTCOMES,
    rosters.detect_title_property: rosters_sql.TITLE_PROPERTIES,
    rosters.extract_titles: rosters_sql.PAGE_TITLES,
    rosters.dedupe_first_seen: rosters_sql.DISTINCT_TITLES,
    rosters.ensure_flag_property: rosters_sql.PROPERTIES_WITH_FLAG,
    rosters.flag_delinquents: rosters_sql.DELINQUENCY_FLAGS,
    rosters.plan_upsert: rosters_sql.UPSERT_PLAN,
    rosters.build_payloads: rosters_sql.REQUEST_BODIES,
    rosters.stale_roster_flags: rosters_sql.STALE_FLAGS,
    rosters.namesake_conflicts: rosters_sql.SAME_NAME_CONFLICTS,
    rosters.name_spelling_variants: rosters_sql.SPELLING_VARIANTS,
    rosters.customer_identity_groups: rosters_sql.IDENTITY_GROUPS,
    rosters.split_debtors: rosters_sql.MULTI_ID_DEBTORS,
    watcher.watcher_startup: watcher_sql.STARTUP_CHECK,
    watcher.poll_file_changes: watcher_sql.POLLED_CHANGES,
    watcher.poll_and_refresh: results_sql.POLLED_RUNS,
    watcher.manifest_folders: watcher_sql.MANIFEST_FOLDERS,
    watcher.audit_missing_inputs: watcher_sql.MISSING_INPUTS,
    watcher.fingerprint_files: watcher_sql.FILE_FINGERPRINTS,
    watcher.diff_fingerprints: watcher_sql.FINGERPRINT_DIFF,
    watcher.change_history: watcher_sql.CHANGE_HISTORY,
    watcher.change_digest: watcher_sql.CHANGE_DIGESTS,
    watcher.current_fingerprints: watcher_sql.CURRENT_FINGERPRINTS,
    watcher.file_outages: watcher_sql.FILE_OUTAGES,
    watcher.changes_while_down: watcher_sql.DOWNTIME_CHANGES,
    watcher.debounce_events: watcher_sql.DEBOUNCED_FIRINGS,
    watcher.throttle_events: watcher_sql.THROTTLED_FIRINGS,
    watcher.refresh_latency: watcher_sql.REFRESH_LATENCY,
    watcher.refresh_savings: watcher_sql.REFRESH_SAVINGS,
    watcher.watcher_notifications: watcher_sql.WATCHER_NOTICES,
    collections.verify_debtors: collections_sql.CLASSIFIED_DEBTORS,
    collections.collection_worklist: collections_sql.WORKLIST,
    collections.preventive_actions: collections_sql.PREVENTIVE_ACTIONS,
    collections.delinquency_lifecycle: collections_sql.LIFECYCLE,
    collections.carry_over_notes: collections_sql.CARRIED_NOTES,
    collections.delinquency_spells: collections_sql.SPELLS,
    collections.balance_movement: collections_sql.BALANCE_MOVEMENT,
    collections.debtor_cohorts: collections_sql.COHORTS,
    reports.dashboard_dataset: reports_sql.MEMBER_TOTALS,
    reports.outstanding_by_customer: reports_sql.OUTSTANDING_BY_CUSTOMER,
    reports.aging_buckets: reports_sql.AGING_BUCKETS,
    reports.top_debtors: reports_sql.TOP_DEBTORS,
    reports.overdue_rollup: reports_sql.OVERDUE_ROLLUP,
    reports.delinquency_rate_by_month: reports_sql.MONTHLY_DELINQUENCY_RATES,
    reports.refund_margin_report: reports_sql.REFUND_MARGINS,
    reports.reinvestment_candidates: reports_sql.REINVESTMENT_CANDIDATES,
    steps.filter_customer_profile: ledger_sql.CUSTOMERS,
    steps.select_existing: steps_sql.CUSTOMER_FIELDS,
    steps.enrich_receivables: steps_sql.ENRICHED_RECEIVABLES,
    steps.drop_helper_columns: steps_sql.WITHOUT_HELPER_COLUMNS,
    steps.rename_canonical: steps_sql.UNTYPED_SNAPSHOT,
    steps.conform_types: ledger_sql.TYPED_RECEIVABLES,
    steps.clean_timestamps: steps_sql.CLEAN_TIMESTAMPS,
    steps.distinct_names: rosters_sql.DEBTOR_NAMES,
    steps.drop_blank_names: steps_sql.WRITABLE_NAMES,
    steps.lookup_by_title: steps_sql.DEBTOR_PAGES,
    steps.union_names: steps_sql.KNOWN_NAMES,
}


@pytest.fixture(scope="module")
def folders(odd_dir, sample_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    return {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.mark.parametrize(
    "entry_point", SQL_BY_QUERY, ids=lambda function: function.__name__
)
@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_result_matches_sql_definition(
    spark, folders, side_by_side, request, tables, entry_point
):
    def check(tables, entry_point):
        result = entry_point(spark, folders[tables])
        assert_matches_sql(result, folders[tables], SQL_BY_QUERY[entry_point])

    side_by_side(request, check)
