"""Jobs that sync each company's roster with its overdue debt."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.properties import ADD_FLAG_REQUEST
from duewatch.jobs.snapshot import report_failed_scans, store_scans
from duewatch.operators import reconcile, roster
from duewatch.operators.pulls import (
    PULL_KEY,
    scan_customers,
    build_snapshot_from_pages,
    validate_pulls,
)
from duewatch.operators.snapshot import ensure_column
from duewatch.operators.sync_report import (
    SYNCED,
    compute_company_outcomes,
    get_synced_pulls,
    with_name_totals,
)
from duewatch.rules import OverdueRule
from duewatch.sinks.company_store import CompanyStore
from duewatch.sinks.outbox import enqueue_messages
from duewatch.sinks.tables import JdbcTable, replace_table
from duewatch.sources.paged import PageSource, fetch_pull
from duewatch.workspace import materialize, run_concurrently


class RosterStore:
    """Storage for roster `metadata` and `pages` under `<output>`."""

    def __init__(self, spark: SparkSession, output: str):
        self.metadata = CompanyStore(Folder(spark, output) / "roster_metadata")
        self.pages = CompanyStore(Folder(spark, output) / "roster_pages")

    def upsert(
        self,
        titled_pages: DataFrame,
        plan: DataFrame,
        usable_rosters: DataFrame,
        batch_no: int | None = None,
        announce: Callable[[], object] = lambda: None,
    ) -> DataFrame:
        """Apply a plan to `usable_rosters` and return their pages. Other rosters are unchanged.

        The `announce` callback runs while the rows are staged, and they are committed only after
        it succeeds.
        """
        pages, *_ = run_concurrently(
            titled_pages.sparkSession,
            lambda: self.pages.stage(
                reconcile.upsert_roster(titled_pages, plan, usable_rosters), batch_no
            ),
            lambda: self.metadata.stage(add_flag_to_metadata(usable_rosters), batch_no),
            announce,
        )
        run_concurrently(
            titled_pages.sparkSession,
            lambda: self.pages.commit(usable_rosters, batch_no),
            lambda: self.metadata.commit(usable_rosters, batch_no),
        )
        return pages


def get_snapshot_store(spark: SparkSession, output: str) -> CompanyStore:
    """Return the snapshot store under `<output>`, which syncs and refreshes overwrite per company."""
    return CompanyStore(Folder(spark, output) / "snapshots")


def add_flag_to_metadata(rosters: DataFrame) -> DataFrame:
    """Return roster metadata with the flag property and, if it is new, the `request` to add it."""
    metadata = rosters.select("company_id", "roster_id", "properties", "title_override")
    request = F.when(F.col("flag_added"), ADD_FLAG_REQUEST)
    return roster.ensure_flag_property(metadata).withColumn("request", request)


def enqueue_requests(requests: DataFrame, output: str) -> DataFrame:
    """Append roster requests, tagged with their `run`, to `<output>/outbox`, skipping duplicates.

    Flag updates are enqueued again for each run, while create requests are deduplicated across runs.
    """
    run = F.when(F.col("action") == reconcile.UPDATE, F.col("run")).alias("run")
    return enqueue_messages(
        requests,
        f"{output}/outbox",
        reconcile.NAME_KEY,
        F.struct("page_id", "body", run),
    )


def reconcile_roster(
    debtors: DataFrame, rosters: DataFrame, responses: DataFrame, output: str, run: str
) -> DataFrame:
    """Flag the `debtors` and unflag all other names in every roster, and return the stored pages.

    Rosters without a title property are skipped and listed in `<output>/unusable_rosters`.
    """
    detected_rosters = materialize(
        roster.detect_title_property(rosters, responses), "rosters"
    )
    unusable_rosters = detected_rosters.filter("title_property IS NULL").select(
        "company_id", "properties_seen"
    )
    usable_rosters = roster.filter_usable_rosters(detected_rosters).withColumn(
        "run", F.lit(run)
    )
    titled_pages, _ = run_concurrently(
        rosters.sparkSession,
        lambda: _extract_page_titles(responses, usable_rosters),
        lambda: replace_table(unusable_rosters, f"{output}/unusable_rosters"),
    )
    _, pages = _update_rosters(debtors, titled_pages, usable_rosters, output)
    return pages


def sync_delinquency(
    pages: DataFrame,
    rosters: DataFrame,
    responses: DataFrame,
    output: str,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Run the end-to-end sync from landed pages to stored snapshots, rosters and requests.

    Only companies with a usable roster and a complete pull are synced. The others are listed with
    the reason in `<output>/left_out`, and their stored data is unchanged. If `database` is given,
    that table is overwritten with every company's current snapshot before any roster is updated.
    Returns the plan.
    """
    spark = pages.sparkSession
    scans, detected_rosters = run_concurrently(
        spark,
        lambda: store_scans(pages, output),
        lambda: materialize(
            roster.detect_title_property(rosters, responses), "rosters"
        ),
    )
    plan, _ = _run_sync(pages, scans, detected_rosters, responses, output, database)
    return plan


def sync_from_source(
    source: PageSource,
    rosters: DataFrame,
    responses: DataFrame,
    output: str,
    rule: OverdueRule,
    pulled_at: datetime,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Fetch a pull for each company with a usable roster, and sync it like `sync_delinquency`.

    A non-200 response is recorded in `<output>/failed_scans` and leaves its company unchanged.
    Returns the plan with the customer count, receivable count and unpaid total for each name.
    """
    detected_rosters = materialize(
        roster.detect_title_property(rosters, responses), "rosters"
    )
    pages = fetch_pull(
        roster.filter_usable_rosters(detected_rosters), source, rule, pulled_at
    )
    scans = replace_table(validate_pulls(pages), f"{output}/scans")
    plan, snapshot = _run_sync(
        pages, scans, detected_rosters, responses, output, database
    )
    return with_name_totals(plan, scan_customers(pages, scans), snapshot)


def _run_sync(
    pages: DataFrame,
    scans: DataFrame,
    detected_rosters: DataFrame,
    responses: DataFrame,
    output: str,
    database: JdbcTable | None,
) -> tuple[DataFrame, DataFrame]:
    """Run the sync, and return the applied plan and the snapshot rows it was derived from."""
    spark = pages.sparkSession
    snapshot_store = get_snapshot_store(spark, output)
    outcomes = materialize(
        compute_company_outcomes(scans, detected_rosters), "outcomes"
    )
    synced_pulls = get_synced_pulls(outcomes)
    synced_scans = scans.join(synced_pulls, PULL_KEY, "left_semi")
    run_id = F.unix_micros("pulled_at").cast("string")
    usable_rosters = detected_rosters.join(synced_pulls, "company_id").withColumn(
        "run", run_id
    )
    skipped_companies = outcomes.filter(F.col("outcome") != SYNCED).select(
        "company_id", "outcome"
    )
    snapshot, titled_pages, *_ = run_concurrently(
        spark,
        lambda: snapshot_store.replace(
            synced_pulls, build_snapshot_from_pages(pages, synced_scans)
        ),
        lambda: _extract_page_titles(responses, usable_rosters),
        lambda: replace_table(skipped_companies, f"{output}/left_out"),
        lambda: report_failed_scans(pages, scans, output),
    )
    if database:
        current_snapshot = snapshot_store.read() or snapshot
        replace_table(
            current_snapshot.withColumn("extra_fields", F.to_json("extra_fields")),
            database,
        )
    debtors = reconcile.drop_blank_names(reconcile.get_distinct_names(snapshot))
    plan, _ = _update_rosters(debtors, titled_pages, usable_rosters, output)
    return plan, snapshot


def _extract_page_titles(responses: DataFrame, usable_rosters: DataFrame) -> DataFrame:
    return materialize(
        roster.extract_titles(roster.roster_pages(responses), usable_rosters), "titles"
    )


def _update_rosters(
    debtors: DataFrame, titled_pages: DataFrame, usable_rosters: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Plan the upsert, enqueue its requests and store the rosters; return the plan and the pages.

    Requests are committed first, so a crash cannot leave a stored page without its create request.
    """
    store = RosterStore(titled_pages.sparkSession, output)
    if (stored_pages := store.pages.read()) is not None:
        titled_pages = reconcile.with_created_pages(
            titled_pages, ensure_column(stored_pages, "run"), debtors, usable_rosters
        )
    plan = materialize(
        reconcile.plan_upsert(debtors, titled_pages, usable_rosters), "plan"
    )

    def enqueue_planned_requests() -> None:
        enqueue_requests(reconcile.build_requests(plan, usable_rosters, "run"), output)

    return plan, store.upsert(
        titled_pages, plan, usable_rosters, announce=enqueue_planned_requests
    )
