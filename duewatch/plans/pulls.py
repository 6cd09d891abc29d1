"""Plans for validating, analyzing and syncing raw API pages from the accounting source."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from duewatch.jobs import snapshot as snapshot_jobs
from duewatch.jobs import sync
from duewatch.operators import movements, pulls, sync_report
from duewatch.plans.inputs import (
    DEFAULT_RULE,
    resolve_output_folder,
    read_rosters,
    read_titled_pages,
)
from duewatch.rules import OverdueRule
from duewatch.sinks.tables import JdbcTable
from duewatch.sources.paged import PageSource
from duewatch.sources.tables import read_table, read_tables
from duewatch.workspace import materialize, run_concurrently


def sync_delinquency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Write each company's snapshot from its raw API pages and upsert its roster flags."""
    tables = read_tables(spark, data_dir, "api_pages", "rosters", "roster_responses")
    return sync.sync_delinquency(
        *tables, resolve_output_folder(spark, output), database
    )


def sync_from_source(
    spark: SparkSession,
    data_dir: str,
    source: PageSource,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Run an end-to-end sync: fetch from a paginated source, write snapshots and upsert flags."""
    tables = read_tables(spark, data_dir, "rosters", "roster_responses")
    output = resolve_output_folder(spark, output)
    pulled_at = datetime.combine(rule.as_of, time(), UTC)
    return sync.sync_from_source(source, *tables, output, rule, pulled_at, database)


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's sync outcome and counts as a dry run, without writing output."""
    (pages_df, scans_df), rosters_df = run_concurrently(
        spark,
        lambda: _read_and_validate_pages(spark, data_dir),
        lambda: materialize(read_rosters(spark, data_dir), "rosters"),
    )
    titled_pages_df = read_titled_pages(spark, data_dir, rosters_df)
    outcomes_df = materialize(
        sync_report.compute_company_outcomes(scans_df, rosters_df), "outcomes"
    )
    synced_pages_df = pulls.filter_pages_by_pulls(
        pages_df, sync_report.get_synced_pulls(outcomes_df)
    )
    return sync_report.build_sync_run_report(
        synced_pages_df, scans_df, titled_pages_df, outcomes_df
    )


def snapshot_from_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored snapshot using each company's latest complete pull."""
    pages_df = read_table(spark, data_dir, "api_pages")
    snapshot_df = snapshot_jobs.store_snapshot_from_pages(
        pages_df, resolve_output_folder(spark, output)
    )
    return snapshot_df.drop("extra_fields")


def validate_pulls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each paginated scan completed, and store failures with their responses."""
    pages_df = read_table(spark, data_dir, "api_pages")
    output = resolve_output_folder(spark, output)
    scans_df = snapshot_jobs.store_scans(pages_df, output)
    snapshot_jobs.report_failed_scans(pages_df, scans_df, output)
    return scans_df


def scan_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw items from every complete scan of the receivables endpoint."""
    return pulls.scan_receivables(*_read_and_validate_pages(spark, data_dir))


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customers from every complete scan of the people endpoint."""
    return pulls.scan_customers(*_read_and_validate_pages(spark, data_dir))


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the source's observed fields and JSON types, and when each appeared."""
    return pulls.detect_schema_drift(*_read_and_validate_pages(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue receivables added, removed or changed between consecutive pulls."""
    return movements.diff_snapshots(*_read_and_validate_pages(spark, data_dir))


def recovery_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much overdue debt in each aging bucket is recovered by the next pull."""
    return movements.compute_recovery_by_age(*_read_and_validate_pages(spark, data_dir))


def snapshot_freshness(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Report the age of each company's latest complete pull and the failed pull count since."""
    _, scans_df = _read_and_validate_pages(spark, data_dir)
    return sync_report.compute_snapshot_freshness(scans_df, rule.as_of)


def _read_and_validate_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages_df = read_table(spark, data_dir, "api_pages")
    return pages_df, materialize(pulls.validate_pulls(pages_df), "scans")
