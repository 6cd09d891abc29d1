"""Jobs that persist the overdue snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.dates import DateFormats
from duewatch.functions.money import total_or_zero, total
from duewatch.operators import pulls
from duewatch.operators.pulls import PULL_KEY
from duewatch.operators.snapshot import (
    AMOUNT_COLUMNS,
    ensure_column,
    overdue_snapshot,
    split_by_uuid_validity,
)
from duewatch.rules import OverdueRule
from duewatch.sinks.tables import JdbcTable, replace_table
from duewatch.workspace import materialize, run_concurrently

_STORED_SCANS_SCHEMA = (
    "company_id bigint, pulled_at timestamp, endpoint string, outcome string, stop_page bigint, "
    "items bigint, pull_complete boolean, landed struct<n: bigint, sum: bigint>"
)


def store_overdue_snapshot(
    receivables: DataFrame,
    people: DataFrame,
    output: str,
    rule: OverdueRule,
    date_formats: DateFormats = (),
) -> DataFrame:
    """Overwrite `<output>/snapshot` with the snapshot of an export, regardless of its schema."""
    snapshot = overdue_snapshot(receivables, people, rule, date_formats)
    return replace_table(snapshot, f"{output}/snapshot")


def store_scans(pages: DataFrame, output: str) -> DataFrame:
    """Overwrite `<output>/scans` with the validation result of every landed scan.

    Landed pages are immutable, so a pull's stored result is reused without reparsing its response
    bodies until one of its pages is added or expired.
    """
    spark = pages.sparkSession
    target = f"{output}/scans"
    page_checksum = F.sum(F.hash("endpoint", "page_no", "http_status").cast("bigint"))
    checksums = pages.groupBy(*PULL_KEY).agg(
        F.struct(F.count("*").alias("n"), page_checksum.alias("sum"))
    )
    checksums = checksums.toDF(*PULL_KEY, "landed")
    if not (Folder(spark, target) / "_SUCCESS").exists():
        return replace_table(
            pulls.validate_pulls(pages).join(checksums, PULL_KEY), target
        ).drop("landed")
    stored_scans = spark.read.schema(_STORED_SCANS_SCHEMA).parquet(target)
    unchanged_scans = materialize(
        stored_scans.join(checksums, checksums.columns, "left_semi"), "settled"
    )
    changed_pulls = materialize(
        checksums.join(unchanged_scans, PULL_KEY, "left_anti"), "unsettled"
    )
    new_scans = pulls.validate_pulls(
        pulls.filter_pages_by_pulls(pages, changed_pulls)
    ).join(changed_pulls, PULL_KEY)
    return replace_table(new_scans.unionByName(unchanged_scans), target).drop("landed")


def report_failed_scans(pages: DataFrame, scans: DataFrame, output: str) -> DataFrame:
    """Replace `<output>/failed_scans` with the page and the response that ended each."""
    return replace_table(pulls.failed_scans(pages, scans), f"{output}/failed_scans")


def store_snapshot_from_pages(pages: DataFrame, output: str) -> DataFrame:
    """Overwrite `<output>/snapshot` with the snapshot of each company's latest complete pull."""
    scans = store_scans(pages, output)
    latest_scans = pulls.get_latest_complete_scans(scans)
    _, snapshot = run_concurrently(
        pages.sparkSession,
        lambda: report_failed_scans(pages, scans, output),
        lambda: replace_table(
            pulls.build_snapshot_from_pages(pages, latest_scans), f"{output}/snapshot"
        ),
    )
    return snapshot


def write_snapshot(
    snapshot: DataFrame, target: str | JdbcTable, quarantine: str
) -> DataFrame:
    """Overwrite a table whose ids must be UUIDs, and return control totals read back from it.

    Rows with invalid ids overwrite the `quarantine` table instead of failing the load.
    """
    valid_rows, invalid_rows = split_by_uuid_validity(materialize(snapshot, "snapshot"))
    stored, rejected = run_concurrently(
        snapshot.sparkSession,
        lambda: replace_table(valid_rows, target),
        lambda: replace_table(invalid_rows, quarantine),
    )
    amount_columns = [name for name in AMOUNT_COLUMNS if name in stored.columns]
    stored_totals = (
        ensure_column(stored, "Cliente_ID")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("stored"),
            F.count_distinct("Cliente_ID").alias("customers"),
            *(total(name).alias(name) for name in amount_columns),
        )
    )
    rejected_counts = rejected.groupBy("company_id").agg(F.count("*").alias("rejected"))
    return stored_totals.join(rejected_counts, "company_id", "full").select(
        "company_id",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("stored", "rejected", "customers")
        ),
        *(total_or_zero(name).alias(name) for name in amount_columns),
    )
