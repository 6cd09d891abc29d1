"""Cleaning, overdue snapshot and data quality plans for the exported ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.dates import DAY_FIRST_FORMATS, DateFormats
from duewatch.jobs import snapshot as jobs
from duewatch.operators import quality, snapshot, versions
from duewatch.operators.snapshot import AMOUNT_COLUMNS, DATE_COLUMNS, TIMESTAMP_COLUMNS
from duewatch.plans.inputs import (
    DEFAULT_RULE,
    resolve_output_folder,
    read_debts,
    read_ledger,
)
from duewatch.rules import OverdueRule
from duewatch.sinks.tables import JdbcTable
from duewatch.sources.tables import read_table, read_tables


def overdue_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
    date_formats: DateFormats = (),
) -> DataFrame:
    """Overwrite the snapshot table of overdue receivables joined to their customers."""
    tables = read_tables(spark, data_dir, "receivables", "people")
    return jobs.store_overdue_snapshot(
        *tables, resolve_output_folder(spark, output), rule, date_formats
    )


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Write the snapshot to a table with UUID columns and return control totals read back from it.

    The target is `database` if provided, otherwise a folder under `output`.
    """
    output = resolve_output_folder(spark, output)
    snapshot_df = snapshot.overdue_snapshot(
        *read_tables(spark, data_dir, "receivables", "people"), rule
    )
    return jobs.write_snapshot(
        snapshot_df, database or f"{output}/snapshot", f"{output}/quarantine"
    )


def filter_overdue(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the receivables that are overdue within the reporting window."""
    return read_debts(spark, data_dir, rule).select(
        "company_id", "ID", "Data_Vencimento"
    )


def flatten_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each receivable's nested customer into ID and name columns."""
    flattened_df = snapshot.flatten_customer(read_table(spark, data_dir, "receivables"))
    return flattened_df.select(
        "company_id", F.col("id").alias("ID"), "cliente_id", "cliente_nome"
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each receivable's billed, paid and unpaid amounts to decimals."""
    typed_df = snapshot.cast_receivables(read_table(spark, data_dir, "receivables"))
    return typed_df.select("company_id", "ID", *AMOUNT_COLUMNS)


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each receivable's due date and its creation and modification timestamps."""
    typed_df = snapshot.cast_receivables(read_table(spark, data_dir, "receivables"))
    return typed_df.select("company_id", "ID", *DATE_COLUMNS, *TIMESTAMP_COLUMNS)


def latest_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate receivables, keeping the latest version of each."""
    return versions.deduplicate_receivables(read_table(spark, data_dir, "receivables"))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize roster and customer IDs to the hyphenated UUID format."""
    return quality.normalize_ids(
        *read_tables(spark, data_dir, "rosters", "receivables")
    )


def bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable amounts and dates that cleaning would silently cast to null."""
    return quality.find_unparseable_values(read_table(spark, data_dir, "receivables"))


def unmatched_receivables(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Report overdue debt that matches no named customer, with the reason.

    Such debt never sets a delinquency flag on the roster.
    """
    people_df = read_table(spark, data_dir, "people")
    return quality.find_unmatched_receivables(
        read_debts(spark, data_dir, rule), people_df
    )


def double_counted_debt(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Report where duplicate receivables or customers inflate the snapshot, and by how much."""
    return quality.find_double_counted_debt(*read_ledger(spark, data_dir, rule))


def misdated_overdue_debt(
    spark: SparkSession,
    data_dir: str,
    rule: OverdueRule = DEFAULT_RULE,
    date_formats: DateFormats = DAY_FIRST_FORMATS,
) -> DataFrame:
    """Report overdue debt excluded from the snapshot because its due date cannot be parsed.

    Also shows which rows the fallback `date_formats` would recover.
    """
    receivables_df = read_table(spark, data_dir, "receivables")
    return quality.find_misdated_overdue_debt(receivables_df, rule, date_formats)
