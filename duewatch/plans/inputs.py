"""Defaults and input readers shared by the entry points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import reconcile, roster, snapshot
from duewatch.rules import OverdueRule
from duewatch.sources.tables import read_table, read_tables
from duewatch.workspace import create_scratch_dir

# Default reporting date, which callers can override. Jobs never read the system clock.
DEFAULT_RULE = OverdueRule(as_of=date(2025, 6, 30))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise create a scratch directory for a dry run."""
    return output or create_scratch_dir(spark, "output")


def read_debts(spark: SparkSession, data_dir: str, rule: OverdueRule) -> DataFrame:
    """Read the overdue receivables, cast to the snapshot's types."""
    return snapshot.get_overdue_debts(read_table(spark, data_dir, "receivables"), rule)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `people` table, filtered to customers."""
    return snapshot.filter_customer_profile(read_table(spark, data_dir, "people"))


def read_ledger(
    spark: SparkSession, data_dir: str, rule: OverdueRule
) -> list[DataFrame]:
    """Read both sides of the snapshot join: debts and customers."""
    return [read_debts(spark, data_dir, rule), read_customers(spark, data_dir)]


def read_debtor_names(
    spark: SparkSession, data_dir: str, rule: OverdueRule
) -> DataFrame:
    """Read the distinct, trimmed debtor names in the snapshot."""
    return reconcile.get_debtor_names(*read_ledger(spark, data_dir, rule))


def read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rosters and detect each one's title property, if any."""
    tables = read_tables(spark, data_dir, "rosters", "roster_responses")
    return roster.detect_title_property(*tables)


def read_titled_pages(
    spark: SparkSession, data_dir: str, rosters: DataFrame | None = None
) -> DataFrame:
    """Read the pages of the usable rosters and extract their titles."""
    pages = roster.roster_pages(read_table(spark, data_dir, "roster_responses"))
    rosters = read_rosters(spark, data_dir) if rosters is None else rosters
    return roster.extract_titles(pages, roster.filter_usable_rosters(rosters))
