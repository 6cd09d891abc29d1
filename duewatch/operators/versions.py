"""Deduplicate receivables that were exported more than once, keeping the latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.snapshot import cast_receivables

RECEIVABLE_KEY = ("company_id", "ID")
# Order by modification time. The other columns break ties, so input order never affects the result.
VERSION_ORDER = (
    "Data_Alteracao",
    "Nao_Pago",
    "Pago",
    "Total",
    "Data_Vencimento",
    "Status",
    "Cliente_ID",
)


def build_version_struct(*extra_columns: str) -> Column:
    """Build a struct that orders the versions of a typed receivable, with nulls sorting first."""
    return F.struct(*VERSION_ORDER, *extra_columns)


def get_latest_versions(typed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each receivable, with `extra_columns` and `rows_seen`."""
    latest_df = typed_df.groupBy(*RECEIVABLE_KEY).agg(
        F.max(build_version_struct(*extra_columns)).alias("newest"),
        F.count("*").alias("rows_seen"),
    )
    return latest_df.select(*RECEIVABLE_KEY, "newest.*", "rows_seen")


def deduplicate_receivables(receivables: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate raw receivables of any status to one typed row each, to avoid double counting."""
    return get_latest_versions(cast_receivables(receivables), *extra_columns).select(
        *RECEIVABLE_KEY,
        "Status",
        "Total",
        "Pago",
        "Nao_Pago",
        "Data_Vencimento",
        "Data_Alteracao",
        "Cliente_ID",
        *extra_columns,
        "rows_seen",
    )
