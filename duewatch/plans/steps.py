"""Intermediate results of the snapshot and reconciliation pipelines, for tracing rows by step."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import reconcile, snapshot
from duewatch.operators.reconcile import NAME_KEY
from duewatch.plans.inputs import (
    DEFAULT_RULE,
    read_customers,
    read_debtor_names,
    read_titled_pages,
)
from duewatch.rules import OverdueRule
from duewatch.sources.tables import read_table


def filter_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with the customer profile, including inactive ones."""
    return read_customers(spark, data_dir)


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer columns used by the snapshot, skipping any that are missing."""
    columns = ["company_id", *snapshot.CUSTOMER_FIELDS]
    return snapshot.select_existing(read_customers(spark, data_dir), columns)


def enrich_receivables(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Join raw overdue receivables to their customer records."""
    overdue = snapshot.filter_overdue(read_table(spark, data_dir, "receivables"), rule)
    customers = read_customers(spark, data_dir)
    return snapshot.enrich_receivables(snapshot.flatten_customer(overdue), customers)


def drop_helper_columns(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the join key and the embedded customer name from the enriched receivables."""
    return snapshot.drop_helper_columns(enrich_receivables(spark, data_dir, rule))


def rename_canonical(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the snapshot's canonical column names, leaving amounts and dates unparsed."""
    return snapshot.rename_canonical(drop_helper_columns(spark, data_dir, rule))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all receivables, regardless of status, to the snapshot's column names and types."""
    typed = snapshot.cast_receivables(read_table(spark, data_dir, "receivables"))
    return snapshot.drop_helper_columns(typed)


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed creation and modification timestamps of each receivable."""
    return conform_types(spark, data_dir).select(
        "company_id", "ID", *snapshot.TIMESTAMP_COLUMNS
    )


def distinct_names(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the distinct trimmed names in the snapshot, including blank names."""
    return read_debtor_names(spark, data_dir, rule)


def drop_blank_names(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the non-blank snapshot names, which can be written to a roster."""
    return reconcile.drop_blank_names(distinct_names(spark, data_dir, rule))


def lookup_by_title(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Match each debtor name to a roster page by title, keeping unmatched names."""
    debtors = drop_blank_names(spark, data_dir, rule)
    return reconcile.lookup_by_title(debtors, read_titled_pages(spark, data_dir))


def union_names(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the union of snapshot and roster names."""
    debtors = drop_blank_names(spark, data_dir, rule)
    return reconcile.union_names(debtors, read_titled_pages(spark, data_dir)).select(
        *NAME_KEY
    )
