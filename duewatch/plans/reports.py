"""Overdue debt and margin reports for the finance team's dashboard."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.jobs.collections import publish_dashboard
from duewatch.operators import debt, estimates, margins
from duewatch.operators.snapshot import is_overdue
from duewatch.operators.versions import deduplicate_receivables
from duewatch.plans.inputs import (
    DEFAULT_RULE,
    resolve_output_folder,
    read_customers,
    read_debts,
    read_ledger,
)
from duewatch.rules import OverdueRule
from duewatch.sources.tables import read_table


def dashboard_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish the overdue debt fact table and customer dimension; return totals per customer."""
    latest_df = deduplicate_receivables(read_table(spark, data_dir, "receivables"))
    debts_df = latest_df.filter(is_overdue(rule)).drop("rows_seen")
    return publish_dashboard(
        debts_df, read_customers(spark, data_dir), resolve_output_folder(spark, output)
    )


def outstanding_by_customer(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the outstanding overdue balance for each customer."""
    return debt.outstanding_by_customer(*read_ledger(spark, data_dir, rule))


def aging_buckets(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate each company's overdue debt by aging bucket."""
    return debt.aging_buckets(*read_ledger(spark, data_dir, rule), rule.as_of)


def top_debtors(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return each company's ten largest debtors and their share of its overdue debt."""
    return debt.top_debtors(debt.debt_by_name(*read_ledger(spark, data_dir, rule)))


def overdue_rollup(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Roll up overdue amounts by company, due year and month, with subtotals and a grand total."""
    return debt.overdue_rollup(*read_ledger(spark, data_dir, rule))


def delinquency_rate_by_month(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the overdue share of each month's billing and the running overdue balance."""
    latest_df = deduplicate_receivables(read_table(spark, data_dir, "receivables"))
    return debt.delinquency_rate_by_month(latest_df, rule)


def approx_distinct_debtors(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Estimate the distinct count of overdue customers, per due month and cumulatively."""
    return estimates.approx_distinct_debtors(read_debts(spark, data_dir, rule))


def approx_overdue_percentiles(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Compute approximate percentiles of overdue debt amount and age for each company."""
    return estimates.approx_overdue_percentiles(
        read_debts(spark, data_dir, rule), rule.as_of
    )


def refund_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and margins net of refunds by category and month from the refund workbook."""
    return margins.compute_refund_margins(
        read_table(spark, data_dir, "refund_workbook")
    )


def reinvestment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by profit the categories whose margin is at least their company's overall margin."""
    return margins.find_reinvestment_candidates(
        read_table(spark, data_dir, "refund_workbook")
    )
