"""Entry points for ML risk scoring and debtor segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.models import late_payment, next_sheet, segments
from duewatch.operators.sheets import get_next_sheet_no
from duewatch.plans.inputs import DEFAULT_RULE, read_debts
from duewatch.rules import OverdueRule
from duewatch.sources.tables import read_table


def late_payment_risk(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Score the reporting year's receivables for late payment risk, training on earlier years."""
    receivables = read_table(spark, data_dir, "receivables")
    return late_payment.late_payment_risk(
        receivables, rule, date(rule.as_of.year, 1, 1)
    )


def next_sheet_risk(
    spark: SparkSession, data_dir: str, sheet_no: int | None = None
) -> DataFrame:
    """Predict each known debtor's risk of being on sheet `sheet_no`, training on earlier sheets.

    `sheet_no` defaults to the latest sheet, which backtests the forecast.
    """
    history = read_table(spark, data_dir, "debtor_history")
    target_sheet_no = get_next_sheet_no(history) - 1 if sheet_no is None else sheet_no
    return next_sheet.next_sheet_risk(history, target_sheet_no)


def debtor_segments(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Cluster debtors into four segments by the amount, count and age of overdue receivables."""
    return segments.debtor_segments(read_debts(spark, data_dir, rule), rule.as_of)
