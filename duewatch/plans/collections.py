"""Entry points for debt collection: the current sheet, the worklist and historical reports."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.jobs.collections import file_sheet
from duewatch.operators import debt, sheets, worklist
from duewatch.operators.reconcile import NAME_KEY
from duewatch.plans.inputs import DEFAULT_RULE, resolve_output_folder, read_ledger
from duewatch.rules import OverdueRule
from duewatch.sinks.tables import replace_table
from duewatch.sources.tables import read_table, read_tables


def verify_debtors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
    sheet_no: int | None = None,
) -> DataFrame:
    """Classify the current debtors against earlier sheets and write them as sheet `sheet_no`.

    `sheet_no` defaults to the input's latest sheet number plus one.
    """
    history = read_table(spark, data_dir, "debtor_history")
    classified_df = file_sheet(
        debt.debt_by_name(*read_ledger(spark, data_dir, rule)),
        history,
        f"{resolve_output_folder(spark, output)}/debtor_history.parquet",
        sheets.get_next_sheet_no(history) if sheet_no is None else sheet_no,
    )
    return classified_df.select(*NAME_KEY, "snapshot_no", "state", "last_listed_no")


def collection_worklist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
) -> DataFrame:
    """Overwrite the worklist with the current debtors, their unpaid totals and applicable notes."""
    notes = read_table(spark, data_dir, "debtor_notes")
    worklist_df = worklist.build_collection_worklist(
        _classify_current_debtors(spark, data_dir, rule), notes, rule.as_of
    )
    return replace_table(
        worklist_df, f"{resolve_output_folder(spark, output)}/worklist"
    )


def preventive_actions(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Recommend each debtor's next collection action and credit terms for new sales."""
    history, notes = read_tables(spark, data_dir, "debtor_history", "debtor_notes")
    return worklist.recommend_preventive_actions(
        _classify_current_debtors(spark, data_dir, rule), history, notes, rule.as_of
    )


def delinquency_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the debtors of each sheet as new, continuing, recurring or absent."""
    lifecycle = sheets.compute_delinquency_lifecycle(
        read_table(spark, data_dir, "debtor_history")
    )
    return lifecycle.select(*NAME_KEY, "snapshot_no", "state")


def carry_over_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which manual notes carry over to the latest sheet and which are cleared."""
    history, notes = read_tables(spark, data_dir, "debtor_history", "debtor_notes")
    return worklist.carry_over_notes(history, notes)


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each debtor's continuous periods of delinquency."""
    return sheets.compute_delinquency_spells(
        read_table(spark, data_dir, "debtor_history")
    )


def balance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each company's overdue balance between consecutive sheets."""
    return sheets.compute_balance_movement(
        read_table(spark, data_dir, "debtor_history")
    )


def debtor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, never-cleared and relapsed debtors by cohort (first sheet) and age."""
    return sheets.compute_debtor_cohorts(read_table(spark, data_dir, "debtor_history"))


def _classify_current_debtors(
    spark: SparkSession, data_dir: str, rule: OverdueRule
) -> DataFrame:
    history = read_table(spark, data_dir, "debtor_history")
    current_debtors = debt.debt_by_name(*read_ledger(spark, data_dir, rule))
    return sheets.classify_debtors(
        current_debtors, history, sheets.get_next_sheet_no(history)
    )
