"""Jobs that store the daily debtor sheet and publish tables for collectors and dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.money import AMOUNT_TYPE
from duewatch.operators import dimensions
from duewatch.operators.sheets import ABSENT, classify_debtors
from duewatch.sinks.tables import replace_table
from duewatch.workspace import materialize, run_concurrently


def file_sheet(
    today_df: DataFrame, history_df: DataFrame, target_path: str, sheet_no: int
) -> DataFrame:
    """Write the history plus today's `debt_by_name` as sheet `sheet_no`; return classified debtors.

    `target_path` has one partition per sheet and may be the source of `history_df`. Earlier sheets
    are backfilled only if missing, and a rerun with the same number overwrites only that partition.
    """
    target_dir = Folder(history_df.sparkSession, target_path)
    classified_df = materialize(
        classify_debtors(today_df, history_df, sheet_no), "verified"
    )
    backfill_df = history_df.filter(
        ~F.col("snapshot_no").isin(
            sheet_no, *target_dir.partition_values("snapshot_no")
        )
    )
    writer = backfill_df.hint("rebalance", "snapshot_no").write.partitionBy(
        "snapshot_no"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        target_path
    )
    sheet_df = classified_df.filter(F.col("state") != ABSENT).select(
        "company_id",
        F.col("Nome").alias("nome"),
        F.col("unpaid").try_cast(AMOUNT_TYPE).alias("saldo"),
    )
    replace_table(sheet_df, (target_dir / f"snapshot_no={sheet_no}").path)
    return classified_df


def publish_dashboard(
    debts_df: DataFrame, customers_df: DataFrame, output_dir: str
) -> DataFrame:
    """Replace `<output>/fact_overdue` and `dim_customer`, and return each member's totals.

    Nothing is published unless every fact leads to exactly one member.
    """
    known_members_df = dimensions.customer_members(customers_df)
    facts_df = materialize(
        dimensions.assign_members(debts_df, known_members_df), "facts"
    )
    members_df = materialize(
        dimensions.with_unknown_members(known_members_df, facts_df), "members"
    )
    violation = dimensions.find_integrity_violations(facts_df, members_df).first()
    if violation:
        raise ValueError(
            f"facts must lead to exactly one customer member, but found {violation}"
        )
    published_dfs = run_concurrently(
        debts_df.sparkSession,
        lambda: replace_table(facts_df, f"{output_dir}/fact_overdue"),
        lambda: replace_table(members_df, f"{output_dir}/dim_customer"),
    )
    return dimensions.member_totals(*published_dfs)
