"""Overdue debt reports: balances by customer, aging and cumulative totals.

The reports are defined on the snapshot, duplicates included, but never materialize its rows. They
pre-aggregate debts per customer before joining the customer records, so a hot key, such as a
walk-in customer with a third of the ledger, enters the join as a single row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.dates import age_in_days
from duewatch.functions.money import safe_ratio, total
from duewatch.functions.text import clean_name
from duewatch.operators.joins import skew_join
from duewatch.operators.snapshot import COMPANY_KEY, is_due
from duewatch.rules import OverdueRule

# Inclusive upper bound, in days, of each aging bucket except the last.
AGING_LIMITS = (30, 60, 90)

_COUNT_COLUMNS = ("receivables", "unknown_unpaid")
_SUM_COLUMNS = {"billed": "Total", "paid": "Pago", "unpaid": "Nao_Pago"}


def snapshot_totals(
    debts: DataFrame,
    customers: DataFrame,
    by_debt: Sequence[Column | str] = (),
    by_customer: Sequence[Column | str] = (),
    scope: Sequence[str] = COMPANY_KEY,
) -> DataFrame:
    """Compute snapshot totals grouped by `Cliente_ID` and the given debt and customer columns.

    `debts` holds typed receivables and `customers` holds raw customer records. As in a left join,
    a debt is counted once per matching record, or once if there is no match.
    """
    debt_totals = debts.groupBy(*scope, "Cliente_ID", *by_debt).agg(
        F.count("*").alias("receivables"),
        *(total(column).alias(name) for name, column in _SUM_COLUMNS.items()),
        F.count_if(F.col("Nao_Pago").isNull()).alias("unknown_unpaid"),
        F.min("Data_Vencimento").alias("oldest_due"),
    )
    joined = with_record_count(debt_totals, customers, by_customer, scope)
    scaled_cols = {
        name: F.col(name) * F.col("records")
        for name in (*_COUNT_COLUMNS, *_SUM_COLUMNS)
    }
    return joined.withColumns(scaled_cols).drop("records")


def with_record_count(
    debts: DataFrame,
    customers: DataFrame,
    by_customer: Sequence[Column | str] = (),
    scope: Sequence[str] = COMPANY_KEY,
) -> DataFrame:
    """Add `records`, the number of snapshot rows a debt fans out to per `by_customer` value."""
    record_counts = customers.groupBy(
        *scope, F.col("uuid").alias("Cliente_ID"), *by_customer
    ).agg(F.count("*").alias("records"))
    return skew_join(debts, record_counts, [*scope, "Cliente_ID"], "left").fillna(
        {"records": 1}
    )


def outstanding_by_customer(debts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return outstanding balances by customer id and raw customer name."""
    totals = snapshot_totals(
        debts, customers, by_customer=[F.col("nome").alias("Nome")]
    )
    return totals.select(
        "company_id",
        "Cliente_ID",
        "Nome",
        "receivables",
        *_SUM_COLUMNS,
        "unknown_unpaid",
        "oldest_due",
    )


def debt_by_name(debts: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum debt by trimmed name, merging same-name customers and excluding debt with no name."""
    totals = snapshot_totals(
        debts, customers, by_customer=[clean_name("nome").alias("Nome")]
    )
    return (
        totals.filter(F.col("Nome").isNotNull())
        .groupBy("company_id", "Nome")
        .agg(
            F.sum("receivables").alias("receivables"),
            total("unpaid").alias("unpaid"),
            F.min("oldest_due").alias("oldest_due"),
        )
    )


def aging_buckets(debts: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Sum debt by company and aging bucket, with a subtotal for inactive customers."""
    bucket = aging_bucket(age_in_days("Data_Vencimento", as_of)).alias("bucket")
    return (
        snapshot_totals(debts, customers, [bucket], ["ativo"])
        .groupBy("company_id", "bucket")
        .agg(
            F.sum("receivables").alias("receivables"),
            F.count_distinct("Cliente_ID").alias("customers"),
            total("unpaid").alias("unpaid"),
            total(F.when(~F.col("ativo"), F.col("unpaid"))).alias("unpaid_inactive"),
        )
    )


def aging_bucket(age: Column) -> Column:
    """Return the bucket label for an age in days, such as `31-60`."""
    lower_bounds = (0, *(limit + 1 for limit in AGING_LIMITS))
    bounded_labels = (
        F.when(age <= end, f"{start}-{end}")
        for start, end in zip(lower_bounds, AGING_LIMITS)
    )
    return F.coalesce(*bounded_labels, F.lit(f"{lower_bounds[-1]}+"))


def top_debtors(name_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each company's top debtors from `debt_by_name`, with their share of positive balances.

    Spark applies the limit on `place` before the shuffle, so no task sorts a whole company.
    """
    debtors = name_totals.filter(F.col("unpaid") > 0).select(
        "company_id", "Nome", "unpaid"
    )
    company_totals = debtors.groupBy("company_id").agg(F.sum("unpaid").alias("owed"))
    rank_window = Window.partitionBy("company_id").orderBy(F.desc("unpaid"), "Nome")
    top_ranked = debtors.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_ranked.join(company_totals, "company_id").select(
        "company_id",
        "place",
        "Nome",
        "unpaid",
        safe_ratio(F.col("unpaid"), F.col("owed")).alias("share"),
        safe_ratio(F.sum("unpaid").over(rank_window), F.col("owed")).alias(
            "cumulative_share"
        ),
    )


def overdue_rollup(debts: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up debt by company, due year and due month, with subtotals and a grand total."""
    due_date = F.col("Data_Vencimento")
    period_cols = [
        F.year(due_date).alias("due_year"),
        F.month(due_date).alias("due_month"),
    ]
    # A rollup of empty input has no rows; this placeholder keeps the grand total in that case.
    placeholder = debts.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(0).alias("receivables")
    )
    levels = F.lit(["month", "year", "company", "all"])
    measures = {
        "receivables": F.sum("receivables"),
        "customers": F.count_distinct("company_id", "Cliente_ID"),
        **{name: total(name) for name in _SUM_COLUMNS},
    }
    return (
        snapshot_totals(debts, customers, period_cols)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("company_id", "due_year", "due_month")
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .filter((F.col("receivables") > 0) | (F.col("level") == "all"))
        .select("level", "company_id", "due_year", "due_month", *measures)
    )


def delinquency_rate_by_month(
    latest_receivables: DataFrame, rule: OverdueRule
) -> DataFrame:
    """Compute the overdue share of each month's billing and the running overdue balance."""
    is_overdue = F.col("Status") == rule.status
    monthly_totals = (
        latest_receivables.filter(is_due(rule))
        .groupBy("company_id", F.trunc("Data_Vencimento", "month").alias("due_month"))
        .agg(
            F.count("*").alias("receivables"),
            total("Total").alias("billed"),
            F.count_if(is_overdue).alias("overdue_receivables"),
            total(F.when(is_overdue, F.col("Nao_Pago"))).alias("overdue_unpaid"),
        )
    )
    running_window = Window.partitionBy("company_id").orderBy("due_month")
    return monthly_totals.withColumns(
        {
            "rate": safe_ratio(F.col("overdue_unpaid"), F.col("billed")),
            "running_unpaid": F.sum("overdue_unpaid").over(running_window),
        }
    )
