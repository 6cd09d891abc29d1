"""Approximate aggregates from mergeable sketches, whose size is bounded regardless of row count."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.dates import age_in_days
from duewatch.functions.money import AMOUNT_TYPE

# Theta sketches with 2^14 entries are exact up to that count, with about 0.8% error beyond it.
_THETA_LG_NOM_ENTRIES = 14
# KLL sketches of this size are exact up to that count, with under 0.1% rank error beyond it.
_KLL_K = 4096
# A hot group produces one sketch per input partition. Pre-merging them into this many buckets
# avoids merging a million sketches in a single task.
_MERGE_BUCKETS = 256


def approx_distinct_debtors(debts: DataFrame) -> DataFrame:
    """Estimate distinct debtors across all companies, per due month and cumulatively.

    The ledger is scanned once. The running count merges one sketch per month.
    """
    debtor_key = F.concat_ws("/", "company_id", "Cliente_ID")
    monthly_sketches = (
        debts.filter(F.col("Cliente_ID").isNotNull())
        .groupBy(
            F.trunc("Data_Vencimento", "month").alias("due_month"), _merge_bucket()
        )
        .agg(
            F.count("*").alias("receivables"),
            F.theta_sketch_agg(debtor_key, _THETA_LG_NOM_ENTRIES).alias("sketch"),
        )
        .groupBy("due_month")
        .agg(
            F.sum("receivables").alias("receivables"),
            F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    running_sketch = F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).over(
        Window.orderBy("due_month")
    )
    return monthly_sketches.select(
        "due_month",
        "receivables",
        F.theta_sketch_estimate("sketch").alias("debtors"),
        F.theta_sketch_estimate(running_sketch).alias("debtors_to_date"),
    )


def approx_overdue_percentiles(
    debts: DataFrame, as_of: date, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of unpaid amount and days overdue for each company.

    Amounts are sketched as integer cents, so every estimate is an amount present in the data;
    `percentile_approx` would convert it to a double.
    """
    cents = (F.col("Nao_Pago") * 100).cast("bigint")
    sketches = (
        debts.filter(F.col("Nao_Pago").isNotNull())
        .groupBy("company_id", _merge_bucket())
        .agg(
            F.count("*").alias("receivables"),
            F.kll_sketch_agg_bigint(cents, _KLL_K).alias("cents"),
            F.kll_sketch_agg_bigint(
                age_in_days("Data_Vencimento", as_of), _KLL_K
            ).alias("ages"),
        )
        .groupBy("company_id")
        .agg(
            F.sum("receivables").alias("receivables"),
            *(
                F.kll_merge_agg_bigint(name, _KLL_K).alias(name)
                for name in ("cents", "ages")
            ),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        rank = F.lit(percentile / 100)
        unpaid = F.kll_sketch_get_quantile_bigint("cents", rank) * Decimal("0.01")
        return F.struct(
            F.lit(percentile).alias("percentile"),
            F.col("receivables"),
            unpaid.cast(AMOUNT_TYPE).alias("unpaid"),
            F.kll_sketch_get_quantile_bigint("ages", rank)
            .cast("int")
            .alias("days_overdue"),
        )

    return sketches.select(
        "company_id", F.inline(F.array(*map(estimate_percentile, percentiles)))
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
