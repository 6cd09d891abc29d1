"""Changes to overdue receivables between consecutive complete pulls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import parse_day, period_index, to_utc_date
from duewatch.functions.money import parse_amount, safe_ratio, total
from duewatch.operators.debt import aging_bucket
from duewatch.operators.joins import skew_join
from duewatch.operators.ordering import with_previous
from duewatch.operators.pulls import PULL_KEY, get_complete_pulls, scan_receivables

_COMPARISON_KEY = ("company_id", "pulled_at", "ID", "previous_pulled_at")


def diff_snapshots(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Return overdue receivables that were added or removed, or whose unpaid amount changed."""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old_unpaid").eqNullSafe(F.col("new_unpaid")), "changed")
    )
    return (
        _pair_consecutive_pulls(pages, scans)
        .select(
            *_COMPARISON_KEY, change_type.alias("change"), "old_unpaid", "new_unpaid"
        )
        .filter(F.col("change").isNotNull())
    )


def compute_recovery_by_age(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Compute the debt recovered between consecutive pulls, by company and aging bucket.

    This shows at what age collection is still effective. The source does not say why an item was
    removed, so renegotiated or written-off debt also counts as recovered. Items without a valid
    due date or a positive amount are excluded.
    """
    owed = F.col("old_unpaid")
    due_date = parse_day(F.col("old.data_vencimento"))
    age = F.datediff(to_utc_date("previous_pulled_at"), due_date)
    is_removed = F.col("new").isNull()
    remaining = F.when(is_removed, 0).otherwise(
        F.greatest(F.least(owed, "new_unpaid"), F.lit(0))
    )
    return (
        _pair_consecutive_pulls(pages, scans, "data_vencimento")
        .filter((owed > 0) & due_date.isNotNull())
        .groupBy("company_id", aging_bucket(age).alias("bucket"))
        .agg(
            F.count("*").alias("receivables"),
            F.count_if(is_removed).alias("settled"),
            total(owed).alias("owed"),
            total(owed - remaining).alias("recovered"),
        )
        .withColumn("rate", safe_ratio(F.col("recovered"), F.col("owed")))
    )


def _pair_consecutive_pulls(
    pages: DataFrame, scans: DataFrame, *extra_fields: str
) -> DataFrame:
    """For each pair of consecutive pulls, return each id's first item in the `old` and `new` pull."""
    pull_pairs = with_previous(
        get_complete_pulls(scans),
        ["company_id"],
        ["pulled_at"],
        period_index("pulled_at", timedelta(hours=1)),
        {"previous_pulled_at": F.col("pulled_at")},
    ).filter(F.col("previous_pulled_at").isNotNull())
    exploded_pairs = pull_pairs.withColumn(
        "listed_at", F.explode(F.array("previous_pulled_at", "pulled_at"))
    )
    items = (
        scan_receivables(pages, scans.filter("pull_complete"))
        .filter(F.col("id").isNotNull())
        .select(
            *PULL_KEY,
            "id",
            F.struct("page_no", "pos", "nao_pago", *extra_fields).alias("item")
        )
        .withColumnsRenamed({"id": "ID", "pulled_at": "listed_at"})
    )

    def first_item(pull_col: str) -> Column:
        return F.min(F.when(F.col("listed_at") == F.col(pull_col), F.col("item")))

    return (
        skew_join(items, exploded_pairs, ["company_id", "listed_at"])
        .groupBy(*_COMPARISON_KEY)
        .agg(
            first_item("previous_pulled_at").alias("old"),
            first_item("pulled_at").alias("new"),
        )
        .withColumn("old_unpaid", parse_amount(F.col("old.nao_pago")))
        .withColumn("new_unpaid", parse_amount(F.col("new.nao_pago")))
    )
