"""Predict which receivables will become overdue, using information available at issue time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.dates import to_utc_date
from duewatch.models.classifier import fit_and_predict_risk
from duewatch.operators.joins import skew_join
from duewatch.operators.snapshot import ensure_column, is_due
from duewatch.operators.versions import RECEIVABLE_KEY, deduplicate_receivables
from duewatch.rules import OverdueRule
from duewatch.workspace import materialize

_NUM_FOLDS = 5
_CATEGORY_BUCKETS = 32
# Weight of the prior (the parent group's rate) in a smoothed rate, as a number of receivables.
_COMPANY_SMOOTHING, _CUSTOMER_SMOOTHING = 100, 4


def late_payment_risk(
    receivables: DataFrame, rule: OverdueRule, cutoff_date: date
) -> DataFrame:
    """Train on receivables due before `cutoff_date`, and score those due on or after it.

    The features are the customer's and company's payment history, the amount, the payment term
    and the category. The outcomes of scored receivables never leak into the features.
    """
    with_category = ensure_column(receivables, "categoria")
    latest = deduplicate_receivables(with_category, "Data_Criacao", "categoria")
    is_train = F.col("Data_Vencimento") < cutoff_date
    fold = F.when(
        is_train, F.pmod(F.xxhash64(*RECEIVABLE_KEY), F.lit(_NUM_FOLDS))
    ).otherwise(_NUM_FOLDS)
    labelled = latest.filter(is_due(rule)).withColumns(
        {
            "overdue": F.col("Status").eqNullSafe(rule.status),
            "is_example": is_train,
            "fold": fold,
        }
    )
    df = materialize(labelled, "receivables")

    company_keys = ["company_id", "fold"]
    customer_keys = ["company_id", "Cliente_ID", "fold"]
    with_company = skew_join(
        df, _record(df, company_keys, "company"), company_keys, "left"
    )
    with_history = skew_join(
        with_company, _record(df, customer_keys, "customer"), customer_keys, "left"
    )
    n_train, n_overdue = (
        df.filter("is_example").agg(F.count("*"), F.count_if("overdue")).first()
    )
    features = _build_features(base_rate=(n_overdue + 1) / (n_train + 2)).alias(
        "features"
    )
    features_df = materialize(
        with_history.select(*RECEIVABLE_KEY, "overdue", "is_example", features),
        "features",
    )
    scoring_df = features_df.filter("NOT is_example").drop("is_example")
    return fit_and_predict_risk(features_df.filter("is_example"), scoring_df, "overdue")


def _record(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return out-of-fold counts of total and overdue training rows per group and fold.

    Excluding a row's own fold prevents target leakage. Rows to be scored form a separate fold
    that contributes no counts, so their features use the full training set.
    """
    is_train = F.col("is_example")
    fold_counts = df.groupBy(*keys).agg(
        F.count_if(is_train).alias("seen"),
        F.count_if(is_train & F.col("overdue")).alias("late"),
    )
    group_window = Window.partitionBy(*(key for key in keys if key != "fold"))
    out_of_fold_counts = (
        (F.sum(name).over(group_window) - F.col(name)).alias(name)
        for name in ("seen", "late")
    )
    return fold_counts.select(*keys, F.struct(*out_of_fold_counts).alias(output_col))


def _build_features(base_rate: float) -> Column:
    def count_or_zero(col_name: str) -> Column:
        return F.coalesce(col_name, F.lit(0))

    def smooth_rate(counts_col: str, prior: Column | float, weight: int) -> Column:
        return (count_or_zero(f"{counts_col}.late") + prior * weight) / (
            count_or_zero(f"{counts_col}.seen") + weight
        )

    def log_with_null_flag(value: Column) -> list[Column]:
        return [F.log1p(F.greatest(value, F.lit(0))), value.isNull().cast("double")]

    company_rate = smooth_rate("company", base_rate, _COMPANY_SMOOTHING)
    customer_rate = smooth_rate("customer", company_rate, _CUSTOMER_SMOOTHING)
    category_bucket = F.pmod(F.xxhash64("categoria"), F.lit(_CATEGORY_BUCKETS))
    return F.array(
        *(F.log(rate / (1 - rate)) for rate in (customer_rate, company_rate)),
        *log_with_null_flag(F.col("customer.seen")),
        *log_with_null_flag(F.col("Total")),
        *log_with_null_flag(F.datediff("Data_Vencimento", to_utc_date("Data_Criacao"))),
        *(
            (category_bucket == bucket).cast("double")
            for bucket in range(_CATEGORY_BUCKETS)
        ),
    )
