"""Segment debtors by debt profile so that collectors can handle similar cases consistently."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import age_in_days
from duewatch.functions.money import total
from duewatch.workspace import materialize

_FEATURE_COLUMNS = ("unpaid", "receivables", "days_overdue")


def debtor_segments(
    debts: DataFrame, as_of: date, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the debtors of all companies by the amount, number and age of their debts.

    Features are log-transformed and standardised. Segments are numbered from 1 in ascending order
    of unpaid amount.
    """
    customer_totals = debts.groupBy("company_id", "Cliente_ID").agg(
        F.count("Cliente_ID").alias("receivables"),
        total("Nao_Pago").alias("unpaid"),
        age_in_days(F.min("Data_Vencimento"), as_of).alias("days_overdue"),
    )
    debtors = materialize(customer_totals.filter(F.col("receivables") > 0), "debtors")
    feature_stats = debtors.agg(
        *(
            F.struct(F.avg(_log_transform(name)), F.stddev_pop(_log_transform(name)))
            for name in _FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return debtors.withColumn("segment", F.lit(1))
    scaled_features = (
        (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    )
    features_df = debtors.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    clustered = (
        KMeans(k=num_segments, seed=seed, tol=1e-2)
        .fit(features_df)
        .transform(features_df)
    )
    cluster_means = clustered.groupBy("prediction").agg(
        F.avg(_log_transform("unpaid")).alias("mean")
    )
    clusters_by_amount = F.sort_array(F.collect_list(F.struct("mean", "prediction")))[
        "prediction"
    ]
    segment = F.array_position(
        cluster_means.agg(clusters_by_amount).scalar(), F.col("prediction")
    ).cast("int")
    return clustered.select(*debtors.columns, segment.alias("segment"))


def _log_transform(col_name: str) -> Column:
    return F.log1p(F.greatest(col_name, F.lit(0)))
