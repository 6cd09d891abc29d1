"""Logistic regression classifier shared by both risk models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_and_predict_risk(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit on the boolean `label_col` of `train_df`; add its probability to `scoring_df` as `risk`.

    Both inputs need an array of doubles named `features`. If the training data does not contain
    both classes, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    n_total, n_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n_total):
        return scoring_df.withColumn(
            "risk", F.lit((n_positive + 1) / (n_total + 2))
        ).drop("features")
    feature_vector = array_to_vector(F.col("features")).alias("features")
    training_data = train_df.select(
        feature_vector, F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training_data)
    # Round because the last digits depend on the order in which partitions are summed.
    risk = F.round(vector_to_array(F.col("probability"))[1], 6).alias("risk")
    predictions = model.transform(scoring_df.withColumn("features", feature_vector))
    return predictions.select(*scoring_df.drop("features").columns, risk)
