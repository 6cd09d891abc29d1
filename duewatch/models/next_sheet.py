"""Predict which known debtors will remain on or reappear on the next sheet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.models.classifier import fit_and_predict_risk
from duewatch.operators.reconcile import NAME_KEY
from duewatch.operators.sheets import get_listings
from duewatch.workspace import materialize


def next_sheet_risk(history: DataFrame, sheet_no: int) -> DataFrame:
    """Predict the `risk` that each previously listed name appears on sheet `sheet_no`.

    The model is trained on earlier sheets only. `listed` holds the actual outcome if the sheet
    already exists, so that the predictions can be evaluated.
    """
    snapshot_no = F.col("snapshot_no")
    prior_listings = get_listings(history.filter(snapshot_no < sheet_no))
    timeline = materialize(_timeline(prior_listings, sheet_no), "timeline")
    train_df = timeline.filter(snapshot_no < sheet_no - 1)
    scoring_df = timeline.filter(snapshot_no == sheet_no - 1).select(
        *NAME_KEY, "listed_before", "features"
    )
    actual_listings = get_listings(history.filter(snapshot_no == sheet_no))
    return (
        fit_and_predict_risk(train_df, scoring_df, "listed_next")
        .join(actual_listings, NAME_KEY, "left")
        .select(
            *NAME_KEY, "listed_before", snapshot_no.isNotNull().alias("listed"), "risk"
        )
    )


def _timeline(listings: DataFrame, target_sheet_no: int) -> DataFrame:
    """Return one row per name and sheet since its first listing, with point-in-time features."""
    snapshot_no = F.col("snapshot_no")
    name_window = Window.partitionBy(*NAME_KEY).orderBy("snapshot_no")
    is_consecutive = F.lag(snapshot_no).over(name_window).eqNullSafe(snapshot_no - 1)
    is_paid_down = F.col("balance") < F.lag("balance").over(name_window)
    listing_stats = listings.select(
        *NAME_KEY,
        "balance",
        snapshot_no.alias("last_listed"),
        F.lead(snapshot_no, default=target_sheet_no)
        .over(name_window)
        .alias("next_listed"),
        F.first(snapshot_no).over(name_window).alias("first_listed"),
        F.row_number().over(name_window).alias("times_listed"),
        F.max(F.when(~is_consecutive, snapshot_no))
        .over(name_window)
        .alias("spell_start"),
        F.max(F.when(~is_consecutive | is_paid_down, snapshot_no))
        .over(name_window)
        .alias("last_paid_down"),
    )
    return listing_stats.withColumn(
        "snapshot_no", F.explode(F.sequence("last_listed", F.col("next_listed") - 1))
    ).select(
        *NAME_KEY,
        snapshot_no,
        (snapshot_no == F.col("last_listed")).alias("listed_before"),
        F.when(
            snapshot_no + 1 < target_sheet_no, snapshot_no + 1 == F.col("next_listed")
        ).alias("listed_next"),
        _build_features().alias("features"),
    )


def _build_features() -> Column:
    """Cross each feature with listing status, as listed and unlisted names behave differently."""
    snapshot_no = F.col("snapshot_no")
    last_listed = F.col("last_listed")
    base_features = [
        F.lit(1.0),
        F.log1p(last_listed - F.col("spell_start")),
        F.log1p(snapshot_no - F.col("last_paid_down")),
        F.log1p(snapshot_no - last_listed),
        F.log(F.col("times_listed")),
        F.col("times_listed") / (snapshot_no - F.col("first_listed") + 1),
        F.log1p(F.greatest("balance", F.lit(0))),
    ]
    is_listed = (snapshot_no == last_listed).cast("double")
    return F.array(
        *(
            feature * indicator
            for indicator in (is_listed, 1 - is_listed)
            for feature in base_features
        )
    )
