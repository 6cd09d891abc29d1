"""Join helpers for skewed keys and inaccurate size estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits an oversized join partition and replicates the other side to each split, but skips
    this in two common cases: when one side is already partitioned by the join keys, such as after
    an aggregation on them, and when a downstream step would reuse the join's partitioning. Both
    leave a large company in a single task. Adding a temporary join key prevents both cases.
    A side below the broadcast threshold is still broadcast.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(left.schema[key].dataType) for key in keys))
    hashed_left, hashed_right = (
        df.withColumn("_route", key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, [*keys, "_route"], how).drop("_route")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where Spark underestimates size, as with exploded or compressed data."""
    return df.hint("merge")
