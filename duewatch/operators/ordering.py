"""Skew-resistant window functions for keys that are too large for one task.

`Window.partitionBy(key)` sorts all rows of a key in one task. These operators split each key into
ordered blocks (e.g. ten minutes of a log, or a thousand responses) and run in three steps:

1. Aggregate each block to one summary row, using map-side aggregation.
2. Run a window over each key's summaries to compute the state carried over from earlier blocks.
3. Prepend that state to each block as a seed row, then run a window within the block.

`block` must be non-decreasing in `order_by`, and `order_by` must be unique within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duewatch.workspace import materialize

Order = Sequence[Column | str]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    block: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per `values` entry with its last non-null value in the key's preceding rows."""
    block_rows = df.withColumns(
        {"_block": block, "_order": F.struct(*order_by), **values}
    )
    summaries = block_rows.groupBy(*keys, "_block").agg(
        *(
            F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_order"))).alias(v)
            for v in values
        )
    )

    def lag_non_null(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.last(name, ignorenulls=True).over(preceding) for name in values}

    seeds = summaries.withColumns(lag_non_null(_cross_block_window(keys)))
    return _apply_block_seeds(
        block_rows, seeds, lag_non_null(_within_block_window(keys))
    )


def with_running_count(
    df: DataFrame, keys: Sequence[str], order_by: Order, block: Column, weight: Column
) -> DataFrame:
    """Add the inclusive cumulative sum (`running`) and total (`overall`) of `weight` per key."""
    block_rows = df.withColumns(
        {"_block": block, "_order": F.struct(*order_by), "running": weight}
    )
    summaries = block_rows.groupBy(*keys, "_block").agg(
        F.sum("running").alias("running")
    )
    window = _cross_block_window(keys)
    start = Window.unboundedPreceding
    seeds = summaries.withColumns(
        {
            "running": F.sum("running").over(window.rowsBetween(start, -1)),
            "overall": F.sum("running").over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )
    cumulative = _within_block_window(keys).rowsBetween(start, Window.currentRow)
    counts = {
        "running": F.sum("running").over(cumulative),
        "overall": F.max("overall").over(cumulative),
    }
    return _apply_block_seeds(block_rows, seeds, counts)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each key.

    If the sort order has no natural block (e.g. text), rows are range-partitioned into blocks of
    similar size. Spark samples the range bounds, so the result is materialized before it is reused.
    """
    if block is None:
        ranges = df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
        df = materialize(ranges, "ranges")
        block = F.col("_block")
    numbered = with_running_count(df, keys, order_by, block, F.lit(1))
    return numbered.withColumnRenamed("running", output_col).drop("overall")


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_block")


def _within_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(
        F.col("_order").asc_nulls_first()
    )


def _apply_block_seeds(
    block_rows: DataFrame, seeds: DataFrame, window_cols: Mapping[str, Column]
) -> DataFrame:
    seeded = block_rows.unionByName(seeds, allowMissingColumns=True).withColumns(
        dict(window_cols)
    )
    return seeded.filter(F.col("_order").isNotNull()).drop("_block", "_order")
