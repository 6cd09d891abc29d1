"""Resample sources to target weights by drawing a Poisson number of copies of each document."""

from collections.abc import Mapping
from math import isfinite, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.corpus import (
    broadcast_if_small,
    get_shuffle_partitions,
    unique_column_name,
    stored,
    text_or_empty,
)
from duewatch.workspace import materialize

_COPIES_PER_ROW = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target weight, then shuffle the result.

    Weights are shares of total characters, met in expectation; see `source_rates`. A document's
    copy count is the inverse Poisson CDF for its source's `rate`, evaluated at a hash of its id,
    text and `seed`. Results are therefore deterministic across reruns and task retries, and
    duplicate rows each get the same count.

    Adds `target_weight`, `rate`, `n_copies`, `copy_no` (zero-based) and `shuffle_key`. Rows are
    sorted by `shuffle_key` within and across partitions.
    """
    rates = source_rates(docs, weights, temperature, epochs)
    key_col, params_col, hash_col, offset_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "plan", "draw", "first")
    )
    rate_lookup = rates.select(
        F.struct("source").alias(key_col), F.struct("*").alias(params_col)
    )
    row_bytes = 2 * F.zeroifnull(F.octet_length(f"{params_col}.source")) + 8 * F.size(
        f"{params_col}.cdf"
    )
    with_rates = docs.withColumn(key_col, F.struct(_source_column()))
    with_rates = with_rates.join(broadcast_if_small(rate_lookup, row_bytes), key_col)
    with_rates = with_rates.withColumn(
        hash_col, F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    )

    uniform = F.shiftrightunsigned(hash_col, 11) / 2.0**53
    cdf_index = F.size(
        F.filter(f"{params_col}.cdf", lambda probability: probability <= uniform)
    )
    rate_columns = {name: F.col(params_col)[name] for name in ("target_weight", "rate")}
    with_counts = with_rates.withColumns(
        {**rate_columns, "n_copies": F.col(params_col)["fewest"] + cdf_index}
    )

    # Split copies into chunks so that a small, heavily upsampled source is spread across many tasks.
    last_copy_no = F.col("n_copies") - 1
    chunk_offsets = F.when(
        last_copy_no >= 0, F.sequence(F.lit(0), last_copy_no, F.lit(_COPIES_PER_ROW))
    )
    chunks = with_counts.withColumn(offset_col, F.explode(chunk_offsets))
    n_partitions = get_shuffle_partitions(docs)
    if not rates.filter(F.col("rate") > _COPIES_PER_ROW).isEmpty():
        chunks = chunks.repartition(n_partitions, hash_col, offset_col)
    copy_nos = F.sequence(
        offset_col, F.least(F.col(offset_col) + (_COPIES_PER_ROW - 1), last_copy_no)
    )
    copies = chunks.withColumn("copy_no", F.explode(copy_nos))
    copies = copies.withColumn(
        "shuffle_key", F.shiftrightunsigned(F.xxhash64(hash_col, "copy_no"), 2)
    )

    # Keys are uniform, so equal-width ranges balance partitions without a global sort's sampling pass.
    partition_id = F.expr(f"int(shuffle_key div {2**62 // n_partitions + 1})")
    shuffled = copies.drop(key_col, params_col, hash_col, offset_col).repartitionById(
        n_partitions, partition_id
    )
    return shuffled.sortWithinPartitions("shuffle_key")


@stored
def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's `size`, `target_weight` and the sampling `rate` needed to reach it.

    Size is measured in characters, with empty text counting as one. The mixture is `epochs` times
    the corpus size. By default, a source's weight is its size to the power 1 / `temperature`. If
    `weights` is given, unlisted sources get zero weight. Weights are normalized to sum to 1 over
    the sources present, with null treated as a source. If all weights are zero, so are all rates.
    """
    if not all(isfinite(w) and w >= 0 for w in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.sum(F.greatest(F.length(text_or_empty()), F.lit(1))).alias("size")
    sizes = docs.groupBy(_source_column()).agg(size)
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        sizes = sizes.join(weights_df, F.expr("source <=> named"), "left").fillna(
            {"weight": 0.0}
        )
    sizes = materialize(sizes, "sources")

    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    # Round the total, since the last digits of a parallel floating-point sum depend on its order.
    target_weight = F.col("weight") / float(f"{total_weight or 1:.10g}")
    rate = target_weight * float(epochs * (total_size or 0)) / F.col("size")
    poisson_table_udf = F.udf(
        poisson_table, "fewest bigint, cdf array<double>", useArrow=True
    )
    rates = sizes.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )
    return rates.select("*", poisson_table_udf("rate").alias("table")).select(
        *rates.columns, "table.*"
    )


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """Return the minimum count reachable by a 53-bit draw and the Poisson CDF from that count on.

    Uses ratios of consecutive probabilities because exp(-rate) underflows to zero for large rates.
    """
    if rate == 0:
        return 0, []
    half_width = 10 * sqrt(rate) + 15
    min_count = max(0, int(rate - half_width))
    counts = np.arange(min_count + 1, int(rate + half_width))
    log_mass = np.concatenate(([0], np.cumsum(np.log(rate / counts))))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return min_count, (cumulative / cumulative[-1]).tolist()


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")
