"""Exact string similarity join within edit distance 2, without a cross join.

Each string is split into five segments. Two edits affect at most two of them, so the other three
appear unchanged in any match, shifted by at most one position per edit. Strings are joined on a
hash of those three segments (the pigeonhole filter of Li et al., "Pass-Join", VLDB 2011, with
longer signatures).

Many names share their unchanged segments, e.g. `Loja 0001` to `Loja 9999`. Such an oversized
bucket is neither compared pairwise nor truncated. Its members differ only in the two masked
segments, so the filter is reapplied to those until the buckets are small enough or the remaining
text is too short to split.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.joins import disable_broadcast, skew_join
from duewatch.workspace import materialize

MAX_DISTANCE = 2
_NUM_SEGMENTS = 5

# (first masked segment, second masked segment, first's length delta, second's length delta)
_MASKS = [(*masked, 0, 0) for masked in combinations(range(_NUM_SEGMENTS), 2)]
_EDITED_MASKS = [
    (first, second, *deltas)
    for first, second in combinations(range(_NUM_SEGMENTS), 2)
    for deltas in product((-1, 0, 1), repeat=2)
    # For adjacent segments, only the sum of the two length deltas matters.
    if second > first + 1 or deltas[0] == sum(deltas) // 2
]


def find_similar_pairs(
    left: DataFrame, right: DataFrame, scope: Sequence[str], bucket_size: int = 32
) -> DataFrame:
    """Return all same-scope `left_text`/`right_text` pairs with an edit `distance` of at most 2.

    Both inputs must have the `scope` columns and a `text` column, with no duplicates. Buckets with
    more than `bucket_size` strings are subdivided; this affects performance, not the result.
    """
    probes, targets = (
        df.select(
            *scope,
            "text",
            F.xxhash64(*scope).alias("bucket"),
            F.col("text").alias("rest"),
        )
        for df in (left, right)
    )
    candidates = []
    while True:
        probes, targets = _apply_masks(probes, _EDITED_MASKS), _apply_masks(
            targets, _MASKS
        )
        oversized = materialize(
            _find_oversized_buckets(targets, bucket_size), "crowded"
        )
        if oversized.isEmpty():
            candidates.append(_join_candidate_pairs(probes, targets, scope))
            break
        small_bucket_targets = skew_join(targets, oversized, ["bucket"], "left_anti")
        candidates.append(_join_candidate_pairs(probes, small_bucket_targets, scope))
        probes, targets = (
            materialize(skew_join(df, oversized, ["bucket"], "left_semi"), "refined")
            for df in (probes, targets)
        )
    distance = F.levenshtein("left_text", "right_text", MAX_DISTANCE)
    scored_pairs = (
        reduce(DataFrame.union, candidates).distinct().withColumn("distance", distance)
    )
    return scored_pairs.filter(F.col("distance") >= 0)


def _apply_masks(df: DataFrame, masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """Explode by mask, hashing the unmasked part of `rest` into `bucket`.

    The masked part becomes the new `rest`.
    """
    masks_sql = ", ".join(f"array{mask}" for mask in masks)
    first, second, first_delta, second_delta = (F.col("mask")[i] for i in range(4))
    rest = F.col("rest")
    length = F.length(rest) - first_delta - second_delta

    def get_segment_start(segment: Column) -> Column:
        return (segment * length / _NUM_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + first_delta,
        get_segment_start(second) + first_delta,
        get_segment_start(second + 1) + first_delta + second_delta,
        F.length(rest),
    ]
    parts = [
        F.substr(rest, start + 1, end - start)
        for start, end in zip(offsets, offsets[1:])
    ]
    is_adjacent = second == first + 1
    masked = F.when(
        is_adjacent, F.substr(rest, offsets[1] + 1, offsets[4] - offsets[1])
    ).otherwise(F.concat(*parts[1::2]))
    has_valid_offsets = F.when(is_adjacent, offsets[1] <= offsets[4]).otherwise(
        (offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4])
    )
    bucket = F.xxhash64("bucket", length, first, second, *parts[::2])
    return (
        df.withColumn("mask", F.explode(F.expr(f"array({masks_sql})")))
        .filter((length >= 0) & has_valid_offsets)
        .withColumns({"bucket": bucket, "rest": masked})
        .drop("mask")
    )


def _find_oversized_buckets(targets: DataFrame, bucket_size: int) -> DataFrame:
    splittable = targets.filter(F.length("rest") > MAX_DISTANCE)
    return (
        splittable.groupBy("bucket")
        .count()
        .filter(F.col("count") > bucket_size)
        .drop("count")
    )


def _join_candidate_pairs(
    probes: DataFrame, targets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    join_keys = [*scope, "bucket"]
    return skew_join(
        probes.select(*join_keys, F.col("text").alias("left_text")),
        disable_broadcast(
            targets.select(*join_keys, F.col("text").alias("right_text"))
        ),
        join_keys,
    ).drop("bucket")
