"""Tests that blockwise window operators match a single window partitioned by the key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duewatch.operators.ordering import with_previous, with_rank, with_running_count
from tests.helpers import to_multiset, make_df

FULL_KEY_WIDTH = 10_000


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice([1, 1, 1, 2, None]),
            position,
            rng.choice([None] * 9 + [position]),
            rng.randrange(4),
        )
        for position in rng.sample(range(-500, 500), 400)
    ]
    return make_df(spark, "key int, place int, value int, weight int", data)


@pytest.mark.parametrize("width", [1, 13, FULL_KEY_WIDTH])
def test_previous_values_and_running_counts_match_native_windows(rows, width):
    block = F.floor(F.col("place") / width)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("place")
    assert to_multiset(
        with_previous(rows, ["key"], ["place"], block, {"before": F.col("value")})
    ) == to_multiset(
        rows.withColumn(
            "before", F.expr("lag(value) IGNORE NULLS").over(ordered_window)
        )
    )
    assert to_multiset(
        with_running_count(rows, ["key"], ["place"], block, F.col("weight"))
    ) == to_multiset(
        rows.select(
            "*", F.sum("weight").over(ordered_window), F.sum("weight").over(key_window)
        )
    )


def test_rank_by_string_matches_row_number_without_block_column(spark, rows):
    names_df = rows.select("key", F.sha1(F.col("place").cast("string")).alias("name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = to_multiset(with_rank(names_df, ["key"], ["name"], "rank"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy("name"))
    assert actual == to_multiset(names_df.withColumn("rank", expected_rank))
