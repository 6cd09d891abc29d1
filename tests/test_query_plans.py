"""Tests that physical plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from duewatch.operators import debt, observations, pacing, roster, snapshot
from duewatch.operators.joins import skew_join
from duewatch.plans import ledger, reports, rosters, watcher
from duewatch.plans.inputs import DEFAULT_RULE

NUM_ROWS = 120_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with lowered size thresholds, so small inputs get cluster-scale plans."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    return session


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    partition_ids = (
        df.select(F.spark_partition_id(), F.hash(*df.columns)).toPandas().iloc[:, 0]
    )
    return partition_ids.value_counts(normalize=True).max()


def skewed_key(df):
    return F.when(df["id"] % 3 == 0, 0).otherwise(df["id"] % 5000)


def test_snapshot_join_splits_skewed_customer_key(cluster):
    ids_df = cluster.range(NUM_ROWS)
    company = F.lit(1).alias("company_id")
    customer = skewed_key(ids_df).cast("string")
    receivables = ids_df.select(company, "id", customer.alias("cliente"))
    people = (
        cluster.range(5000)
        .toDF("uuid")
        .select(company, "uuid", F.hex("uuid").alias("nome"))
    )
    assert "skew=true" in get_final_plan(
        snapshot.overdue_snapshot(receivables, people, DEFAULT_RULE)
    )


def test_skew_join_splits_hot_key_unlike_plain_join(cluster):
    ids_df = cluster.range(NUM_ROWS)
    skewed_df = ids_df.withColumn("key", skewed_key(ids_df))
    key_counts = skewed_df.groupBy("key").count()

    def uses_skew_join(joined):
        return "skew=true" in get_final_plan(
            joined.groupBy("key", F.col("id") % 2).sum("count")
        )

    assert uses_skew_join(skew_join(skewed_df, key_counts, ["key"]))
    assert not uses_skew_join(skewed_df.join(key_counts, "key"))


@pytest.mark.parametrize("gap", [29, 100, 120])
def test_hot_file_or_company_is_spread_across_partitions(cluster, gap):
    events = cluster.range(NUM_ROWS).selectExpr(
        "id AS seq",
        "1L AS company_id",
        "id AS scan_id",
        "'poll' AS kind",
        "'/busy' AS path",
        f"timestamp_seconds(id * {gap}) AS ts",
        "string(id % 3) AS sha256",
    )
    assert largest_task_share(observations.detect_content_changes(events)) < 0.2
    assert largest_task_share(pacing.debounce_events(events)) < 0.2
    assert largest_task_share(pacing.throttle_events(events)) < 0.2


def test_large_roster_is_numbered_across_partitions(cluster):
    entry = "named_struct('id', string(id), 'properties', '{}')"
    responses = cluster.range(NUM_ROWS).selectExpr(
        "1L AS company_id", "id AS response_no", f"array({entry}) AS results"
    )
    assert largest_task_share(roster.scan_roster(responses)) < 0.2


def test_top_debtors_are_limited_before_shuffle(cluster):
    balances = cluster.range(100).selectExpr(
        "id % 2 AS company_id", "hex(id) AS Nome", "id AS unpaid"
    )
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(debt.top_debtors(balances))
    )


def test_filters_and_projections_are_pushed_down(spark, sample_dir, capsys):
    ledger.filter_overdue(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(status,ATRASADO)" in plan
    assert (
        "struct<id:string,company_id:bigint,status:string,data_vencimento:string>"
        in plan
    )


@pytest.mark.parametrize(
    "entry_point",
    [reports.overdue_rollup, rosters.flag_delinquents, watcher.audit_missing_inputs],
    ids=lambda function: function.__name__,
)
def test_plan_has_no_cross_join_or_python_udf(spark, sample_dir, entry_point):
    plan = get_final_plan(entry_point(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )
