"""Tests for batch logs, company stores, outboxes and scratch directories."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.sinks.company_store import CompanyStore
from duewatch.sinks.logs import BatchLog, MergedTable
from duewatch.sinks.outbox import enqueue_messages
from duewatch.workspace import run_concurrently, create_scratch_dir, scratch_scope
from tests.helpers import to_multiset, make_df

ROW_SCHEMA = "company_id bigint, value bigint"


def test_batch_log_ignores_uncommitted_batches_and_never_overwrites_committed_ones(
    spark, tmp_path
):
    log = BatchLog(Folder(spark, f"{tmp_path}/a b,c"), ROW_SCHEMA)
    (tmp_path / "a b,c" / "batch_no=1" / "_temporary").mkdir(parents=True)
    assert log.last_batch() is None and log.read().isEmpty()
    for batch_no, value in [(0, 10), (1, 11), (1, 99)]:
        log.append(batch_no, make_df(spark, ROW_SCHEMA, [(1, value)]))
    assert to_multiset(log.read()) == to_multiset([(1, 10, 0), (1, 11, 1)])
    assert to_multiset(log.latest(before=1)) == to_multiset([(1, 10)])


def test_compaction_preserves_data_and_bounds_rows_read(spark, tmp_path):
    def merge(df):
        return df.groupBy("company_id").agg(F.sum("value").alias("value"))

    table = MergedTable(
        Folder(spark, str(tmp_path)), ROW_SCHEMA, merge, compact_every=3
    )
    for count, batch_no in enumerate([0, 2, 3, 4, 10, 11], start=1):
        table.upsert(batch_no, make_df(spark, ROW_SCHEMA, [(1, 1)]))
        assert to_multiset(table.read()) == to_multiset([(1, count)])
    assert table.unmerged().count() == 2
    assert to_multiset(table.read(before=10)) == to_multiset([(1, 4)])


def test_store_replaces_only_specified_companies(spark, tmp_path):
    store = CompanyStore(Folder(spark, str(tmp_path)))
    runs = [([1], [(1, 0)]), ([1, 2, 3], [(1, 1), (2, 2), (3, 3)]), ([1, 2], [(1, 4)])]
    for companies, rows in runs:
        store.replace(
            make_df(spark, ROW_SCHEMA, [(c,) for c in companies]),
            make_df(spark, ROW_SCHEMA, rows),
        )
    assert to_multiset(store.read()) == to_multiset([(1, 4), (3, 3)])
    assert store.live_batches() == [1, 2]


def test_outbox_deduplicates_only_consecutive_messages(spark, tmp_path):
    values = [None, None, 1, None]
    messages = [make_df(spark, ROW_SCHEMA, [(1, value)]) for value in values]
    enqueued_counts = [
        enqueue_messages(message, str(tmp_path), ["company_id"]).count()
        for message in messages
    ]
    assert enqueued_counts == [1, 0, 1, 1]


def test_outbox_does_not_reread_old_batches(spark, tmp_path):
    def enqueue_and_count(company):
        return enqueue_messages(
            make_df(spark, ROW_SCHEMA, [(company, 1)]), str(tmp_path), ["company_id"]
        ).count()

    assert [enqueue_and_count(1), enqueue_and_count(2)] == [1, 1]
    # Corrupt the first batch so that any further read of it fails.
    for file in (tmp_path / "batch_no=0").glob("*.parquet"):
        file.write_bytes(b"no longer Parquet")
    assert [enqueue_and_count(1), enqueue_and_count(2), enqueue_and_count(3)] == [
        0,
        0,
        1,
    ]


def test_scratch_dirs_are_created_under_shared_dir(spark, tmp_path):
    with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        first = create_scratch_dir(spark, "a")
        second = create_scratch_dir(spark, "a")
    assert first != second and first.startswith(f"{tmp_path}/")


def test_scratch_scope_removes_only_its_own_dirs(spark):
    unscoped_dir = create_scratch_dir(spark, "a")
    with scratch_scope():
        [scoped_dir] = run_concurrently(spark, lambda: create_scratch_dir(spark, "a"))
        assert Folder(spark, scoped_dir).exists()
    assert (
        Folder(spark, unscoped_dir).exists() and not Folder(spark, scoped_dir).exists()
    )


def test_scratch_dir_raises_on_cluster_without_shared_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "a")
