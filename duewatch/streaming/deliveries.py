"""Run a streaming query in micro-batches whose IDs are stable across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock
from time import monotonic

from pyspark.sql import DataFrame, SparkSession

from duewatch.folders import Folder
from duewatch.sources.tables import read_stream
from duewatch.workspace import scratch_scope


@dataclass(frozen=True)
class Feed:
    """Input directory and trigger settings for a Parquet file stream.

    Without an `interval`, the job processes the available files and returns; with one, it polls at
    that interval until stopped. `max_files` limits the size of a micro-batch.

    Firings are held until the stream has advanced `grace` past them, which avoids revisions for
    slightly late rows. With `closing`, pending firings are also flushed when a run ends or the
    whole stream goes idle; the stream can still resume afterwards.
    """

    inbox: str
    interval: timedelta | None = None
    max_files: int | None = None
    grace: timedelta = timedelta(seconds=5)
    closing: bool = False

    @property
    def takes_all_at_once(self) -> bool:
        """Whether a run is a single micro-batch."""
        return self.interval is None and self.max_files is None


def for_each_micro_batch(
    feed: Feed,
    table: str,
    output: Folder,
    process_batch: Callable[[DataFrame, int], None],
    on_idle: Callable[[timedelta], None] = lambda idle_time: None,
) -> None:
    """Call `process_batch` on each micro-batch of `table` not yet checkpointed under `output`.

    If the feed has an interval, `on_idle` is called between micro-batches with the time elapsed
    since the last one.
    """
    lock, last_batch_time = Lock(), monotonic()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_batch_time
        with lock, scratch_scope():
            process_batch(batch_df, batch_id)
            last_batch_time = monotonic()

    interval_secs = feed.interval.total_seconds() if feed.interval else None
    trigger = (
        {"processingTime": f"{interval_secs} seconds"}
        if interval_secs
        else {"availableNow": True}
    )
    query = (
        read_stream(output.spark, feed.inbox, table, feed.max_files)
        .writeStream.trigger(**trigger)
        .foreachBatch(on_batch)
        .start(checkpointLocation=(output / "checkpoint").path)
    )
    try:
        while interval_secs and not query.awaitTermination(interval_secs):
            with lock, scratch_scope():
                on_idle(timedelta(seconds=monotonic() - last_batch_time))
        query.awaitTermination()
    finally:
        query.stop()


def is_stream_stopping(spark: SparkSession) -> bool:
    """Return whether the enclosing streaming query has been asked to stop."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        return False
    query = spark.streams.get(query_id)
    return query is None or not query.isActive
