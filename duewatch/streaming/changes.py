"""Detect content changes in a stream of file observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.operators.fingerprints import FILE_KEY
from duewatch.operators.joins import skew_join
from duewatch.operators.observations import (
    READ_COLUMNS,
    READ_ORDER,
    detect_content_changes,
)
from duewatch.sinks.logs import MergedTable
from duewatch.streaming.deliveries import Feed
from duewatch.streaming.reach import company_bucket
from duewatch.streaming.steps import Step
from duewatch.streaming.timeline import ChangelogTable, Timeline
from duewatch.workspace import run_concurrently

_READS_SCHEMA = (
    "seq bigint, company_id bigint, path string, scan_id bigint, kind string, ts timestamp, "
    "sha256 string"
)
_CHANGES_SCHEMA = (
    "seq bigint, company_id bigint, path string, scan_id bigint, ts timestamp, "
    "old_sha256 string, new_sha256 string"
)
_FILES_SCHEMA = (
    "company_id bigint, path string, first_seen timestamp, "
    "last_readable struct<ts: timestamp, seq: bigint, sha256: string>"
)


class ChangeTracker:
    """Incrementally maintains `changes`, the change history of all observations so far."""

    def __init__(self, output: Folder):
        self.timeline = Timeline(output, _READS_SCHEMA, "ts")
        self.changes = ChangelogTable(self.timeline, "changes", _CHANGES_SCHEMA, "ts")
        self._files = MergedTable(
            output / "files", _FILES_SCHEMA, _merge_files, bucket=company_bucket()
        )

    @staticmethod
    def prepare(observations: DataFrame) -> DataFrame:
        """Select the columns to archive from a micro-batch."""
        return observations.select(*READ_COLUMNS)

    def absorb(self, step: Step) -> DataFrame:
        """Replay each file in the micro-batch from its earliest new read and return the revisions.

        When rows arrive in order, only the micro-batch itself is replayed.
        """
        batch_df = self.timeline.delivery(step)
        affected_files = batch_df.groupBy(*FILE_KEY).agg(F.min("ts").alias("since"))

        def filter_affected(df: DataFrame) -> DataFrame:
            return skew_join(df, affected_files, FILE_KEY).filter(
                F.col("ts") >= F.col("since")
            )

        lookback = self.timeline.reach(step)
        stale_changes = filter_affected(self.changes.read(lookback, step.number))
        replayed = filter_affected(self.timeline.rows_since(lookback, step))
        file_state = self._files.unmerged(step.number, lookback.touches())
        baselines = _build_baselines(
            file_state.join(affected_files, FILE_KEY), stale_changes
        )
        new_changes = detect_content_changes(
            replayed.unionByName(baselines, allowMissingColumns=True)
        )
        readable = F.when(F.col("sha256").isNotNull(), F.struct(*READ_ORDER, "sha256"))
        file_updates = batch_df.withColumns(
            {"first_seen": F.col("ts"), "last_readable": readable}
        )
        return run_concurrently(
            batch_df.sparkSession,
            lambda: self.changes.revise(step, stale_changes.drop("since"), new_changes),
            lambda: self._files.upsert(step.number, _merge_files(file_updates)),
        )[0]


def _build_baselines(file_state: DataFrame, stale_changes: DataFrame) -> DataFrame:
    """Build a synthetic read summarizing the history of each file seen before its replay starts.

    Its hash is the `old_sha256` of the first stale change, or the file's latest hash if there are
    no stale changes.
    """
    stale_change = F.when(F.col("ts").isNotNull(), F.struct(*READ_ORDER, "old_sha256"))
    digest = F.when(
        F.count(stale_change) > 0, F.min(stale_change)["old_sha256"]
    ).otherwise(F.max("last_readable")["sha256"])
    return (
        file_state.unionByName(stale_changes, allowMissingColumns=True)
        .groupBy(*FILE_KEY, "since")
        .agg(F.min("first_seen").alias("ts"), digest.alias("sha256"))
        .filter(F.col("ts") < F.col("since"))
    )


def _merge_files(files: DataFrame) -> DataFrame:
    return files.groupBy(*FILE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_readable").alias("last_readable"),
    )


def stream_changes(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Stream `observations`, write detected changes to `<output>/changes` and return that table."""
    tracker = ChangeTracker(Folder(spark, output))
    tracker.timeline.follow(feed, "observations", tracker.prepare, tracker.absorb)
    return tracker.changes.read()
