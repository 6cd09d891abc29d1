"""Event-time tracking for order-dependent streams. Times are epoch microseconds."""

from collections.abc import Callable
from datetime import datetime, timedelta
from math import inf
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.rules import to_epoch_micros, to_micros
from duewatch.sinks.logs import BATCH, BatchLog
from duewatch.streaming.deliveries import Feed, for_each_micro_batch
from duewatch.streaming.reach import Reach, company_bucket, get_bucket_time_ranges
from duewatch.streaming.steps import Step, StepLog

_MIN_TIMESTAMP_MICROS = to_epoch_micros(datetime.min)
_INITIAL_STEP = Step(
    -1,
    _MIN_TIMESTAMP_MICROS,
    _MIN_TIMESTAMP_MICROS,
    _MIN_TIMESTAMP_MICROS,
    -1,
    _MIN_TIMESTAMP_MICROS,
)


def timestamp_literal(epoch_micros: int) -> Column:
    """Convert an event time to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros))


class Timeline:
    """Archives a stream's micro-batches and tracks the event-time progress of each step.

    Reads are pruned: a step scans only the batches with rows at or after its minimum event time,
    and within them only the buckets it affects, each starting from that bucket's earliest day.

    A company's own event times determine when its results are due. Other companies' times count
    only when several agree: the global watermark is based on the lower median of the per-bucket
    maximum times in a micro-batch, plus the leading bucket of the previous one. One company's clock
    skew therefore cannot make another company fire early.
    """

    def __init__(self, output: Folder, schema: str, time_column: str):
        self.output = output
        self._archive = BatchLog(output / "archive", schema, company_bucket())
        self._time = time_column
        self._grace = 0
        self._ranges = {}
        self.steps = StepLog(output / "steps")

    def follow(
        self,
        feed: Feed,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        handler: Callable[[Step], None],
        horizon: timedelta | None = None,
    ) -> None:
        """Apply `transform` to each micro-batch, archive it, and pass its step to `handler`.

        An interrupted step is reprocessed on restart. For streams with pending results, `horizon`
        is how far past the maximum event time such a result can be.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            lookahead = horizon if should_close and feed.takes_all_at_once else None
            handler(self._record(2 * batch_id, transform(batch_df), lookahead))

        def on_idle(idle_time: timedelta) -> None:
            if should_close and idle_time >= horizon:
                self.close(handler, horizon)

        should_close, self._grace = feed.closing and horizon is not None, to_micros(
            feed.grace
        )
        # Spark replays an uncommitted micro-batch automatically, but does not track closing steps.
        if self.steps.recent and self.steps.recent[-1].is_closing:
            handler(self.steps.recent[-1])
        for_each_micro_batch(feed, table, self.output, on_batch, on_idle)
        if should_close:
            self.close(handler, horizon)

    def deliver(
        self,
        batch_id: int,
        batch_df: DataFrame,
        now: int,
        handler: Callable[[Step], None],
    ) -> None:
        """Process a micro-batch from a caller that supplies its own batch IDs and a trusted clock."""
        if self.steps.recent:
            handler(self.steps.recent[-1])
        if batch_id >= self.next_delivery():
            handler(self._record(2 * batch_id, batch_df, now=now))

    def next_delivery(self) -> int:
        """Return the lowest valid ID for a new micro-batch."""
        return self.steps.recent[-1].number // 2 + 1 if self.steps.recent else 0

    def delivery(self, step: Step) -> DataFrame:
        """Return the input rows of a step."""
        return self._archive.batch(step.number)

    def reach(self, step: Step) -> Reach:
        """Return the buckets a step affects and their start times; all other data is unaffected."""
        return Reach.of(self._time_ranges(step.number))

    def own_clock(self) -> Column:
        """Return the per-company watermark implied by a row: event time minus the grace period."""
        return F.timestamp_micros(F.unix_micros(self._time) - self._grace)

    def rows_since(self, scan_range: Reach, step: Step) -> DataFrame:
        """Return the rows in `scan_range` that were archived up to and including `step`."""
        first_step = self.steps.first_reaching(scan_range.earliest)
        return self._archive.read(
            first_step, step.number + 1, scan_range.covers(self._time)
        ).drop(BATCH)

    def close(self, handler: Callable[[Step], None], horizon: timedelta) -> None:
        """Flush pending results, first replaying the last step in case it was interrupted."""
        last_step = self.steps.recent[-1] if self.steps.recent else None
        if last_step and last_step.due < last_step.newest + to_micros(horizon):
            handler(last_step)
            handler(
                self._record(last_step.number + 1, self._archive.batch(None), horizon)
            )

    def _time_ranges(self, step_no: int) -> dict[int, tuple[int, int]]:
        if step_no not in self._ranges:
            self._ranges = {
                step_no: get_bucket_time_ranges(
                    self._archive.batch(step_no), self._time
                )
            }
        return self._ranges[step_no]

    def _record(
        self,
        step_no: int,
        batch_df: DataFrame,
        lookahead: timedelta | None = None,
        now: int = _MIN_TIMESTAMP_MICROS,
    ) -> Step:
        """Archive a batch as a step, unless that step is already recorded.

        If given, `lookahead` sets the watermark that far past the maximum event time.
        """
        for recorded_step in self.steps.recent:
            if recorded_step.number == step_no:
                return recorded_step
        self._archive.append(step_no, batch_df)
        prev_step = self.steps.recent[-1] if self.steps.recent else _INITIAL_STEP
        prev_leader = {prev_step.leader: prev_step.leader_time}
        time_ranges = self._time_ranges(step_no)
        max_by_bucket = {
            bucket: end for bucket, (_, end) in time_ranges.items()
        } or prev_leader
        bucket_times = [
            ts
            for ts in (prev_leader | max_by_bucket).values()
            if ts > _MIN_TIMESTAMP_MICROS
        ]
        max_event_time = max(prev_step.newest, *max_by_bucket.values())
        leader = max(max_by_bucket, key=max_by_bucket.get)
        if lookahead is not None:
            watermark = max_event_time + to_micros(lookahead)
        else:
            watermark = (
                max(now, median_low(bucket_times) - self._grace)
                if len(bucket_times) > 1
                else now
            )
        frontier = max(prev_step.frontier, max_event_time, watermark)
        step = Step(
            step_no, watermark, max_event_time, frontier, leader, max_by_bucket[leader]
        )
        self.steps.append(step)
        return step


class ChangelogTable:
    """A changelog of results, appended when due and retracted if late data invalidates them.

    Each step's batch contains its inserts and its retractions, the latter flagged `withdrawn`.
    """

    def __init__(self, timeline: Timeline, name: str, schema: str, time_column: str):
        bucket = company_bucket()
        self.log = BatchLog(
            timeline.output / name, f"{schema}, withdrawn boolean", bucket
        )
        self._timeline = timeline
        self._time = time_column

    def revise(self, step: Step, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Replace the rows of `old_df` with `new_df`, writing and returning only the difference."""
        columns = old_df.columns
        deltas = new_df.select(*columns, F.lit(1).alias("vote")).union(
            old_df.select("*", F.lit(-1))
        )
        net_deltas = (
            deltas.groupBy(*columns)
            .agg(F.sum("vote").alias("vote"))
            .filter("vote != 0")
        )
        changelog = net_deltas.select(*columns, (F.col("vote") < 0).alias("withdrawn"))
        return self.log.append(step.number, changelog)

    def read(self, scan_range: Reach | None = None, before: float = inf) -> DataFrame:
        """Return the active rows in `scan_range` after applying steps numbered below `before`."""
        return get_active_rows(self.entries(scan_range, before))

    def entries(self, scan_range: Reach | None, before: float) -> DataFrame:
        """Return all inserts and retractions in `scan_range` from steps numbered below `before`."""
        if scan_range is None:
            return self.log.read(before=before)
        first_step = self._timeline.steps.first_reaching(scan_range.earliest)
        return self.log.read(first_step, before, scan_range.covers(self._time))


def get_active_rows(entries: DataFrame) -> DataFrame:
    """Return the rows among stored `ChangelogTable` entries that no later batch has retracted."""
    columns = entries.drop("withdrawn", BATCH).columns
    row_struct = F.struct(*columns)
    retractions = entries.filter("withdrawn").select(
        row_struct.alias("gone"), F.col(BATCH).alias("gone_in")
    )
    is_retracted = (row_struct == F.col("gone")) & (F.col(BATCH) < F.col("gone_in"))
    return (
        entries.filter("NOT withdrawn")
        .join(retractions, is_retracted, "left_anti")
        .select(*columns)
    )
