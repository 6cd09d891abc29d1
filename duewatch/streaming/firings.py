"""Coalesce streaming change events using a debounce and cooldown, or a fixed schedule."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.dates import add_duration
from duewatch.operators.joins import skew_join
from duewatch.operators.pacing import (
    SIGNALS_PER_LANE,
    SPAN_COLUMNS,
    events_to_spans,
    firings,
    merge_slots,
    compute_scheduled_refreshes,
)
from duewatch.operators.snapshot import COMPANY_KEY
from duewatch.rules import DEFAULT_PACING, Pacing, to_micros
from duewatch.sinks.logs import BatchLog, MergedTable
from duewatch.streaming.deliveries import Feed, for_each_micro_batch
from duewatch.streaming.reach import Reach
from duewatch.streaming.steps import Step
from duewatch.streaming.timeline import ChangelogTable, Timeline, timestamp_literal
from duewatch.workspace import materialize, scratch_scope

REFRESH_SCHEDULE = timedelta(minutes=2)

_SLOTS_SCHEMA = (
    "company_id bigint, first_ts timestamp, last_ts timestamp, events bigint"
)
_FIRINGS_SCHEMA = (
    "company_id bigint, fired_at timestamp, first_ts timestamp, last_ts timestamp, events bigint, "
    "deferred boolean"
)
_TICKS_SCHEMA = (
    "company_id bigint, refresh_at timestamp, events bigint, longest_wait_us bigint"
)


class FiringTracker:
    """Publishes firings to `fired` once the stream advances past them; the rest stay pending."""

    def __init__(self, timeline: Timeline, pacing: Pacing):
        self.fired = ChangelogTable(timeline, "firings", _FIRINGS_SCHEMA, "fired_at")
        self.horizon = pacing.debounce + pacing.longest_wait
        self._open = BatchLog(
            timeline.output / "open_firings", f"{_FIRINGS_SCHEMA}, due boolean"
        )
        self._timeline, self._pacing = timeline, pacing

    @scratch_scope()
    def absorb(
        self,
        step: Step,
        span_updates: DataFrame,
        read_spans: Callable[[Reach], DataFrame],
    ) -> DataFrame:
        """Update the firings and return the revisions to those already published.

        `span_updates` holds the spans added in this step, plus retractions with negative `events`.
        `read_spans` returns all current spans in a lookback window. An event cannot alter an
        earlier firing, so only firings at or after a company's earliest updated event are stale.
        """
        # Events older than the horizon were each superseded by the next one, which cannot change.
        lookback = self._timeline.reach(step).back(self.horizon, self._pacing.debounce)
        published = self.fired.read(lookback.back(self._pacing.cooldown), step.number)
        pending = self._open.latest(step.number).filter("NOT due").drop("due")
        affected_companies = span_updates.groupBy("company_id").agg(
            F.min("first_ts").alias("since"), F.sum("events").alias("gained")
        )

        def join_affected(firings_df: DataFrame) -> DataFrame:
            return skew_join(
                firings_df, affected_companies.drop("gained"), COMPANY_KEY, "left"
            )

        spans = read_spans(lookback)
        recent_spans = skew_join(
            spans, affected_companies.drop("gained"), COMPANY_KEY
        ).drop("since")
        existing = join_affected(published.union(pending)).filter("since IS NOT NULL")
        # Materialize so that each use does not rescan the archive and the firings.
        restarts = materialize(
            _compute_restart_points(
                existing, affected_companies, recent_spans, lookback
            ),
            "restarts",
        )
        unaffected = join_affected(pending).filter(~_is_stale()).drop("since")
        split_by_day = self._is_crowded(restarts, step.newest - lookback.earliest)
        current = self._recompute(spans, restarts, split_by_day).unionByName(unaffected)
        stale = join_affected(published).filter(_is_stale()).drop("since")
        stored = self._open.append(step.number, self._with_due(current, stale, step))
        return self.fired.revise(step, stale, stored.filter("due"))

    def _with_due(
        self, firings_df: DataFrame, stale: DataFrame, step: Step
    ) -> DataFrame:
        """Add a `due` flag from the global clock, company clock and previously published firings."""
        timeline = self._timeline
        global_clock = timestamp_literal(step.due)
        if step.due >= step.newest + to_micros(self.horizon):
            return firings_df.withColumn("due", F.lit(True))
        times = timeline.delivery(step).select(
            "company_id", timeline.own_clock().alias("clock")
        )
        times = times.union(stale.select("company_id", "fired_at"))
        company_clocks = times.groupBy("company_id").agg(F.max("clock").alias("clock"))
        is_due = F.col("fired_at") <= F.greatest("clock", global_clock)
        return (
            skew_join(firings_df, company_clocks, COMPANY_KEY, "left")
            .withColumn("due", is_due)
            .drop("clock")
        )

    def _is_crowded(self, restarts: DataFrame, replayed_micros: float) -> bool:
        """Return whether the cooldown computation must be partitioned by day.

        Short replays skip the query because they have too few slots to exceed the limit.
        """
        pacing = self._pacing
        is_long_replay = replayed_micros > SIGNALS_PER_LANE * to_micros(pacing.debounce)
        cooldown_applies = pacing.cooldown > pacing.debounce
        return (
            cooldown_applies
            and is_long_replay
            and not restarts.filter(F.col("spans") > SIGNALS_PER_LANE).isEmpty()
        )

    def _recompute(
        self, spans: DataFrame, restarts: DataFrame, split_by_day: bool
    ) -> DataFrame:
        replayed = skew_join(spans, restarts, COMPANY_KEY).filter("first_ts >= restart")
        # Carry over the cooldown with a zero-event span that fires at the time of the last firing.
        seed_ts = add_duration("last_fired", -self._pacing.debounce)
        seed_spans = restarts.filter(seed_ts.isNotNull()).select(
            "company_id", seed_ts, seed_ts, F.lit(0)
        )
        firings_df = firings(
            replayed.select("company_id", *SPAN_COLUMNS).union(seed_spans),
            self._pacing,
            split_by_day,
        )
        carryover = restarts.select(
            "company_id", F.col("resumed_at").alias("first_ts"), "older"
        )
        return (
            skew_join(
                firings_df.filter("events > 0"),
                carryover,
                ["company_id", "first_ts"],
                "left",
            )
            .withColumn(
                "events", F.col("events") + F.coalesce("older.events", F.lit(0))
            )
            .withColumn("first_ts", F.coalesce("older.restart", "first_ts"))
            .drop("older")
        )


def _is_stale() -> Column:
    return (F.col("fired_at") >= F.col("since")).eqNullSafe(True)


def _compute_restart_points(
    existing: DataFrame,
    affected_companies: DataFrame,
    recent_spans: DataFrame,
    lookback: Reach,
) -> DataFrame:
    """Return each affected company's first event to replay, last valid firing and span count.

    A continuously active company has a single burst that began long before `lookback`. That
    `older` part is not reread. Its event count is the events in the stale firings, plus the net
    events added, minus those in `recent_spans`. It belongs to the firing starting at `resumed_at`.
    """
    restart = F.min(F.least("since", F.when(_is_stale(), F.col("first_ts")))).alias(
        "restart"
    )
    older_count = F.sum(
        F.coalesce(F.when(_is_stale(), F.col("events")), "gained", -F.col("recent"))
    )
    starts_before_lookback = F.col("restart") < lookback.start()
    recent_counts = recent_spans.select(
        "company_id",
        F.col("first_ts").alias("resumed_at"),
        F.col("events").alias("recent"),
    )
    return (
        existing.unionByName(affected_companies, allowMissingColumns=True)
        .unionByName(recent_counts, allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            restart,
            F.max(F.when(~_is_stale(), F.col("fired_at"))).alias("last_fired"),
            F.min("resumed_at").alias("resumed_at"),
            F.count("recent").alias("spans"),
            older_count.alias("events"),
        )
        .filter(F.col("restart").isNotNull())
        .withColumn(
            "older", F.when(starts_before_lookback, F.struct("restart", "events"))
        )
        .drop("events")
    )


def process_signal_stream(
    timeline: Timeline,
    feed: Feed,
    pacing: Pacing,
    on_firings: Callable[[Step, DataFrame], None] = lambda step, revisions: None,
) -> DataFrame:
    """Stream `change_events` and return the published firings.

    `on_firings` is called with the revisions from each step.
    """
    tracker = FiringTracker(timeline, pacing)

    def process_step(step: Step) -> None:
        batch_df = timeline.delivery(step)
        on_firings(
            step,
            tracker.absorb(
                step, batch_df, lambda lookback: timeline.rows_since(lookback, step)
            ),
        )

    def prepare_batch(events: DataFrame) -> DataFrame:
        return merge_slots(events_to_spans(events), pacing)

    timeline.follow(feed, "change_events", prepare_batch, process_step, tracker.horizon)
    return tracker.fired.read()


def create_signal_timeline(spark: SparkSession, output: str) -> Timeline:
    """Create the timeline for a stream of change events, which are archived as merged slots."""
    return Timeline(Folder(spark, output), _SLOTS_SCHEMA, "first_ts")


def stream_throttle(
    spark: SparkSession, feed: Feed, output: str, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Apply a debounce and cooldown, write the firings to `<output>/firings` and return them."""
    return process_signal_stream(create_signal_timeline(spark, output), feed, pacing)


def stream_debounce(
    spark: SparkSession, feed: Feed, output: str, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Write one firing per burst to `<output>/firings` and return the firings."""
    return stream_throttle(spark, feed, output, pacing.without_cooldown()).drop(
        "deferred"
    )


def stream_scheduled_refresh(
    spark: SparkSession, feed: Feed, output: str, every: timedelta = REFRESH_SCHEDULE
) -> DataFrame:
    """Aggregate events per scheduled refresh into `<output>/ticks` and return that table.

    Counts and maximum waits are order-independent, so a late event is simply merged into its tick.
    """
    folder = Folder(spark, output)
    ticks = MergedTable(folder / "ticks", _TICKS_SCHEMA, _merge_ticks)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        ticks.upsert(batch_id, compute_scheduled_refreshes(events, every))

    for_each_micro_batch(feed, "change_events", folder, process_batch)
    return ticks.read()


def _merge_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("company_id", "refresh_at").agg(
        F.sum("events").alias("events"),
        F.max("longest_wait_us").alias("longest_wait_us"),
    )
