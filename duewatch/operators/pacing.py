"""Debounce and throttle each company's change events into refresh firings.

Events are represented as spans (`first_ts`, `last_ts`, `events`) and aggregated in stages, so that
no single task processes all the rows of a high-volume company:

1. Slots. Events in the same debounce-length slot always fire together and are merged map-side.
   At the default debounce, this caps a company at 8,640 rows per day regardless of event volume.
2. Bursts. Slots are sessionized into bursts per company and day.
3. Lanes. Bursts separated from both day boundaries by a long enough inactivity gap are independent
   of other days. Only the rest go to the company's shared lane, which is processed across days.
   If a company has too many events for one lane, the `cooldown` module partitions it by day.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from math import inf
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.dates import (
    micros_between,
    period_index,
    add_duration,
    to_utc_date,
)
from duewatch.operators.cooldown import cooled_down_by_day
from duewatch.operators.joins import disable_broadcast, skew_join
from duewatch.operators.ordering import with_running_count
from duewatch.operators.row_streams import map_row_streams
from duewatch.rules import DEFAULT_PACING, Pacing, to_micros

SPAN_COLUMNS = ("first_ts", "last_ts", "events")
FIRING_COLUMNS = ("company_id", "fired_at", *SPAN_COLUMNS)
SIGNALS_PER_LANE = 100_000
_DAY = timedelta(days=1)


def events_to_spans(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Convert rows with `company_id` and `ts` to spans, each counting as `weight` events."""
    ts = F.col("ts")
    return events.select(
        "company_id",
        ts.alias("first_ts"),
        ts.alias("last_ts"),
        F.lit(weight).alias("events"),
    )


def merge_slots(spans: DataFrame, pacing: Pacing) -> DataFrame:
    """Merge the spans in each debounce-length slot. This does not affect the resulting firings."""
    slot = period_index("first_ts", pacing.debounce).alias("slot")
    return _merged(spans, "company_id", slot).drop("slot")


def debounce_events(events: DataFrame, pacing: Pacing = DEFAULT_PACING) -> DataFrame:
    """Return one firing per burst, one debounce interval after its last event.

    A gap exactly equal to the debounce interval continues the burst.
    """
    return firings(events_to_spans(events), pacing.without_cooldown()).drop("deferred")


def throttle_events(
    events: DataFrame,
    pacing: Pacing = DEFAULT_PACING,
    signals_per_lane: int = SIGNALS_PER_LANE,
) -> DataFrame:
    """Debounce events and enforce the cooldown by deferring firings, never dropping them."""
    return firings(
        events_to_spans(events), pacing, has_skewed_company(events, signals_per_lane)
    )


def has_skewed_company(
    events: DataFrame, signals_per_lane: int = SIGNALS_PER_LANE
) -> bool:
    """Return whether any company has more rows than one task should process sequentially."""
    counts = events.groupBy("company_id").count()
    return not counts.filter(F.col("count") > signals_per_lane).isEmpty()


def firings(spans: DataFrame, pacing: Pacing, by_day: bool = False) -> DataFrame:
    """Compute the firings for `spans`; `deferred` marks those delayed by the cooldown."""
    slots = merge_slots(spans, pacing).withColumn("day", period_index("first_ts", _DAY))
    bursts = _with_lane(
        _sessionize_bursts(slots, ["company_id", "day"], pacing), pacing
    )
    debounce_end = add_duration("last_ts", pacing.debounce)
    # Bursts end more than one debounce interval apart, so a cooldown up to that long has no effect.
    if pacing.cooldown <= pacing.debounce:
        refreshes = _sessionize_bursts(
            bursts, ["company_id", "lane"], pacing
        ).withColumn("fired_at", debounce_end)
    else:
        refreshes = (cooled_down_by_day if by_day else _apply_cooldown)(bursts, pacing)
    return refreshes.select(
        *FIRING_COLUMNS, (F.col("fired_at") > debounce_end).alias("deferred")
    )


def _merged(spans: DataFrame, *keys: Column | str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
    )


def _sessionize_bursts(
    spans: DataFrame, keys: Sequence[str], pacing: Pacing
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("first_ts")
    is_new_burst = micros_between(
        F.lag("last_ts").over(time_window), "first_ts"
    ) > to_micros(pacing.debounce)
    sessionized = spans.withColumn("burst", F.count_if(is_new_burst).over(time_window))
    return _merged(sessionized, *keys, "burst").drop("burst")


def _with_lane(bursts: DataFrame, pacing: Pacing) -> DataFrame:
    """Add `lane`: the day for bursts between that day's first and last reset gap, else null."""
    day_window = Window.partitionBy("company_id", "day")
    time_window = day_window.orderBy("first_ts")
    day_start = F.timestamp_micros(F.col("day") * to_micros(_DAY))
    # The previous day's last slot may extend past midnight.
    prev_end = F.coalesce(
        F.lag("last_ts").over(time_window), add_duration(day_start, pacing.debounce)
    )
    next_start = F.coalesce(
        F.lead("first_ts").over(time_window), add_duration(day_start, _DAY)
    )
    reset_gap = to_micros(pacing.reset_gap)
    start = F.col("first_ts")
    lower_bound = F.min(
        F.when(micros_between(prev_end, start) > reset_gap, start)
    ).over(day_window)
    upper_bound = F.max(
        F.when(micros_between("last_ts", next_start) > reset_gap, start)
    ).over(day_window)
    return bursts.withColumn(
        "lane", F.when(start.between(lower_bound, upper_bound), F.col("day"))
    )


def _apply_cooldown(bursts: DataFrame, pacing: Pacing) -> DataFrame:
    """Apply the cooldown row by row.

    Each firing depends on the previous one, which a window function cannot express.
    """
    sorted_bursts = (
        bursts.repartition("company_id", "lane")
        .sortWithinPartitions("company_id", "first_ts")
        .select(
            "company_id", F.unix_micros("first_ts"), F.unix_micros("last_ts"), "events"
        )
    )
    generate = partial(
        _generate_firings, to_micros(pacing.debounce), to_micros(pacing.cooldown)
    )
    refreshes = map_row_streams(
        sorted_bursts, generate, ", ".join(f"{name} bigint" for name in FIRING_COLUMNS)
    )
    timestamp_cols = ("fired_at", "first_ts", "last_ts")
    return refreshes.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )


def _generate_firings(
    debounce: int, cooldown: int, bursts: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield firings from bursts sorted by company and time, using constant memory."""
    for company_id, company_bursts in groupby(bursts, key=itemgetter(0)):
        cooldown_end = -inf
        pending_since = inf
        pending_count = 0
        for (_, first_ts, last_ts, events), next_burst in pairwise(
            chain(company_bursts, [None])
        ):
            pending_since = min(pending_since, first_ts)
            pending_count = pending_count + events
            fire_at = max(last_ts + debounce, cooldown_end)
            if next_burst is None or next_burst[1] > fire_at:
                yield company_id, fire_at, pending_since, last_ts, pending_count
                cooldown_end = fire_at + cooldown
                pending_since = inf
                pending_count = 0


def compute_refresh_latency(
    events: DataFrame, refreshes: DataFrame, pacing: Pacing
) -> DataFrame:
    """Compute exact latency statistics per company from events and `throttle_events` output."""
    bucket_size = max(pacing.longest_wait, timedelta(minutes=1))
    buckets = F.sequence(
        period_index("first_ts", bucket_size), period_index("last_ts", bucket_size)
    )
    # Firings are at least `longest_wait` apart, so each event joins to only a few per time bucket.
    matched_events = skew_join(
        events.groupBy("company_id", "ts")
        .count()
        .withColumn("stretch", period_index("ts", bucket_size)),
        disable_broadcast(refreshes.withColumn("stretch", F.explode(buckets))),
        ["company_id", "stretch"],
    ).filter(F.col("ts").between(F.col("first_ts"), F.col("last_ts")))
    is_last_event = F.col("ts") == F.col("last_ts")
    wait_counts = matched_events.groupBy(
        "company_id", micros_between("ts", "fired_at").alias("wait")
    ).agg(
        F.sum("count").alias("events"),
        F.count_if(is_last_event).alias("refreshes"),
        F.count_if(is_last_event & F.col("deferred")).alias("deferred"),
    )
    block = F.floor(F.col("wait") / to_micros(timedelta(seconds=1)))

    def wait_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("running") * 100 >= F.col("overall") * percent, F.col("wait"))
        )

    return (
        with_running_count(
            wait_counts, ["company_id"], ["wait"], block, F.col("events")
        )
        .groupBy("company_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("events", "refreshes", "deferred")),
            wait_percentile(50).alias("median_wait_us"),
            wait_percentile(95).alias("p95_wait_us"),
            F.max("wait").alias("max_wait_us"),
        )
    )


def compute_refresh_savings(
    observations: DataFrame, changes: DataFrame, pacing: Pacing
) -> DataFrame:
    """Count the rows at each stage, from scans to refreshes, per company and UTC day."""
    scans = observations.select(
        "company_id", to_utc_date("ts").alias("day"), "scan_id"
    ).distinct()
    stages = {
        "scans": scans,
        "changes": changes.withColumn("day", to_utc_date("ts")),
        "debounced": debounce_events(changes, pacing).withColumn(
            "day", to_utc_date("fired_at")
        ),
        "refreshes": throttle_events(changes, pacing).withColumn(
            "day", to_utc_date("fired_at")
        ),
    }
    tagged_stages = (
        df.select("company_id", "day", F.lit(name).alias("stage"))
        for name, df in stages.items()
    )
    counts = (F.count_if(F.col("stage") == name).alias(name) for name in stages)
    return (
        reduce(DataFrame.union, tagged_stages).groupBy("company_id", "day").agg(*counts)
    )


def compute_scheduled_refreshes(events: DataFrame, interval: timedelta) -> DataFrame:
    """Group events by the first fixed-interval refresh scheduled strictly after them."""
    tumbling_window = F.window("ts", f"{to_micros(interval)} microseconds")
    return (
        events.groupBy("company_id", tumbling_window)
        .agg(F.count("*").alias("events"), F.min("ts").alias("first_ts"))
        .select(
            "company_id",
            F.col("window.end").alias("refresh_at"),
            "events",
            micros_between("first_ts", "window.end").alias("longest_wait_us"),
        )
    )
