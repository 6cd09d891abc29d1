"""Cooldown for high-volume companies whose history has no idle gap to partition on.

The only state carried from one day to the next is the due time of the day's last burst. A day's
outgoing due time is a piecewise function of its incoming due time, with a few pieces that are each
a constant or a shift. The functions are built for all days in parallel (one row per piece) and
composed sequentially to find each day's incoming due time. All days are then replayed in parallel.
Times are epoch microseconds.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.operators.row_streams import map_row_streams
from duewatch.rules import Pacing, to_micros
from duewatch.workspace import materialize

_DAY_KEY = ["company_id", "day"]
_MIN_TIME_SENTINEL = -(1 << 62)


def cooled_down_by_day(bursts: DataFrame, pacing: Pacing) -> DataFrame:
    """Apply the cooldown to bursts and return one row per firing.

    `bursts` must have `company_id`, `day`, `first_ts`, `last_ts` and `events`.
    """

    def map_sorted_partitions(
        df: DataFrame, keys: list[str], sort_col: str, func, output_cols: str
    ) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*_DAY_KEY, sort_col)
        schema = ", ".join(
            f"{name} bigint" for name in (*_DAY_KEY, *output_cols.split())
        )
        return map_row_streams(sorted_df, func, schema)

    intervals = to_micros(pacing.debounce), to_micros(pacing.cooldown)
    time_cols = (F.unix_micros(name).alias(name) for name in ("first_ts", "last_ts"))
    bursts = materialize(bursts.select(*_DAY_KEY, *time_cols, "events"), "bursts")
    pieces = map_sorted_partitions(
        bursts,
        _DAY_KEY,
        "first_ts",
        partial(_build_daily_transitions, *intervals),
        "low value slope",
    )
    incoming_due = map_sorted_partitions(
        pieces, ["company_id"], "low", _compose_daily_transitions, "due"
    )
    replay = partial(_replay_daily_bursts, *intervals)
    segments = map_sorted_partitions(
        bursts.join(incoming_due, _DAY_KEY),
        _DAY_KEY,
        "first_ts",
        replay,
        "due first last n opens inner",
    )

    # Only a day's first and last segments can belong to a firing that spans midnight.
    partition_cols = "company_id", F.when(F.col("inner") == 1, F.col("day"))
    firing_id = F.sum("opens").over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return (
        segments.withColumn("firing", firing_id)
        .groupBy(*partition_cols, "firing")
        .agg(
            F.timestamp_micros(F.max("due")).alias("fired_at"),
            F.timestamp_micros(F.min("first")).alias("first_ts"),
            F.timestamp_micros(F.max("last")).alias("last_ts"),
            F.sum("n").alias("events"),
        )
    )


def _build_daily_transitions(
    debounce: int, cooldown: int, bursts: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the pieces of each day's transition function.

    A piece maps an incoming due time, from lower bound `low` upward, to `value + slope * time`.
    """
    for day_key, day_bursts in groupby(bursts, itemgetter(0, 1)):
        shifts, constants = None, {}
        for *_, first_ts, last_ts, _ in day_bursts:
            if shifts is None:
                shifts = [(_MIN_TIME_SENTINEL, first_ts + cooldown + 2 * debounce, 0)]
            earliest_due = last_ts + debounce
            next_shifts = []
            next_constants = defaultdict(list)
            for due, lower_bounds in constants.items():
                next_constants[
                    max(earliest_due, due + cooldown * (first_ts > due))
                ] += lower_bounds
            for low, high, shift in shifts:
                split = min(max(first_ts - shift, low), high)
                for start, stop, offset in (
                    (low, split, shift + cooldown),
                    (split, high, shift),
                ):
                    constant_end = min(max(earliest_due - offset, start), stop)
                    if start < constant_end:
                        next_constants[earliest_due].append(start)
                    if constant_end < stop:
                        next_shifts.append((constant_end, stop, offset))
            shifts, constants = next_shifts, next_constants
        yield from ((*day_key, low, shift, 1) for low, _, shift in shifts)
        yield from (
            (*day_key, low, due, 0)
            for due, lower_bounds in constants.items()
            for low in lower_bounds
        )


def _compose_daily_transitions(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for company_id, company_pieces in groupby(pieces, itemgetter(0)):
        due = _MIN_TIME_SENTINEL
        for day, day_pieces in groupby(company_pieces, itemgetter(1)):
            yield company_id, day, due
            *_, value, slope = max(piece for piece in day_pieces if piece[2] <= due)
            due = value + slope * due


def _replay_daily_bursts(
    debounce: int, cooldown: int, bursts: Iterable[tuple]
) -> Iterator[tuple]:
    for (*day_key, due), day_bursts in groupby(bursts, itemgetter(0, 1, 5)):
        segment_start = None
        segment_end = None
        pending_events = 0
        starts_firing = 0
        is_inner = 0
        for *_, first_ts, last_ts, events, _ in day_bursts:
            has_fired = first_ts > due
            if has_fired and segment_start is not None:
                yield *day_key, due, segment_start, segment_end, pending_events, starts_firing, is_inner
                segment_start, is_inner = None, 1
            if segment_start is None:
                segment_start = first_ts
                pending_events = 0
                starts_firing = int(has_fired)
            segment_end = last_ts
            pending_events = pending_events + events
            due = max(last_ts + debounce, due + cooldown * has_fired)
        yield *day_key, due, segment_start, segment_end, pending_events, starts_firing, 0
