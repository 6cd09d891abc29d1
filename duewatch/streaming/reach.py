"""Per-bucket lookback windows, so a late row reprocesses history for only a few companies."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import timedelta
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.rules import to_micros
from duewatch.sinks.logs import BUCKET

_COMPANY_BUCKET_EXPR = "int(pmod(xxhash64(company_id), 256))"
_MICROS_PER_DAY = to_micros(timedelta(days=1))


def company_bucket() -> Column:
    """Return the hash bucket in which a company's rows are stored."""
    return F.expr(_COMPANY_BUCKET_EXPR)


def get_bucket_time_ranges(
    df: DataFrame, time_column: str
) -> dict[int, tuple[int, int]]:
    """Return the min and max timestamp of each non-empty bucket, in epoch microseconds."""
    micros = F.unix_micros(time_column)
    ranges = df.groupBy(company_bucket()).agg(F.min(micros), F.max(micros)).collect()
    return {
        bucket: (min_ts, max_ts)
        for bucket, min_ts, max_ts in ranges
        if min_ts is not None
    }


class Reach:
    """A lookback window: the earliest timestamp to read for each affected company bucket."""

    def __init__(self, start_by_bucket: Mapping[int, int]):
        self._starts = start_by_bucket
        self.earliest = min(start_by_bucket.values(), default=inf)

    @classmethod
    def of(cls, ranges: Mapping[int, tuple[int, int]]) -> "Reach":
        """Build a lookback window from the result of `get_bucket_time_ranges`.

        Start times are rounded down to whole days from the earliest one to keep filters short.
        """
        earliest = min((start for start, _ in ranges.values()), default=0)
        return cls(
            {
                bucket: ts - (ts - earliest) % _MICROS_PER_DAY
                for bucket, (ts, _) in ranges.items()
            }
        )

    def back(
        self, offset: timedelta, granularity: timedelta = timedelta.resolution
    ) -> "Reach":
        """Return a window that starts `offset` earlier, floored to a multiple of `granularity`."""
        shifted = {
            bucket: start - to_micros(offset) for bucket, start in self._starts.items()
        }
        return Reach(
            {bucket: ts - ts % to_micros(granularity) for bucket, ts in shifted.items()}
        )

    def covers(self, time_column: str) -> Column:
        """Return a bucket and time filter on stored rows that supports Parquet pushdown."""
        predicates = [
            f"{BUCKET} IN {buckets} AND {time_column} >= {ts}"
            for ts, buckets in self._groups()
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def touches(self) -> Column:
        """Return a bucket-only filter for stored rows that have no time column."""
        return F.expr(f"{BUCKET} IN ({', '.join(map(str, self._starts)) or 'NULL'})")

    def start(self) -> Column:
        """Return the window start for each row's company, or null if its bucket is not included."""
        cases = [
            f"if({_COMPANY_BUCKET_EXPR} IN {buckets}, {ts}, NULL)"
            for ts, buckets in self._groups()
        ]
        return F.expr(f"coalesce({', '.join([*cases, 'timestamp(NULL)'])})")

    def _groups(self) -> list[tuple[str, str]]:
        buckets_by_start = defaultdict(list)
        for bucket, start in sorted(self._starts.items()):
            buckets_by_start[start].append(str(bucket))
        return [
            (f"timestamp_micros({ts})", f"({', '.join(buckets)})")
            for ts, buckets in buckets_by_start.items()
        ]
