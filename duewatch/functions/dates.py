"""Date and timestamp helpers for ISO 8601 and custom formats, independent of session time zone."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.text import first_match
from duewatch.rules import to_micros

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
_TIMEZONE_PATTERN = rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
_VALID_ISO_PATTERN = (
    rf"\A *+(?={_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)? *+\z)"
)

_FORMAT_TOKEN_PATTERN = re.compile("(YYYY|MM|DD|hh|mm|ss)")

# Fallback formats tried in order after ISO 8601, e.g. "DD/MM/YYYY" or "MM-DD-YYYY hh:mm".
# Each token matches exactly one ASCII digit per letter; leading and trailing spaces are allowed.
DateFormats = Sequence[str]
DAY_FIRST_FORMATS = ("DD/MM/YYYY",)


def parse_day(text: Column, formats: DateFormats = ()) -> Column:
    """Parse the calendar date as written, ignoring any UTC offset; null if unparseable."""
    return F.coalesce(
        *map(_parse_iso_date, (text, *(_to_iso_string(text, fmt) for fmt in formats)))
    )


def parse_instant(text: Column, formats: DateFormats = ()) -> Column:
    """Parse a timestamp, defaulting the offset to UTC and the time to midnight; null if invalid."""
    return F.coalesce(
        *map(
            _parse_iso_timestamp,
            (text, *(_to_iso_string(text, fmt) for fmt in formats)),
        )
    )


def _to_iso_string(text: Column, fmt: str) -> Column:
    """Convert a string in format `fmt` to ISO format; null if it does not match."""
    tokens = _FORMAT_TOKEN_PATTERN.findall(fmt)
    if len(set(tokens)) < len(tokens) or not {"YYYY", "MM", "DD"} <= set(tokens):
        raise ValueError(
            f"the date format {fmt!r} needs YYYY, MM and DD, and no field twice"
        )
    pattern = (
        r"\A *"
        + _FORMAT_TOKEN_PATTERN.sub(lambda m: rf"(\d{{{len(m[0])}}})", re.escape(fmt))
        + r" *\z"
    )
    group_refs = {token: f"${index}" for index, token in enumerate(tokens, start=1)}
    replacement = _FORMAT_TOKEN_PATTERN.sub(
        lambda m: group_refs.get(m[0], "00"), "YYYY-MM-DD hh:mm:ss"
    )
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def _parse_iso_date(text: Column) -> Column:
    return first_match(text, f"{_VALID_ISO_PATTERN}({_DATE_PATTERN})").try_cast("date")


def _parse_iso_timestamp(text: Column) -> Column:
    local_datetime = first_match(
        text, f"{_VALID_ISO_PATTERN}({_DATE_PATTERN}(?:{_TIME_PATTERN})?)"
    )
    utc_string = F.concat(
        local_datetime, F.when(text.contains(":"), "Z").otherwise(" 00:00:00Z")
    )
    # Apply the offset separately because the timestamp cast rejects offsets beyond 18 hours.
    offset = first_match(text, r"([+-]\d\d:\d\d)").try_cast("interval hour to minute")
    return utc_string.try_cast("timestamp") - F.coalesce(offset, F.make_dt_interval())


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `duration` containing the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def age_in_days(start_date: Column | str, as_of: date) -> Column:
    """Return the number of days from `start_date` to `as_of`."""
    return F.datediff(F.lit(as_of), start_date)
