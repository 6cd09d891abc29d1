"""Derive content changes, outages and current state from the watchers' log of file reads."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import period_index
from duewatch.operators.fingerprints import FILE_KEY
from duewatch.operators.ordering import with_previous

# Scan triggers that need special handling: watcher startup and the polling fallback.
START, POLL = "start", "poll"

READ_COLUMNS = ("seq", *FILE_KEY, "scan_id", "kind", "ts", "sha256")
CHANGE_COLUMNS = ("seq", *FILE_KEY, "scan_id", "ts", "old_sha256", "new_sha256")
READ_ORDER = ("ts", "seq")
_BLOCK_DURATION = timedelta(minutes=10)


def compare_reads(observations: DataFrame) -> DataFrame:
    """Deduplicate observations and add each file's previous reads and a `changed` flag.

    `last_read` is the previous observation and `last_readable` the previous one with a digest.
    A file's first observation is its baseline, and a failed read keeps the old digest.
    """
    read_struct = F.struct(*READ_ORDER, "sha256")
    lagged = with_previous(
        observations.select(*READ_COLUMNS).distinct(),
        FILE_KEY,
        READ_ORDER,
        period_index("ts", _BLOCK_DURATION),
        {
            "last_read": read_struct,
            "last_readable": F.when(_is_readable(), read_struct),
        },
    )
    digest_differs = ~F.col("sha256").eqNullSafe(F.col("last_readable.sha256"))
    return lagged.withColumn(
        "changed", F.col("last_read").isNotNull() & _is_readable() & digest_differs
    )


def detect_content_changes(observations: DataFrame) -> DataFrame:
    """Return observations whose content changed, with their `kind` and the file's `last_read_at`."""
    return (
        compare_reads(observations)
        .filter("changed")
        .withColumns(
            {"old_sha256": F.col("last_readable.sha256"), "new_sha256": F.col("sha256")}
        )
        .select(*CHANGE_COLUMNS, "kind", F.col("last_read.ts").alias("last_read_at"))
    )


def get_current_fingerprints(observations: DataFrame) -> DataFrame:
    """Return each file's latest digest, its freshness, and its change and revert counts."""
    read_struct = F.struct(*READ_ORDER, "sha256")
    digest_stats = (
        compare_reads(observations)
        .groupBy(*FILE_KEY, "sha256")
        .agg(
            F.max(read_struct).alias("last"),
            F.count("*").alias("reads"),
            F.count_if("changed").alias("changes"),
            F.max(F.when(F.col("changed"), F.col("ts"))).alias("last_changed_at"),
            F.count_if(F.col("last_read").isNull()).alias("baselines"),
        )
    )
    # A digest becomes current as the baseline or through a change. Every repeat is a revert.
    reverts = F.when(
        _is_readable(), F.col("baselines") + F.col("changes") - 1
    ).otherwise(0)
    return digest_stats.groupBy(*FILE_KEY).agg(
        F.max(F.when(_is_readable(), F.col("last")))["sha256"].alias("sha256"),
        F.max("last")["sha256"].isNotNull().alias("readable"),
        F.max("last")["ts"].alias("last_seen_at"),
        F.sum("reads").alias("reads"),
        F.sum("changes").alias("changes"),
        F.max("last_changed_at").alias("last_changed_at"),
        F.sum(reverts).alias("reverts"),
    )


def find_file_outages(observations: DataFrame) -> DataFrame:
    """Return each file's runs of consecutive failed reads, with their start, end and outcome.

    An outage's failed reads and the read that ends it share the same `last_readable` observation,
    which therefore serves as the grouping key.
    """
    ends_outage = F.col("last_read").isNotNull() & F.col("last_read.sha256").isNull()
    outcome = (
        F.when(F.col("back").isNull(), "still_missing")
        .when(F.col("last_readable").isNull(), "appeared")
        .when(F.col("back.sha256") == F.col("last_readable.sha256"), "same")
        .otherwise("changed")
    )
    return (
        compare_reads(observations)
        .filter(~_is_readable() | ends_outage)
        .groupBy(*FILE_KEY, "last_readable")
        .agg(
            F.min(F.struct(*READ_ORDER)).alias("first"),
            F.max(F.when(_is_readable(), F.struct("ts", "sha256"))).alias("back"),
            F.count_if(~_is_readable()).alias("failed_reads"),
        )
        .select(
            F.col("first.seq").alias("first_seq"),
            *FILE_KEY,
            F.col("first.ts").alias("missing_from"),
            F.col("back.ts").alias("back_at"),
            "failed_reads",
            outcome.alias("outcome"),
        )
    )


def find_downtime_changes(changes: DataFrame) -> DataFrame:
    """Return changes first detected at a restart, which a stateless watcher would miss.

    `changes` is the output of `detect_content_changes`. `next_change_at` is when the company's
    next regular (non-restart) change would have triggered a refresh anyway.
    """
    is_regular = F.col("kind") != START
    # Sort by descending time, with restarts first on ties, so that "next" is strictly later.
    with_next = with_previous(
        changes,
        ["company_id"],
        [-F.unix_micros("ts"), is_regular, "seq"],
        -period_index("ts", _BLOCK_DURATION),
        {"next_change_at": F.when(is_regular, F.col("ts"))},
    )
    return with_next.filter(~is_regular).select(
        "seq", *FILE_KEY, "ts", "last_read_at", "next_change_at"
    )


def _is_readable() -> Column:
    return F.col("sha256").isNotNull()
