"""Crawl-based file change detection: baseline, polling fallback and fingerprint state."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.messages import POLLED_CHANGE, build_message
from duewatch.functions.paths import base_name
from duewatch.operators import fingerprints
from duewatch.operators.fingerprints import FILE_KEY
from duewatch.operators.notices import NOTICE_KEY, build_startup_notices
from duewatch.sinks.logs import BATCH, BatchLog, create_empty_df
from duewatch.sinks.outbox import enqueue_messages
from duewatch.workspace import materialize, run_concurrently

_STATE_SCHEMA = "company_id bigint, path string, sha256 string"
_CHANGE_SCHEMA = (
    "company_id bigint, path string, crawl_no int, old_sha256 string, new_sha256 string, "
    "message string"
)


class StateVersion(NamedTuple):
    """A state version, with the crawl it reflects and the number of crawls that preceded it."""

    number: int
    crawl_no: int
    round_no: int


class FingerprintState:
    """Versioned fingerprint store. Each run writes a full new version, and the latest is current."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def current(self) -> StateVersion | None:
        """Return the latest fully written version, or None if there is none."""
        newest_first = sorted(self._versions(), reverse=True)
        return next(
            (v for v in newest_first if (self._place(v) / "_SUCCESS").exists()), None
        )

    def latest(self) -> DataFrame:
        """Read the fingerprints of the current version."""
        spark = self._folder.spark
        version = self.current()
        if version is None:
            return create_empty_df(spark, _STATE_SCHEMA)
        return spark.read.schema(_STATE_SCHEMA).parquet(self._place(version).path)

    def next_crawl(self) -> int:
        """Return the number to assign to a crawl that does not have one."""
        return version.crawl_no + 1 if (version := self.current()) else 0

    def round_of(self, crawl_no: int) -> int:
        """Return the next round number, or the current one if this is a rerun of the stored crawl."""
        version = self.current()
        return version.round_no + (crawl_no != version.crawl_no) if version else 0

    def store(self, crawl_no: int, df: DataFrame) -> None:
        """Write the fingerprints as the new current version."""
        version_no = (
            max((version.number for version in self._versions()), default=-1) + 1
        )
        version_dir = self._place(
            StateVersion(version_no, crawl_no, self.round_of(crawl_no))
        )
        writer = df.select(*FILE_KEY, "sha256").write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            version_dir.path
        )

    def _versions(self) -> list[StateVersion]:
        return [
            StateVersion(*map(int, name.split("_"))) for name in self._folder.names()
        ]

    def _place(self, version: StateVersion) -> Folder:
        return self._folder / "_".join(map(str, version))


def fingerprint_state(spark: SparkSession, output: str) -> FingerprintState:
    """Return the fingerprint store under `output`."""
    return FingerprintState(Folder(spark, output) / "fingerprints")


def start_watching(
    manifest: DataFrame, crawl: DataFrame, crawl_no: int, output: str
) -> DataFrame:
    """Store a baseline crawl, enqueue warnings and startup notices, and return the check results."""
    spark = manifest.sparkSession
    check_results = materialize(
        fingerprints.run_startup_check(manifest, crawl), "startup"
    )
    notices = build_startup_notices(check_results).withColumn(
        "crawl_no", F.lit(crawl_no)
    )
    run_concurrently(
        spark,
        lambda: fingerprint_state(spark, output).store(crawl_no, check_results),
        lambda: enqueue_messages(notices, f"{output}/startup_notices", NOTICE_KEY),
    )
    return check_results


def advance_fingerprints(
    stored: DataFrame, crawled: DataFrame, crawl_no: int, output: str
) -> DataFrame:
    """Compare a crawl's fingerprints with `stored`, store the next state, and return the diff."""
    diff = materialize(fingerprints.diff_fingerprints(stored, crawled), "diff")
    fingerprint_state(crawled.sparkSession, output).store(
        crawl_no, fingerprints.build_next_state(diff)
    )
    return diff


def poll_file_changes(
    manifest: DataFrame,
    listing: DataFrame,
    output: str,
    on_round: Callable[
        [int, DataFrame, DataFrame], None
    ] = lambda round_no, crawled, changes: None,
) -> DataFrame:
    """Process the crawls that are newer than the stored state, and return the change log.

    If no state is stored, the first crawl is the baseline. The next state is derived from the
    logged changes, so a crash between the two writes neither loses nor duplicates a change, even if
    the files change again in the meantime. `on_round` is called before each round's state is stored.
    """
    spark = manifest.sparkSession
    state = fingerprint_state(spark, output)
    change_log = BatchLog(Folder(spark, output) / "polled_changes", _CHANGE_SCHEMA)
    last_version = state.current()
    unprocessed = (
        listing
        if last_version is None
        else listing.filter(F.col("crawl_no") > last_version.crawl_no)
    )
    digests = materialize(unprocessed.sortWithinPartitions("crawl_no"), "digests")
    for crawl_no in fingerprints.get_crawl_numbers(digests):
        crawl = digests.filter(F.col("crawl_no") == crawl_no)
        crawled = fingerprints.fingerprint_files(manifest, crawl)
        crawled = crawled.withColumn("crawl_no", F.lit(crawl_no))
        round_no = state.round_of(crawl_no)
        logged_changes = change_log.batch(None)
        next_state = crawled
        if round_no > 0:
            stored = state.latest()
            logged_changes = change_log.append(
                crawl_no, _detect_polled_changes(stored, crawled)
            )
            changed = logged_changes.withColumnRenamed("new_sha256", "sha256")
            next_state = fingerprints.build_next_state(
                fingerprints.diff_fingerprints(stored, changed)
            )
        on_round(round_no, crawled, logged_changes)
        state.store(crawl_no, next_state)
    return change_log.read().drop(BATCH)


def _detect_polled_changes(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    readable = crawled.filter("sha256 IS NOT NULL").withColumnRenamed(
        "sha256", "new_sha256"
    )
    joined = readable.join(
        stored.withColumnRenamed("sha256", "old_sha256"), FILE_KEY, "left"
    )
    return joined.filter("new_sha256 IS DISTINCT FROM old_sha256").select(
        *FILE_KEY,
        "crawl_no",
        "old_sha256",
        "new_sha256",
        build_message(POLLED_CHANGE, base_name("path")),
    )
