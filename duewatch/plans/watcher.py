"""File watcher plans: crawl fingerprinting, change detection and throttled refreshes."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.jobs import watcher as jobs
from duewatch.operators import fingerprints, notices, observations
from duewatch.operators import pacing as paced
from duewatch.plans.inputs import resolve_output_folder
from duewatch.rules import DEFAULT_PACING, Pacing
from duewatch.sinks.outbox import enqueue_messages
from duewatch.sources.files import crawl_files
from duewatch.sources.tables import read_table, read_tables
from duewatch.streaming import polling
from duewatch.workspace import materialize, scratch_scope

# Default timestamp of the polling baseline. Jobs never read the system clock.
POLLING_START = datetime(2025, 6, 30, 12, tzinfo=UTC)
POLLING_INTERVAL = timedelta(seconds=30)


def watcher_startup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Check the manifest's folders and files, store the baseline, and select event or polling mode.

    Uses the first recorded crawl, or crawls the `files` folder if one is given.
    """
    manifest = read_table(spark, data_dir, "watch_manifest")
    output = resolve_output_folder(spark, output)
    listing = _load_listing(
        spark, data_dir, files, jobs.fingerprint_state(spark, output).next_crawl()
    )
    first_crawl = min(fingerprints.get_crawl_numbers(listing), default=0)
    return jobs.start_watching(
        manifest, listing.filter(F.col("crawl_no") == first_crawl), first_crawl, output
    )


def poll_file_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Log content changes to manifest files between crawls and persist the fingerprint state.

    If `files` is given, each call crawls that folder once.
    """
    manifest = read_table(spark, data_dir, "watch_manifest")
    output = resolve_output_folder(spark, output)
    crawl_no = jobs.fingerprint_state(spark, output).next_crawl()
    with scratch_scope():
        listing = _load_listing(spark, data_dir, files, crawl_no)
        return jobs.poll_file_changes(manifest, listing, output)


def poll_and_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
    start: datetime = POLLING_START,
    poll_interval: timedelta = POLLING_INTERVAL,
    pacing: Pacing = DEFAULT_PACING,
    keep_pending: bool = False,
) -> DataFrame:
    """Poll manifest files, enqueue change notifications, refresh snapshots and log every run.

    If `files` is given, each call runs one polling cycle over that folder. Refreshes still
    pending after the last cycle are flushed unless `keep_pending` is set.
    """
    manifest, pages = read_tables(spark, data_dir, "watch_manifest", "api_pages")
    output = resolve_output_folder(spark, output)
    timing_args = start, poll_interval, pacing, not keep_pending
    crawl_no = jobs.fingerprint_state(spark, output).next_crawl()
    with scratch_scope():
        listing = _load_listing(spark, data_dir, files, crawl_no)
        return polling.poll_and_refresh(manifest, listing, pages, output, *timing_args)


def manifest_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct folders to watch for each company, in sorted order."""
    return fingerprints.list_manifest_folders(
        read_table(spark, data_dir, "watch_manifest")
    )


def audit_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected paths that are missing, unreadable or of the wrong type in each crawl."""
    manifest = read_table(spark, data_dir, "watch_manifest")
    return fingerprints.audit_missing_inputs(manifest, _load_listing(spark, data_dir))


def fingerprint_files(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Return the SHA-256 of each manifest file in the latest crawl, or under `files` if given."""
    listing = _load_listing(spark, data_dir, files)
    latest_listing = listing.filter(
        F.col("crawl_no") == listing.agg(F.max("crawl_no")).scalar()
    )
    return fingerprints.fingerprint_files(
        read_table(spark, data_dir, "watch_manifest"), latest_listing
    )


def diff_fingerprints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare file fingerprints between the last two crawls and persist the updated state."""
    listing = _load_listing(spark, data_dir)
    *earlier_crawls, latest_crawl = fingerprints.get_crawl_numbers(listing) or [0]
    previous_files, current_files = (
        listing.filter(F.col("crawl_no").isin(crawl_numbers) & ~F.col("is_dir"))
        for crawl_numbers in (earlier_crawls[-1:], [latest_crawl])
    )
    return jobs.advance_fingerprints(
        previous_files,
        current_files,
        latest_crawl,
        resolve_output_folder(spark, output),
    )


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the observation log to content changes."""
    return _read_content_changes(spark, data_dir).select(*observations.CHANGE_COLUMNS)


def change_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one message per scan listing the changed files."""
    manifest = read_table(spark, data_dir, "watch_manifest")
    return notices.build_change_digest(_read_content_changes(spark, data_dir), manifest)


def current_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the watcher state from its log, with freshness and activity metrics per file."""
    return observations.get_current_fingerprints(
        read_table(spark, data_dir, "observations")
    )


def file_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when files were missing or unreadable, and whether their content changed."""
    return observations.find_file_outages(read_table(spark, data_dir, "observations"))


def changes_while_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that would be missed if fingerprints were not persisted across restarts."""
    return observations.find_downtime_changes(
        materialize(_read_content_changes(spark, data_dir), "changes")
    )


def debounce_events(
    spark: SparkSession, data_dir: str, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Debounce change events into one refresh trigger per burst."""
    return paced.debounce_events(read_table(spark, data_dir, "change_events"), pacing)


def throttle_events(
    spark: SparkSession, data_dir: str, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Compute refresh triggers from change events, applying both the debounce and the cooldown."""
    return paced.throttle_events(read_table(spark, data_dir, "change_events"), pacing)


def refresh_latency(
    spark: SparkSession, data_dir: str, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Compute change-to-refresh latency for each company."""
    events = read_table(spark, data_dir, "change_events")
    triggers = materialize(paced.throttle_events(events, pacing), "firings")
    return paced.compute_refresh_latency(events, triggers, pacing)


def refresh_savings(
    spark: SparkSession, data_dir: str, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Measure the daily work saved by each of the fingerprint check, debounce and cooldown."""
    log = read_table(spark, data_dir, "observations")
    return paced.compute_refresh_savings(
        log, materialize(_read_content_changes(spark, data_dir), "changes"), pacing
    )


def watcher_notifications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = DEFAULT_PACING,
) -> DataFrame:
    """Enqueue chat notifications for missing files, changes and refresh starts in the outbox."""
    log, manifest = read_tables(spark, data_dir, "observations", "watch_manifest")
    changes = materialize(observations.detect_content_changes(log), "changes")
    messages = materialize(
        notices.build_watcher_notices(log, changes, manifest, pacing), "notices"
    )
    enqueue_messages(
        messages, f"{resolve_output_folder(spark, output)}/notices", notices.NOTICE_KEY
    )
    return messages.drop("subject")


def _read_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.detect_content_changes(
        read_table(spark, data_dir, "observations")
    )


def _load_listing(
    spark: SparkSession, data_dir: str, files: str | None = None, crawl_no: int = 0
) -> DataFrame:
    """Load the recorded crawls or, if `files` is given, crawl that folder as `crawl_no`."""
    if files is None:
        return fingerprints.hash_crawled_files(
            read_table(spark, data_dir, "file_crawls")
        )
    manifest = read_table(spark, data_dir, "watch_manifest")
    return materialize(crawl_files(manifest, files, crawl_no), "crawl")
