"""Build chat notices from file watcher activity."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions import messages
from duewatch.functions.messages import build_message
from duewatch.functions.paths import base_name
from duewatch.operators.fingerprints import FILE_KEY, POLLING, deduplicate_manifest
from duewatch.operators.joins import skew_join
from duewatch.operators.observations import POLL, START
from duewatch.operators.pacing import throttle_events
from duewatch.operators.snapshot import select_existing
from duewatch.rules import Pacing

# `subject` (a path, scan or timestamp) distinguishes same-kind notices whose text may be identical.
NOTICE_KEY = ("company_id", "kind", "subject")


def build_change_digest(changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build one message per scan listing its changed files in manifest order, unlisted files last."""
    changed_files = changes.groupBy(*FILE_KEY, "scan_id").agg(F.max("ts").alias("ts"))
    sort_entry = F.struct(
        F.col("ord").isNull(), "ord", "path", base_name("path").alias("name")
    )
    file_names = F.array_join(F.sort_array(F.collect_list(sort_entry))["name"], ", ")
    return (
        skew_join(changed_files, deduplicate_manifest(manifest), FILE_KEY, "left")
        .groupBy("company_id", "scan_id")
        .agg(
            F.max("ts").alias("ts"),
            F.count("*").alias("files"),
            build_message(messages.FILES_CHANGED, file_names),
        )
    )


def build_watcher_notices(
    observations: DataFrame, changes: DataFrame, manifest: DataFrame, pacing: Pacing
) -> DataFrame:
    """Build notices for missing files, content changes and refresh starts, each with its `ts`.

    `changes` is the output of `detect_content_changes`.
    """
    missing_files = observations.filter(
        (F.col("kind") == START) & F.col("sha256").isNull()
    )
    missing_files = missing_files.select("seq", *FILE_KEY, "ts").distinct()
    polled_changes = changes.filter(F.col("kind") == POLL)
    digests = build_change_digest(changes.filter(F.col("kind") != POLL), manifest)
    refreshes = throttle_events(changes, pacing).withColumnRenamed("fired_at", "ts")
    file_name = base_name("path")
    read_seq = F.col("seq")
    return _union_notices(
        _build_notices(
            "missing",
            missing_files,
            read_seq,
            build_message(messages.MISSING_FILE, file_name),
        ),
        _build_notices(
            "polled",
            polled_changes,
            read_seq,
            build_message(messages.POLLED_CHANGE, file_name),
        ),
        _build_notices("changed", digests, F.col("scan_id"), F.col("message")),
        _build_notices(
            "refresh",
            refreshes,
            F.unix_micros("ts"),
            build_message(messages.REFRESH_STARTED),
        ),
    )


def build_startup_notices(check_results: DataFrame) -> DataFrame:
    """Build notices from `run_startup_check` for missing paths, watched folders and polling start."""
    folders = check_results.select("company_id", "folder", "folder_exists").distinct()
    existing_folders = folders.filter("folder_exists")
    missing_folders = folders.filter("NOT folder_exists")
    missing_files = check_results.filter(F.col("sha256").isNull())
    polling_companies = (
        check_results.filter(F.col("mode") == POLLING).select("company_id").distinct()
    )
    folder, path = F.col("folder"), F.col("path")
    return _union_notices(
        _build_notices(
            "missing_folder",
            missing_folders,
            folder,
            build_message(messages.MISSING_FOLDER, folder),
        ),
        _build_notices(
            "missing_file",
            missing_files,
            path,
            build_message(messages.MISSING_FILE, base_name(path)),
        ),
        _build_notices(
            "watching",
            existing_folders,
            folder,
            build_message(messages.WATCHING_FOLDER, folder),
        ),
        _build_notices(
            "polling",
            polling_companies,
            F.lit(""),
            build_message(messages.POLLING_STARTED),
        ),
    )


def build_polling_notices(changes: DataFrame) -> DataFrame:
    """Build a notice for each change detected by a polling round at `ts`."""
    message = build_message(messages.POLLED_CHANGE, base_name("path"))
    return _build_notices(
        "polled", changes, F.concat_ws(" ", "crawl_no", "path"), message
    )


def build_run_notices(runs: DataFrame) -> DataFrame:
    """Build two notices per refresh run: one for its start and one for its success or error."""
    started = runs.withColumnRenamed("fired_at", "ts")
    run_id = F.unix_micros("ts")
    succeeded = started.filter("error IS NULL")
    failed = started.filter("error IS NOT NULL")
    return _union_notices(
        _build_notices(
            "refresh", started, run_id, build_message(messages.REFRESH_STARTED)
        ),
        _build_notices(
            "success", succeeded, run_id, build_message(messages.REFRESH_SUCCEEDED)
        ),
        _build_notices(
            "failure", failed, run_id, build_message(messages.REFRESH_FAILED, "error")
        ),
    )


def _build_notices(
    kind: str, df: DataFrame, subject: Column, message: Column
) -> DataFrame:
    """Build one notice per row, keeping the `ts` column if present."""
    notice_cols = {
        "kind": F.lit(kind),
        "subject": subject.cast("string"),
        "message": message,
    }
    return select_existing(
        df.withColumns(notice_cols), ["company_id", "ts", *notice_cols]
    )


def _union_notices(*notices: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, notices)
