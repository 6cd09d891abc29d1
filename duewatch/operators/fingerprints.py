"""Fingerprint watched files from crawls, list their folders and detect missing inputs.

A listing has one row per crawled path, with `is_dir` and, for a `readable` file, its `sha256`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions import messages
from duewatch.functions.messages import build_message
from duewatch.functions.paths import base_name, parent_folder
from duewatch.operators.joins import skew_join
from duewatch.operators.ordering import with_rank

FILE_KEY = ["company_id", "path"]
EVENTS, POLLING = "events", "polling"


def hash_crawled_files(crawls: DataFrame) -> DataFrame:
    """Build a listing from crawled bytes. Hashing during the scan avoids shuffling file content."""
    is_readable = ~F.col("is_dir") & F.col("content").isNotNull()
    digest = F.when(is_readable, F.sha2("content", 256))
    return crawls.select(
        *FILE_KEY,
        "crawl_no",
        "is_dir",
        is_readable.alias("readable"),
        digest.alias("sha256")
    )


def get_crawl_numbers(listing: DataFrame) -> list[int]:
    """Return the distinct crawl numbers, sorted. The numbering is shared by all companies."""
    return sorted(listing.agg(F.collect_set("crawl_no")).first()[0])


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Return one row per company and path, keeping its first manifest position `ord`."""
    return manifest.groupBy(*FILE_KEY).agg(F.min("ord").alias("ord"))


def list_manifest_folders(manifest: DataFrame) -> DataFrame:
    """Return the folders to watch, ranked in code point order, with a count of listed `files`."""
    folders = (
        deduplicate_manifest(manifest)
        .groupBy("company_id", parent_folder("path").alias("folder"))
        .agg(F.count("*").alias("files"))
    )
    ranked = with_rank(folders, ["company_id"], ["folder"], "ordinal")
    return ranked.select("company_id", "folder", "ordinal", "files")


def list_expected_paths(manifest: DataFrame) -> DataFrame:
    """Return the distinct manifest files and parent folders, each with its expected `kind`."""
    paths_by_kind = F.create_map(
        F.lit("file"), "path", F.lit("folder"), parent_folder("path")
    )
    return manifest.select(
        "company_id", F.explode(paths_by_kind).alias("kind", "path")
    ).distinct()


def fingerprint_files(manifest: DataFrame, crawl: DataFrame) -> DataFrame:
    """Look up each manifest file's `sha256` in a single crawl's listing; null if unavailable."""
    return deduplicate_manifest(manifest).join(
        crawl.select(*FILE_KEY, "sha256"), FILE_KEY, "left"
    )


def audit_missing_inputs(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return, per crawl, the expected paths that are absent, of the wrong type or unreadable."""
    is_folder = F.col("kind") == "folder"
    reason = (
        F.when(F.col("is_dir").isNull(), "absent")
        .when(F.col("is_dir") != is_folder, "wrong_type")
        .when(~is_folder & ~F.col("readable"), "unreadable")
    )
    warning = F.when(
        is_folder, build_message(messages.MISSING_FOLDER, "path")
    ).otherwise(build_message(messages.MISSING_FILE, base_name("path")))
    return (
        list_expected_paths(manifest)
        .withColumn("crawls", listing.agg(F.collect_set("crawl_no")).scalar())
        .select(*FILE_KEY, "kind", F.explode("crawls").alias("crawl_no"))
        .join(listing, [*FILE_KEY, "crawl_no"], "left")
        .withColumns({"reason": reason, "message": warning})
        .filter(F.col("reason").isNotNull())
        .select("company_id", "crawl_no", "kind", "path", "reason", "message")
    )


def diff_fingerprints(state: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Compare current fingerprints with the stored state.

    A new file is marked as `changed`. A missing or unreadable file is not, and keeps its old
    digest as `next_sha256`, so that a save in progress is not counted as two changes.
    """
    old_digest = F.col("old_sha256")
    new_digest = F.col("new_sha256")
    return (
        state.select(*FILE_KEY, F.col("sha256").alias("old_sha256"))
        .join(
            fingerprints.select(*FILE_KEY, F.col("sha256").alias("new_sha256")),
            FILE_KEY,
            "full",
        )
        .withColumn(
            "changed", new_digest.isNotNull() & ~new_digest.eqNullSafe(old_digest)
        )
        .withColumn("next_sha256", F.coalesce(new_digest, old_digest))
    )


def build_next_state(diff: DataFrame) -> DataFrame:
    """Return the fingerprints to persist from the output of `diff_fingerprints`."""
    return diff.select(*FILE_KEY, F.col("next_sha256").alias("sha256"))


def run_startup_check(manifest: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return each manifest file's baseline digest and folder, and its company's watch `mode`.

    File events require at least one existing folder to subscribe to; the fallback is polling.
    """
    folder_key = ["company_id", "folder"]
    crawled_folders = crawl.filter("is_dir").select(
        "company_id", F.col("path").alias("folder")
    )
    manifest_folders = manifest.select(
        "company_id", parent_folder("path").alias("folder")
    ).distinct()
    watchable_folders = manifest_folders.join(
        crawled_folders, folder_key, "left_semi"
    ).withColumn("folder_exists", F.lit(True))
    modes = watchable_folders.select(
        "company_id", F.lit(EVENTS).alias("mode")
    ).distinct()
    files = fingerprint_files(manifest, crawl).withColumn(
        "folder", parent_folder("path")
    )
    return (
        skew_join(
            skew_join(files, watchable_folders, folder_key, "left"),
            modes,
            ["company_id"],
            "left",
        )
        .fillna({"folder_exists": False, "mode": POLLING})
        .select(*FILE_KEY, "folder", "folder_exists", "sha256", "mode")
    )
