"""Outbox tables that queue requests and notifications for a downstream sender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.sinks.logs import BATCH, BatchLog, MergedTable

_LATEST_SCHEMA = "about binary, content binary, posted_in bigint"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def enqueue_messages(
    messages: DataFrame,
    outbox_path: str,
    key_columns: Sequence[str],
    content: Column | None = None,
) -> DataFrame:
    """Append new or changed messages to the outbox and return the appended rows.

    `key_columns` form the deduplication key. A message is dropped if its `content` (by default a
    struct of all its columns) matches the latest message with the same key. Reruns are therefore
    idempotent, while a flag that toggles from true to false and back is sent on every change.
    Senders consume the outbox in `batch_no` order.

    Only the previous batch is reread, to merge it into a table of one content hash per key.
    """
    folder = Folder(messages.sparkSession, outbox_path)
    log = BatchLog(folder, _nullable_ddl(messages))
    latest = MergedTable(folder / "_latest", _LATEST_SCHEMA, _get_latest_entries)
    key_hash = _hash_fields(F.struct(*key_columns))
    content = _hash_fields(F.struct(*messages.columns) if content is None else content)

    batch_no = log.next_batch()
    first_unmerged_batch = latest.log.next_batch()
    if first_unmerged_batch < batch_no:
        entries = log.read(first_unmerged_batch).select(key_hash, content, BATCH)
        latest.upsert(batch_no - 1, entries.toDF("about", "content", "posted_in"))
    latest_hashes = latest.read().toDF("_about", "_content", "_posted_in")
    is_duplicate = (key_hash == F.col("_about")) & (content == F.col("_content"))
    return log.append(batch_no, messages.join(latest_hashes, is_duplicate, "left_anti"))


def _hash_fields(fields: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(fields, _JSON_TIMESTAMP_OPTIONS), 256))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("about").agg(
        F.max_by("content", "posted_in").alias("content"),
        F.max("posted_in").alias("posted_in"),
    )


def _nullable_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
