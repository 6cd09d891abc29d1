"""Deduplicate long lines shared by many documents, using only built-in Spark functions.

`dedupe_lines` processes a full table. For incremental loads, pass each batch's
`compute_line_hashes` output to `LineRunStore.add`, then call `drop_repeated_lines` on any
documents already ingested.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.llm.corpus import (
    DOC_KEY,
    hash_text,
    select_keyed_texts,
    lower_ascii,
    get_shuffle_partitions,
    unique_column_name,
    stored,
    text_or_empty,
    join_doc_results,
)
from duewatch.llm.line_runs import LineRunStore
from duewatch.operators.joins import skew_join
from duewatch.workspace import create_scratch_dir

_ASCII_WHITESPACE = " \t\n\v\f\r"


def dedupe_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Remove each frequently repeated line from all but the highest-id document containing it.

    Lines are trimmed and ASCII-lowercased for comparison. A line is a duplicate if it has at least
    `min_chars` code points and occurs under at least `min_docs` distinct ids. The highest-id
    document retains all its occurrences. Updates `text` and adds `n_lines` (the original line
    count) and `n_dropped`.

    Null or empty text counts as one empty line and is left unchanged. Duplicate rows count once,
    and null ids count as a single id that sorts first. The result is independent of `batches`.
    """
    return _remove_lines(docs, _find_repeats(docs, min_chars, min_docs, batches))


def drop_repeated_lines(
    docs: DataFrame, store: LineRunStore, min_chars: int = 40
) -> DataFrame:
    """Like `dedupe_lines`, but deduplicate against all batches ingested into `store`."""
    return _remove_lines(
        docs,
        _collect_duplicate_line_numbers(compute_line_hashes(docs, min_chars), store),
    )


def compute_line_hashes(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return `doc`, `doc_id`, `line_no` and `line_hash` for lines of trimmed length >= `min_chars`."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = select_keyed_texts(docs).select(DOC_KEY, exploded)
    trimmed = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    return lines.filter(F.length(trimmed) >= min_chars).select(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "line_no",
        hash_text(lower_ascii(trimmed)).alias("line_hash"),
    )


@stored
def _find_repeats(
    docs: DataFrame, min_chars: int, min_docs: int, batches: int
) -> DataFrame:
    """Hash lines once, then ingest batches in descending id order so retained copies come first."""
    spark = docs.sparkSession
    folder = Folder(spark, create_scratch_dir(spark, "lines"))
    ids = docs.select(F.col("doc_id").cast("bigint"))
    boundaries = ids.approxQuantile(
        "doc_id", [n / batches for n in range(1, batches)], 0.01
    )
    batch_no_col = sum(
        (F.when(F.col("doc_id") < boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    lines = compute_line_hashes(docs, min_chars).withColumn("batch_no", batch_no_col)
    lines.write.partitionBy("batch_no").parquet((folder / "hashes").path)
    lines = spark.read.schema(lines.schema).parquet((folder / "hashes").path)

    store = LineRunStore(folder / "runs", get_shuffle_partitions(docs), min_docs)
    for batch_no in (folder / "hashes").partition_values("batch_no"):
        store.add(batch_no, lines.filter(F.col("batch_no") == batch_no))
    return _collect_duplicate_line_numbers(lines, store)


def _collect_duplicate_line_numbers(lines: DataFrame, store: LineRunStore) -> DataFrame:
    repeated = skew_join(lines, store.repeated(), ["line_hash"])
    duplicates = repeated.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return duplicates.groupBy(DOC_KEY).agg(F.collect_set("line_no").alias("line_nos"))


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    duplicates_col = unique_column_name(docs, "found")
    lines_col = unique_column_name(docs, "lines")
    joined = join_doc_results(docs, duplicates, duplicates_col).withColumn(
        lines_col, F.split(text_or_empty(), "\n")
    )
    dropped_line_nos = F.col(duplicates_col)["line_nos"]
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_line_nos
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(dropped_line_nos.isNull(), F.col("text")).otherwise(
            deduped_text
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_line_nos), F.lit(0)).cast(
            "bigint"
        ),
    }
    return joined.withColumns(output_columns).drop(duplicates_col, lines_col)
