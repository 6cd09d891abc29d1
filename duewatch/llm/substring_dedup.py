"""Substring deduplication: remove paragraphs and passages that occur in earlier documents."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from duewatch.llm.batches import encode_utf8
from duewatch.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    unique_column_name,
    stored,
    text_or_empty,
    join_doc_results,
)
from duewatch.llm.passages import SlidingWindowConfig, repeated_passages
from duewatch.llm.resemblance import SimilarityConfig
from duewatch.llm.similarity_classes import similarity_classes
from duewatch.operators.joins import skew_join

# Short LSH bands for high recall: a pair with similarity 0.8 collides with probability 0.9998.
PARAGRAPH_SIMILARITY = SimilarityConfig(bands=16, slots_per_band=4, weighted=False)

_REMOVAL_RESULT_SCHEMA = "text string, n_removed_words bigint, removed_spans array<struct<start: int, end: int>>"


def dedupe_substrings(
    docs: DataFrame,
    resemblance: SimilarityConfig = PARAGRAPH_SIMILARITY,
    window_config: SlidingWindowConfig = SlidingWindowConfig(),
) -> DataFrame:
    """Remove duplicate paragraphs and passages from `text`, and report what was removed.

    Each line is a paragraph. Only the first paragraph of each near-duplicate cluster is kept,
    ordered by `doc_id` (nulls first) and position. A paragraph shorter than a shingle matches
    paragraphs with the same words. Blank lines are preserved as formatting.
    A passage of at least `window_config.passage_words` words that occurs verbatim in a document
    with a lower ID is also removed in full, regardless of paragraph boundaries.

    Adds `n_removed_paragraphs`, `n_removed_words` and `removed_spans` (half-open code point ranges
    in the original text). All rows are kept, even if their text becomes empty. Null and empty texts
    are unchanged, and identical rows count as one document, not as duplicates of each other.
    """
    texts = select_keyed_texts(docs)
    duplicates_by_doc = surplus_paragraphs(texts, resemblance).groupBy(DOC_KEY)
    paragraphs = duplicates_by_doc.agg(
        F.collect_set("paragraph_no").alias("paragraphs")
    )
    passages = repeated_passages(texts, window_config)

    matches_col = unique_column_name(docs, "found")
    result_col = unique_column_name(docs, "cut")
    result_type = StructType.fromDDL(_REMOVAL_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def remove_duplicates(
        texts: pa.Array, paragraphs: pa.Array, passages: pa.Array
    ) -> pa.Array:
        results = map(
            _cut, encode_utf8(texts), paragraphs.to_pylist(), passages.to_pylist()
        )
        return pa.array(list(results), arrow_type)

    has_matches = F.col(matches_col).isNotNull()
    udf_args = (
        F.when(has_matches, text_or_empty()),
        F.col(matches_col)["paragraphs"],
        F.col(matches_col)["ranges"],
    )
    df = join_doc_results(docs, paragraphs.join(passages, DOC_KEY, "full"), matches_col)
    df = df.withColumn(
        result_col, F.arrow_udf(remove_duplicates, result_type)(*udf_args)
    )
    output_columns = {
        "text": F.when(has_matches, F.col(result_col)["text"]).otherwise(F.col("text")),
        "n_removed_paragraphs": F.zeroifnull(
            F.array_size(f"{matches_col}.paragraphs")
        ).cast("bigint"),
        **{
            name: F.col(result_col)[name]
            for name in ("n_removed_words", "removed_spans")
        },
    }
    return df.withColumns(output_columns).drop(matches_col, result_col)


@stored
def surplus_paragraphs(
    texts: DataFrame, resemblance: SimilarityConfig = PARAGRAPH_SIMILARITY
) -> DataFrame:
    """Return each duplicate paragraph's `doc` and `paragraph_no`, and the retained `keeper`."""
    lines = texts.select(
        DOC_KEY, F.posexplode(F.split("text", "\n")).alias("paragraph_no", "text")
    )
    units = lines.select(F.struct(DOC_KEY, "paragraph_no").alias("unit"), "text")
    clusters = similarity_classes(units.where(F.col("text").rlike(r"\S")), resemblance)
    representatives = clusters.groupBy("component").agg(
        F.min("unit").alias("keeper"), F.count("*").alias("n")
    )
    duplicates = skew_join(
        clusters, representatives.where("n > 1"), ["component"]
    ).where("unit != keeper")
    return duplicates.select("unit.*", "keeper")


def _cut(
    text: bytes, paragraphs: list[int] | None, passages: list[list[int]] | None
) -> dict:
    """Remove paragraphs with their trailing newline, and passages with their trailing space."""
    ranges = [
        (start, end + (text[end : end + 1] == b" ")) for start, end in passages or ()
    ]
    if paragraphs:
        line_starts = [0, *accumulate(len(line) + 1 for line in text.split(b"\n"))]
        ranges += [
            (line_starts[index], min(line_starts[index + 1], len(text)))
            for index in paragraphs
        ]
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    kept_parts = []
    spans = []
    n_removed_words = 0
    byte_offset = 0
    char_offset = 0
    for start, end in merged:
        kept_parts.append(text[byte_offset:start].decode(errors="replace"))
        span_start = char_offset + len(kept_parts[-1])
        char_offset = span_start + len(text[start:end].decode(errors="replace"))
        spans.append({"start": span_start, "end": char_offset})
        n_removed_words = n_removed_words + len(text[start:end].split())
        byte_offset = end
    kept_parts.append(text[byte_offset:].decode(errors="replace"))
    return {
        "text": "".join(kept_parts),
        "n_removed_words": n_removed_words,
        "removed_spans": spans,
    }
