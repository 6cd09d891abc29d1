"""Positional inverted index over a corpus, with exact phrase and proximity search.

The corpus is split into segments of whole documents, and the index has one row per (segment, term).
This avoids a shuffle at build time and bounds each posting list by the segment size, even for very
frequent terms. A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import chunk_by_size, encode_utf8, configure_arrow_batch_size
from duewatch.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    select_keyed_texts,
    lower_ascii,
    stored,
)
from duewatch.llm.postings import Postings, build_inverted_index
from duewatch.llm.words import counts_to_offsets, run_start_mask
from duewatch.operators.joins import skew_join
from duewatch.workspace import materialize

_DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_INDEX_SCHEMA = (
    "segment bigint, term string, frequency bigint, positions binary, "
    f"docs array<{_DOC_KEY_TYPE}>, lengths array<bigint>"
)
_MATCH_SCHEMA = (
    f"{DOC_KEY} {_DOC_KEY_TYPE}, phrase string, first_word bigint, last_word bigint"
)
# Sentinel term for the row that lists a segment's documents. Real terms are never empty.
_DOC_DIRECTORY_TERM = ""
_CANDIDATES_PER_BATCH = 500_000


def tokenize(text: Column) -> Column:
    """Split text into terms using the same rules as the index. Null input returns null."""
    return F.regexp_extract_all(
        lower_ascii(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def write_index(docs: DataFrame, path: str, segment_bytes: int = 4 << 20) -> DataFrame:
    """Write the inverted index of `docs` to a new Parquet table and return it as a DataFrame."""
    configure_arrow_batch_size(docs.sparkSession)
    build_fn = partial(_build_segments, segment_bytes=segment_bytes)
    select_keyed_texts(docs).mapInArrow(build_fn, _INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)


def _build_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for b in batches
        for row in zip(b[DOC_KEY].to_pylist(), encode_utf8(b["text"]))
    )
    key_list_type = pa.list_(pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}))
    for segment_idx, segment in enumerate(
        chunk_by_size(rows, segment_bytes, lambda row: len(row[1]))
    ):
        keys, texts = zip(*segment)
        terms, frequencies, posting_lists, lengths = build_inverted_index(texts)
        null_padding = [None] * len(terms)
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(terms) + 1, TaskContext.get().partitionId() << 32 | segment_idx
                ),
                "term": pa.concat_arrays([pa.array([_DOC_DIRECTORY_TERM]), terms]),
                "frequency": np.concatenate(([0], frequencies)),
                "positions": pa.concat_arrays([pa.array([b""]), posting_lists]),
                "docs": pa.array([keys, *null_padding], key_list_type),
                "lengths": pa.array([lengths, *null_padding], pa.list_(pa.int64())),
            }
        )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the document key (`doc`) and word count (`n_words`) of every indexed row."""
    directories = index.filter(F.col("term") == _DOC_DIRECTORY_TERM)
    return directories.select(F.inline(F.arrays_zip("docs", "lengths"))).toDF(
        DOC_KEY, "n_words"
    )


@stored
def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    phrases_per_block: int = 100_000,
) -> DataFrame:
    """Return all matches of each `phrase` as `doc`, `phrase`, `first_word` and `last_word`.

    A phrase is a sequence of terms joined by single spaces. A match is a minimal span of one
    document that contains the terms in order, with at most `slop` other words between them in
    total. Word positions are zero-based. Duplicate indexed rows produce duplicate matches.

    Phrases are processed in blocks and routed only to segments that contain their rarest term.
    Each block fetches only the posting lists for its own terms.
    """
    phrases = materialize(
        phrases.select("phrase").filter("phrase != ''").distinct(), "phrases"
    )
    num_blocks = max(1, ceil(phrases.count() / phrases_per_block))
    block = F.pmod(F.xxhash64("phrase"), F.lit(num_blocks)).alias("block")
    phrase_terms = phrases.select(
        block, "phrase", F.explode(F.split("phrase", " ")).alias("term")
    )
    query_terms = phrase_terms.select(
        "block", F.explode(F.array("term", F.lit(_DOC_DIRECTORY_TERM))).alias("term")
    )
    query_terms = broadcast_if_small(
        materialize(query_terms.distinct(), "terms"), F.octet_length("term")
    )
    posting_lists = index.join(query_terms, "term")

    segment_terms = materialize(
        posting_lists.select("segment", "block", "term", "frequency"), "presence"
    )
    term_totals = segment_terms.groupBy("block", "term").agg(
        F.sum("frequency").alias("total")
    )
    rarest_term = F.min(F.struct(F.zeroifnull("total"), "term"))["term"].alias("term")
    phrase_term_totals = skew_join(phrase_terms, term_totals, ["block", "term"], "left")
    anchors = phrase_term_totals.groupBy("block", "phrase").agg(rarest_term)
    routed_phrases = skew_join(segment_terms, anchors, ["block", "term"]).select(
        "segment", "block", "phrase"
    )

    def search_group(segment: pa.Table, segment_phrases: pa.Table) -> pa.Table:
        return _search_segment(
            segment, segment_phrases["phrase"].combine_chunks(), slop
        )

    cogrouped = posting_lists.groupBy("segment", "block").cogroup(
        routed_phrases.groupBy("segment", "block")
    )
    return cogrouped.applyInArrow(search_group, _MATCH_SCHEMA)


def _search_segment(segment: pa.Table, phrases: pa.Array, slop: int) -> pa.Table:
    directory = segment.filter(pc.equal(segment["term"], _DOC_DIRECTORY_TERM))
    lengths = directory["lengths"][0].values.to_numpy()
    postings = Postings(
        segment["positions"].to_pylist(), segment["frequency"].to_numpy(), lengths
    )
    phrase_terms = pc.split_pattern(phrases, " ")
    phrase_lengths = pc.list_value_length(phrase_terms).to_numpy()
    term_ids = pc.index_in(phrase_terms.flatten(), segment["term"].combine_chunks())
    term_ids = term_ids.fill_null(-1).to_numpy().astype(np.int64)

    matches = [np.empty((4, 0), np.int64)]
    for phrase_length in np.unique(phrase_lengths):
        phrase_ids = np.flatnonzero(phrase_lengths == phrase_length)
        term_matrix = term_ids[
            counts_to_offsets(phrase_lengths)[phrase_ids, None]
            + np.arange(phrase_length)
        ]
        complete_rows = np.flatnonzero((term_matrix >= 0).all(axis=1))
        cumulative_cost = np.cumsum(
            postings.frequencies[term_matrix[complete_rows]].min(axis=1)
        )
        for batch in np.split(
            complete_rows,
            np.flatnonzero(run_start_mask(cumulative_cost // _CANDIDATES_PER_BATCH)),
        ):
            row_idx, *locations = postings.find(term_matrix[batch], slop)
            matches.append(np.stack([phrase_ids[batch][row_idx], *locations]))
    phrase_idx, text_idx, first_word, last_word = np.concatenate(matches, axis=1)
    doc_keys = directory["docs"][0].values.take(text_idx)
    return pa.table(
        {
            DOC_KEY: doc_keys,
            "phrase": phrases.take(phrase_idx),
            "first_word": first_word,
            "last_word": last_word,
        }
    )
