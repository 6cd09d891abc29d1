"""Detect verbatim duplicate passages at arbitrary offsets using sliding-window MinHash.

Paragraph-level similarity misses a passage pasted into two otherwise unrelated paragraphs. Every
*n-gram* of `passage_words` words is therefore also treated as a paragraph with a single band: the
minimum hash over its windows of `window_words` words. Identical n-grams always collide. Adjacent
n-grams usually share a band and are merged into one *span*, giving about one row per ten words.
This is winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Colliding spans are verified as a whole, which resolves the interior of every passage. Only when a
band contains differing spans, as at a passage boundary, is one document per distinct span compared
n-gram by n-gram.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import chunk_by_size, encode_utf8, configure_arrow_batch_size
from duewatch.llm.corpus import DOC_KEY, stored
from duewatch.llm.words import TokenizedTexts, mix64, run_start_mask
from duewatch.operators.joins import disable_broadcast
from duewatch.workspace import materialize

_HOLDER = ["doc_id", "text_hash"]
_CONTENT = ["band", "content"]
_SPAN_SCHEMA = (
    "doc_id bigint, text_hash bigint, band bigint, content bigint, start int, end int"
)


@dataclass(frozen=True)
class SlidingWindowConfig:
    """The minimum duplicate passage length and the window size used to compute its band, in words."""

    passage_words: int = 50
    window_words: int = 32

    def __post_init__(self):
        if not self.window_words <= self.passage_words <= 2 * self.window_words:
            raise ValueError(
                "a window must be at least half of a passage, and at most all of it"
            )

    def spans(self, texts: Sequence[bytes], merge: bool) -> tuple[np.ndarray, dict]:
        """Return the text index, hashes and byte range of each span (each n-gram if not `merge`)."""
        words = TokenizedTexts(texts, lower=True)
        hashes, text_idx, first_word = words.shingles(self.window_words)
        max_shift = self.passage_words - self.window_words
        min_hashes = hashes[max_shift:].copy()
        for shift in range(max_shift):
            np.minimum(min_hashes, hashes[shift:][: len(min_hashes)], out=min_hashes)
        valid_idx = np.flatnonzero(text_idx[: len(min_hashes)] == text_idx[max_shift:])
        band = min_hashes[valid_idx]
        text_idx = text_idx[valid_idx]
        first_word = first_word[valid_idx]
        # The first and last windows together cover the entire n-gram.
        content_hashes = mix64(hashes[valid_idx] + mix64(hashes[valid_idx + max_shift]))

        is_span_start = run_start_mask(band) | run_start_mask(text_idx) | (not merge)
        first_idx = np.flatnonzero(is_span_start)
        last_idx = np.flatnonzero(np.roll(is_span_start, -1))
        text_offsets = words.text_starts[text_idx[first_idx]]
        return text_idx[first_idx], {
            "band": band[first_idx].view(np.int64),
            "content": np.add.reduceat(content_hashes, first_idx).view(np.int64),
            "start": words.starts[first_word[first_idx]] - text_offsets,
            "end": words.ends[first_word[last_idx] + self.passage_words - 1]
            - text_offsets,
        }


@stored
def repeated_passages(texts: DataFrame, sliding: SlidingWindowConfig) -> DataFrame:
    """Return byte `ranges` per `doc` covering exactly the n-grams that also occur under a lower id.

    Text is split on ASCII whitespace and ASCII-lowercased. N-grams and spans are compared by their
    band and a 64-bit hash of all their words. Ranges may overlap.
    """
    colliding_spans = _colliding_spans(texts, sliding)
    ranked_spans = _with_first_holder(colliding_spans)
    ambiguous_ranges = _ranges(
        ranked_spans.filter(F.col("mixed") & (_doc_sort_key() == F.col("first")))
    )
    boundary_spans = _with_first_holder(
        _stretches(texts.join(disable_broadcast(ambiguous_ranges), DOC_KEY), sliding)
    )
    resolved_spans = ranked_spans.drop("mixed").unionByName(boundary_spans)
    return _ranges(resolved_spans.filter(_doc_sort_key() > F.col("first")))


@stored
def _colliding_spans(texts: DataFrame, sliding: SlidingWindowConfig) -> DataFrame:
    """Return spans whose band occurs under multiple ids. `mixed` flags bands with differing content."""
    full_range = F.array(F.array(F.lit(0), F.octet_length("text")))
    spans = materialize(
        _extract_spans(texts.withColumn("ranges", full_range), sliding, True), "spans"
    )
    bands = spans.groupBy("band").agg(
        (F.min(_doc_sort_key()) < F.max(_doc_sort_key())).alias("shared"),
        (F.min("content") < F.max("content")).alias("mixed"),
    )
    shared_bands = materialize(bands.filter("shared").drop("shared"), "shared-bands")
    return spans.join(disable_broadcast(shared_bands), "band")


@stored
def _stretches(texts: DataFrame, sliding: SlidingWindowConfig) -> DataFrame:
    return _extract_spans(texts, sliding, merge=False)


@stored
def _with_first_holder(spans: DataFrame) -> DataFrame:
    first_occurrences = spans.groupBy(_CONTENT).agg(
        F.min(_doc_sort_key()).alias("first")
    )
    return spans.join(
        disable_broadcast(materialize(first_occurrences, "holders")), _CONTENT
    )


def _extract_spans(
    texts: DataFrame, sliding: SlidingWindowConfig, merge: bool
) -> DataFrame:
    """Extract the spans within the byte `ranges` of each text."""

    def iter_segments(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        for row_idx, (text, ranges) in enumerate(
            zip(encode_utf8(batch["text"]), batch["ranges"])
        ):
            yield from (
                (row_idx, start, text[start:end]) for start, end in ranges.as_py()
            )

    def generate_span_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                iter_segments(batch), size=lambda segment: len(segment[2])
            ):
                row_indices, offsets, segment_texts = zip(*chunk)
                segment_idx, span_columns = sliding.spans(segment_texts, merge)
                for bound in ("start", "end"):
                    span_columns[bound] = (
                        span_columns[bound] + np.take(offsets, segment_idx)
                    ).astype(np.int32)
                key_columns = {
                    name: batch[name].take(np.take(row_indices, segment_idx))
                    for name in _HOLDER
                }
                yield pa.record_batch(key_columns | span_columns)

    configure_arrow_batch_size(texts.sparkSession)
    return texts.select(f"{DOC_KEY}.*", "text", "ranges").mapInArrow(
        generate_span_batches, _SPAN_SCHEMA
    )


def _ranges(spans: DataFrame) -> DataFrame:
    by_doc = spans.groupBy(F.struct(*_HOLDER).alias(DOC_KEY))
    return by_doc.agg(F.collect_set(F.array("start", "end")).alias("ranges"))


def _doc_sort_key() -> Column:
    return F.coalesce("doc_id", F.lit(-(2**63)))
