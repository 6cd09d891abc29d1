"""Filter documents by heuristic rules and n-gram similarity to trusted text.

Word and punctuation unigrams and bigrams are hashed into buckets to fit one multinomial for the
trusted documents and one for the whole corpus (Xie et al., "Data selection for language models via
importance resampling", NeurIPS 2023). A document's score is its mean log-likelihood ratio per
n-gram. The score is compared with a fixed threshold instead of being used for resampling.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    to_struct_array,
    chunk_by_size,
    encode_utf8,
    make_text_udf,
    configure_arrow_batch_size,
)
from duewatch.llm.corpus import broadcast_if_small, unique_column_name, text_or_empty
from duewatch.llm.text_stats import STAT_COLUMNS, compute_text_stats
from duewatch.llm.words import WORD_AND_PUNCTUATION_CLASSES, TokenizedTexts


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A score of 0 means a text is equally likely under the trusted and corpus distributions.
    Low-quality text scores well below 0.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.4


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 16,
    pseudo_count: float = 2.0,
) -> np.ndarray:
    """Compute log(frequency in `trusted` doc_ids / frequency in all `docs`) per bucket in one pass.

    Both distributions get the same additive smoothing, equivalent to `pseudo_count` trusted n-grams
    per bucket, so rarity alone does not affect the score. With no trusted text, all log ratios
    are 0.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * num_buckets, np.int64)
        rows = (
            row
            for b in batches
            for row in zip(encode_utf8(b["text"]), b["trusted"].to_pylist())
        )
        for chunk in chunk_by_size(rows, size=lambda row: len(row[0])):
            texts, is_trusted = zip(*chunk)
            text_idx, bucket_idx = _hash_ngrams(texts, num_buckets)
            np.add.at(
                totals,
                bucket_idx + num_buckets * np.array(is_trusted, bool)[text_idx],
                1,
            )
        other_counts, target_counts = totals.reshape(2, num_buckets)
        nonempty = np.flatnonzero(other_counts + target_counts)
        yield pa.record_batch(
            {
                "bucket": nonempty,
                "others": other_counts[nonempty],
                "target": target_counts[nonempty],
            }
        )

    configure_arrow_batch_size(docs.sparkSession)
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    flagged_texts = texts.join(
        broadcast_if_small(trusted_ids, F.lit(8)), "doc_id", "left"
    ).drop("doc_id")
    partial_counts = flagged_texts.mapInArrow(
        count_ngrams, "bucket bigint, others bigint, target bigint"
    )
    bucket_idx, *sums = (
        partial_counts.groupBy("bucket").sum("others", "target").toArrow().columns
    )

    other_counts, target_counts = np.zeros((2, num_buckets))
    other_counts[bucket_idx.to_numpy()], target_counts[bucket_idx.to_numpy()] = (
        column.to_numpy() for column in sums
    )
    expected = (
        (other_counts + target_counts)
        * target_counts.sum()
        / max(other_counts.sum() + target_counts.sum(), 1)
    )
    return np.log((target_counts + pseudo_count) / (expected + pseudo_count))


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `compute_text_stats` counts and the `base_failed`, `score` and `kept` columns.

    A text fails the base rules if it is too short or too repetitive. It is kept if it passes them
    and its score is at least `min_score`. Null or empty text gets zero counts and a score of 0, and
    fails. Each row's result depends only on its own text.
    """

    def compute_metrics(texts: list[bytes]) -> pa.Array:
        text_idx, bucket_idx = _hash_ngrams(texts, len(log_ratios))
        log_ratio_sums = np.bincount(text_idx, log_ratios[bucket_idx], len(texts))
        scores = log_ratio_sums / np.maximum(
            np.bincount(text_idx, minlength=len(texts)), 1
        )
        return to_struct_array(
            compute_text_stats(texts, TokenizedTexts(texts)) | {"score": scores}
        )

    metrics_schema = (
        ", ".join(f"{name} bigint" for name in STAT_COLUMNS) + ", score double"
    )
    temp_col = unique_column_name(docs, "measured")
    metrics = F.col(temp_col)
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    output_cols = {
        **{name: metrics[name] for name in (*STAT_COLUMNS, "score")},
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["score"] >= rules.min_score),
    }
    metrics_udf = make_text_udf(docs.sparkSession, compute_metrics, metrics_schema)
    return (
        docs.withColumn(temp_col, metrics_udf(text_or_empty()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _hash_ngrams(
    texts: Sequence[bytes], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Hashing is case-sensitive because all-caps text is a quality signal.
    """
    tokens = TokenizedTexts(texts, WORD_AND_PUNCTUATION_CLASSES)
    bigrams = tokens.shingles(2)
    hashes = np.concatenate((tokens.hashes(), bigrams.hashes))
    return np.concatenate((tokens.text, bigrams.text)), (
        (hashes >> 32) * num_buckets >> 32
    ).view("i8")
