"""Text quality classifier trained with positive-unlabelled (PU) learning.

A logistic model minimises the non-negative PU risk (Kiryo et al., NeurIPS 2017). This requires the
class prior, the fraction of high-quality text in the corpus, which is obtained by best-bin
estimation (Garg et al., NeurIPS 2021) on a preliminary model's scores for all documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import to_list_array, make_text_udf
from duewatch.llm.corpus import text_or_empty
from duewatch.llm.text_stats import compute_text_stats
from duewatch.llm.words import TokenizedTexts, counts_to_offsets, run_start_mask

_CHARACTER_GROUPS = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
_NUM_CHARACTER_GROUPS = len(_CHARACTER_GROUPS) + 1
_BYTE_TO_GROUP = bytes(
    next(
        (n for n, group in enumerate(_CHARACTER_GROUPS) if chr(byte) in group),
        _NUM_CHARACTER_GROUPS - 1,
    )
    for byte in range(256)
)
_WORD_BUCKETS = 128
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Weights for the output of `extract_features`, and the class prior used to fit them."""

    weights: np.ndarray
    prior: float


def extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    Columns are an intercept, character group frequencies, hashed word frequencies, and repetition
    and length statistics.
    """
    words = TokenizedTexts(texts)
    lengths = np.array(list(map(len, texts)))
    stats = compute_text_stats(texts, words)
    n_words = np.maximum(words.counts, 1)
    char_groups = np.frombuffer(b"".join(texts).translate(_BYTE_TO_GROUP), np.uint8)
    word_buckets = (words.hashes() % _WORD_BUCKETS).view(np.int64)
    order, counts = words.shingles(1).by_value()
    n_distinct_words = np.bincount(
        words.text[order[counts_to_offsets(counts)[:-1]]], minlength=len(texts)
    )
    is_consecutive_repeat = ~run_start_mask(words.hashes()) & ~run_start_mask(
        words.text
    )
    columns = (
        np.ones(len(texts)),
        _sqrt_frequencies(
            np.repeat(np.arange(len(texts)), lengths),
            char_groups,
            len(texts),
            _NUM_CHARACTER_GROUPS,
        ),
        _sqrt_frequencies(words.text, word_buckets, len(texts), _WORD_BUCKETS) / 4,
        stats["n_repeat_words"] / n_words,
        words.per_text(is_consecutive_repeat) / n_words,
        words.per_text(words.ends - words.starts <= 3) / n_words,
        n_distinct_words / n_words,
        np.log1p(stats["word_chars"] / n_words) / 2,
        np.log1p(words.counts) / 10,
    )
    return np.column_stack(columns).astype(np.float32)


def _sqrt_frequencies(
    text_idx: np.ndarray, bin_idx: np.ndarray, num_texts: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        text_idx * num_bins + bin_idx, minlength=num_texts * num_bins
    ).reshape(num_texts, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit a model with the `trusted` doc_ids as positives and all `docs` as unlabelled examples.

    Training uses at most `max_examples` rows from each set, sampled by doc_id hash. Only their
    features are collected to the driver, and duplicate rows count as one example. If `prior` is
    omitted, it is estimated from all rows. With no positives, every score equals `prior`, or 0.5
    if it was omitted.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    ids = texts.select("doc_id")
    positives = _sample_features(
        texts, ids.join(trusted.select("doc_id"), "doc_id", "semi"), max_examples
    )
    weights = np.zeros(positives.shape[1])
    if not len(positives):
        prior = 0.5 if prior is None else prior
        weights[0] = log(max(prior, 1e-9) / max(1 - prior, 1e-9))
        return QualityModel(weights, prior)
    unlabelled = _sample_features(texts, ids, max_examples)
    if prior is None:
        prior = _estimate_prior(texts, positives, unlabelled)
    return QualityModel(minimise_pu_risk(positives, unlabelled, prior), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, from 0 (low quality) to 1 (high), and `predicted`, 1 if score >= `threshold`.

    The score depends only on the text. Null text is treated as empty.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(_sigmoid((extract_features(texts) * model.weights).sum(axis=1)))

    score_udf = make_text_udf(docs.sparkSession, score_batch, "double")
    scored = docs.withColumn("score", score_udf(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk.

    The risk is prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives)), where R+ and
    R- are the mean sigmoid losses for the positive and negative label. The difference estimates
    the loss on negatives without any labelled negatives. It is clamped at zero because a negative
    value indicates overfitting. The bounded loss limits sensitivity to errors in the prior, but is
    non-convex, so optimisation is warm-started from a positive-vs-unlabelled logistic regression.
    """

    def negative_loss_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_loss, pos_grad = negative_loss_and_grad(positives, weights)
        unlabelled_loss, unlabelled_grad = negative_loss_and_grad(unlabelled, weights)
        return -prior * pos_grad + (unlabelled_loss > prior * pos_loss) * (
            unlabelled_grad - prior * pos_grad
        )

    return _run_adam(
        gradient, _fit_logistic_regression(positives, unlabelled), len(positives)
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression, which ranks well but ignores the class prior."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_grad = (_sigmoid(positives @ weights) - 1) @ positives / len(positives)
        return pos_grad + _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)

    return _run_adam(gradient, np.zeros(positives.shape[1]), len(positives))


def _estimate_prior(
    texts: DataFrame, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the class prior using best-bin estimation.

    Above a score threshold that only high-quality text reaches, the fraction of the corpus equals
    the prior times the fraction of positives. Each threshold gives an upper bound on the prior, and
    the one with the lowest upper confidence bound is used. Half of the positives train the ranker,
    and the other half are held out to measure their fraction.
    """
    ranker = QualityModel(
        _fit_logistic_regression(positives[::2], unlabelled), prior=0.5
    )
    positives = positives[1::2] if len(positives) > 1 else positives
    binned = (
        score_quality(texts, ranker)
        .groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .count()
    )
    bins, counts = zip(*binned.collect())
    positive_bins = (_sigmoid(positives @ ranker.weights) * _SCORE_BINS).astype(int)
    corpus_tail, positive_tail = (
        np.cumsum(histogram[::-1]) / histogram.sum()
        for histogram in (
            np.bincount(bins, counts, _SCORE_BINS + 1),
            np.bincount(positive_bins, minlength=_SCORE_BINS + 1),
        )
    )
    margin = sum(
        sqrt(log(40) / (2 * sample_size))
        for sample_size in (len(positives), sum(counts))
    )
    best_bin = np.argmin((corpus_tail + margin) / np.maximum(positive_tail, 1e-12))
    return float(min(corpus_tail[best_bin] / positive_tail[best_bin], 1))


def _run_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_examples: int,
    steps: int = 400,
) -> np.ndarray:
    """Run Adam with learning rate decay and an L2 penalty that shrinks as `num_examples` grows."""
    weights, (first_moment, second_moment) = initial_weights.copy(), np.zeros(
        (2, len(initial_weights))
    )
    l2_penalty = np.full(len(weights), 2e-5 + 0.02 / num_examples)
    l2_penalty[0] = 0
    for step in range(1, steps + 1):
        grad = gradient(weights.astype(np.float32)) + l2_penalty * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        learning_rate = (
            0.1 * (1 - step / steps) * sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sample_features(texts: DataFrame, ids: DataFrame, max_examples: int) -> np.ndarray:
    """Collect features for the rows with the lowest doc_id hashes.

    A broadcast semi join filters right after the scan, so unsampled texts are never shuffled.
    """
    ids = ids.dropna().distinct()
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)
    candidate_ids = ids.filter(
        id_hash < 2.0**53 * (1.2 * max_examples + 50) / max(ids.count(), 1)
    )
    sampled = texts.join(
        F.broadcast(candidate_ids.orderBy(id_hash).limit(max_examples)),
        "doc_id",
        "semi",
    )
    features_udf = make_text_udf(
        texts.sparkSession, lambda t: to_list_array(extract_features(t)), "array<float>"
    )
    examples = sampled.select(
        id_hash.alias("draw"), features_udf("text").alias("features")
    ).distinct()
    features = (
        examples.orderBy("draw", "features").limit(max_examples).toArrow()["features"]
    )
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, extract_features([b""]).shape[1])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
