"""Exact token totals, quantiles and truncation losses from one histogram of document lengths."""

import os
import re
from base64 import b64decode
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.batches import encode_utf8, configure_arrow_batch_size
from duewatch.llm.corpus import BROADCAST_BYTES, text_or_empty
from duewatch.workspace import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Byte-level BPE pre-tokenization regex, with possessive quantifiers to avoid backtracking.
_PRETOKENIZER_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{256,}")
_MAX_UNSPLIT_LENGTH = 100_000
_LENGTHS_PER_BLOCK = 128


def with_token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of each full text (0 if it is null or empty).

    `vocabulary_path` is a byte-level BPE ranks file on the driver. It defaults to
    DEFAULT_VOCABULARY in the TOKENIZER_DIR directory. Special tokens are encoded as ordinary text.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.stat().st_size > BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        entries = map(bytes.split, broadcast_vocab.value.strip().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        tokenizer = tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        for batch in batches:
            texts = (text.decode(errors="replace") for text in encode_utf8(batch))
            counts = [
                sum(
                    len(tokenizer.encode_ordinary(part))
                    for part in _split_long_whitespace(text)
                )
                for text in texts
            ]
            yield pa.array(counts, pa.int64())

    return docs.withColumn(
        "n_tokens", F.arrow_udf(count_tokens, "bigint")(text_or_empty())
    )


def _split_long_whitespace(text: str) -> list[str]:
    """Split before the last character of each long whitespace run, an existing token boundary.

    The tokenizer's regex engine overflows on a million whitespace characters, unless they are at
    the end of its input.
    """
    if len(text) < _MAX_UNSPLIT_LENGTH:
        return [text]
    boundaries = [
        0,
        *(
            match.end() - 1
            for match in _LONG_WHITESPACE_PATTERN.finditer(text.rstrip())
        ),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries)]


def length_histogram(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, with cumulative length statistics.

    - `n_docs`: the number of rows of this length, including duplicates. A null length counts as 0.
    - `docs_at_least`, `tokens_at_least`: the suffix sums over this and all greater lengths.
    - `total_docs`, `total_tokens`: the totals over all lengths.
    - `quantile`: the fraction of rows of at most this length.
    - `truncated_tokens`: the tokens remaining if every text is truncated to this length.
    """
    length = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("n_tokens")
    lengths = materialize(
        docs.groupBy(length).agg(F.count("*").alias("n_docs")), "lengths"
    )
    block = F.floor(length / _LENGTHS_PER_BLOCK)
    tokens = F.col("n_tokens") * F.col("n_docs")
    lengths = lengths.withColumns({"block": block, "tokens": tokens})

    # Pre-aggregate so that the unpartitioned window processes only one row per block of lengths.
    blocks = lengths.groupBy("block").agg(
        *(F.sum(c).alias(c) for c in ("n_docs", "tokens"))
    )
    descending_window = Window.orderBy(F.desc("block"))
    preceding_blocks = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = blocks.select(
        "block",
        F.zeroifnull(F.sum("n_docs").over(preceding_blocks)).alias("docs_above"),
        F.zeroifnull(F.sum("tokens").over(preceding_blocks)).alias("tokens_above"),
        F.sum("n_docs").over(all_blocks).alias("total_docs"),
        F.sum("tokens").over(all_blocks).alias("total_tokens"),
    )

    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    docs_at_least = F.col("docs_above") + F.sum("n_docs").over(block_window)
    tokens_at_least = F.col("tokens_above") + F.sum("tokens").over(block_window)
    histogram = lengths.join(block_offsets, "block").select(
        "n_tokens",
        "n_docs",
        docs_at_least.alias("docs_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        "total_docs",
        "total_tokens",
    )
    derived_columns = {
        "quantile": F.expr("(total_docs - docs_at_least + n_docs) / total_docs"),
        "truncated_tokens": F.expr(
            "total_tokens - tokens_at_least + n_tokens * docs_at_least"
        ),
    }
    return histogram.withColumns(derived_columns)


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count remaining tokens (`truncated_tokens`) and truncated docs (`docs_cut`) per limit."""
    context_limit = F.explode(F.lit(list(limits)).cast("array<bigint>"))
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    docs_over_limit, tokens_in_long_docs = (
        F.max(F.when(exceeds_limit, F.col(suffix_sum)).otherwise(0))
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    remaining_tokens = (
        F.max("total_tokens")
        - tokens_in_long_docs
        + docs_over_limit * F.col("context_limit")
    )
    by_limit = histogram.withColumn("context_limit", context_limit).groupBy(
        "context_limit"
    )
    return by_limit.agg(
        remaining_tokens.alias("truncated_tokens"), docs_over_limit.alias("docs_cut")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` whose quantile reaches it."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(map(float, probabilities))))
    )
    candidates = exploded.filter(F.col("quantile") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
