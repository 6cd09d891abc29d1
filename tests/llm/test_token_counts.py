"""Tests for token counts and the statistics derived from their histogram."""

import os
import random
from math import ceil

from tokenizers import Tokenizer

from duewatch.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_token_counts,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
)


def test_token_counts_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        "It's 2024,  isn't it?\n\n 😀\t ",
        "<|endoftext|>",
        random_text(1),
        random_text(1),
    ]
    texts += [
        random_text(2, 40_000),
        "a" + "\n" * 1_100_001 + "b" + " " * 300 + "c\x1c\xa0 ",
    ]
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    result = with_token_counts(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    assert [row.n_tokens for row in collect_and_check_passthrough(result)] == [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_histogram_statistics_match_direct_computation(spark):
    rng = random.Random(1)
    lengths = sorted(
        [0, 0, 10**10, *(int(rng.lognormvariate(5, 1.5)) for _ in range(997))]
    )
    input_rows = [(None,), *((length,) for length in lengths[1:])]
    histogram = length_histogram(make_df(spark, "n_tokens bigint", input_rows))

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    rows = histogram.collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert row[1:4] == (
            tail_lengths.count(row.n_tokens),
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_docs, row.total_tokens) == (1000, sum(lengths))
        assert row.truncated_tokens == sum_truncated_lengths(row.n_tokens)

    limits = [0, 1, 128, 2048, 10**11]
    quantiles = [0.001, 0.5, 0.75, 1]
    assert to_multiset(truncated_totals(histogram, limits)) == to_multiset(
        (limit, sum_truncated_lengths(limit), sum(length > limit for length in lengths))
        for limit in limits
    )
    assert to_multiset(length_quantiles(histogram, quantiles)) == to_multiset(
        (quantile, lengths[ceil(quantile * 1000) - 1]) for quantile in quantiles
    )
