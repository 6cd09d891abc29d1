"""Tests for mixing sources to target weights with Poisson resampling."""

from collections import Counter
from math import exp, lgamma, log

import numpy as np
import pytest

from duewatch.llm.mixing import mix_sources, poisson_table, source_rates
from tests.helpers import to_multiset
from tests.llm.corpora import collect_and_check_passthrough, make_documents_df, table

SOURCES = ["web"] * 15_000 + [None] * 2000 + ["tiny"] * 2 + ["unwanted"] * 100
DOCUMENT_ROWS = [
    (n, "abcd" if source else "ab", None, source) for n, source in enumerate(SOURCES)
]


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1, 40, 1e6])
def test_poisson_table_matches_poisson_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count, min_count + len(cdf))
    pmf = [exp(count * log(rate) - rate - lgamma(count + 1)) for count in counts]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-7) and cdf[-1] == 1


def test_mix_matches_target_weights_and_shuffles_deterministically(spark):
    docs = table(spark, "documents", DOCUMENT_ROWS)
    weights = {"web": 5, None: 3, "tiny": 2, "absent": 9}
    mixed = mix_sources(docs, weights, epochs=2).toPandas().fillna("null")
    chars_by_source = mixed.text.str.len().groupby(mixed.source).sum()
    assert chars_by_source.sum() == pytest.approx(2 * 64_408, rel=0.02)
    shares = dict(chars_by_source / chars_by_source.sum())
    assert shares == pytest.approx({"web": 0.5, "null": 0.3, "tiny": 0.2}, abs=0.01)

    copy_counts = np.bincount(mixed.doc_id)
    assert copy_counts[15_000:17_000].var() == pytest.approx(
        copy_counts[15_000:17_000].mean(), rel=0.1
    )
    assert (copy_counts[mixed.doc_id] == mixed.n_copies).all()
    assert not mixed.duplicated(["doc_id", "copy_no"]).any()
    assert mixed.shuffle_key.is_monotonic_increasing
    assert abs(np.corrcoef(mixed.index, mixed.doc_id)[0, 1]) < 0.02
    repartitioned_mix = mix_sources(docs.repartition(5), weights, epochs=2).toPandas()
    assert repartitioned_mix.doc_id.equals(mixed.doc_id)


def test_temperature_flattens_source_weights(spark):
    rows = [(1, "a" * 15, None, "big"), (2, None, None, "big"), (3, "", None, "empty")]
    rates = source_rates(table(spark, "documents", rows))
    assert to_multiset(rates, "source", "size", "target_weight", "rate") == to_multiset(
        [("big", 16, 0.8, 0.85), ("empty", 1, 0.2, 3.4)]
    )


def test_mix_handles_edge_case_rows_and_weights(spark):
    docs = make_documents_df(
        spark, [(None, None), (1, "a" * 10**6), (2, "twice"), (2, "twice")]
    )
    rows = collect_and_check_passthrough(
        mix_sources(docs.withColumn("rate", docs.lang), epochs=9)
    )
    expected_counts = {
        row.doc_id: row.n_copies * (2 if row.doc_id == 2 else 1) for row in rows
    }
    assert (
        Counter(row.doc_id for row in rows) == expected_counts
        and len(expected_counts) == 3
    )
    assert mix_sources(docs, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
