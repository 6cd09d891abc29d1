"""Tests for the likelihood-ratio quality rules and the positive-unlabelled classifier."""

import re
from collections import Counter
from itertools import pairwise
from math import log
from zlib import crc32

import pytest

from duewatch.llm import corpus, queries
from duewatch.llm.quality_classifier import fit_quality_model, score_quality
from duewatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.helpers import to_multiset
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    table,
    write_corpus,
)

GOOD_DOCS = [(n, random_text(n)) for n in range(300)]
JUNK_DOCS = [
    (n, random_text(n).replace(" ", " ### " if n % 2 else "!! "))
    for n in range(300, 400)
]
EDGE_CASE_DOCS = [
    (400, None),
    (401, ""),
    (None, random_text(402)),
    GOOD_DOCS[0],
    (0, random_text(403, 30_000)),
]
TRUSTED_ROWS = [(n, 1, 0) for n in range(0, 300, 2)]


def ngrams(text):
    tokens = re.findall(r"[a-zãé]+|[#!]+", text)
    return [*tokens, *pairwise(tokens)]


def test_score_is_mean_ngram_log_likelihood_ratio(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rows = [(1, "a b a b c"), (2, "a b!! c"), (3, "### a ### b"), (3, "c")]
    docs = table(spark, "documents", rows)
    trusted = table(spark, "labels", [(1,), (1,), (None,)])
    target_counts = Counter(ngrams(rows[0][1]))
    raw_counts = Counter(gram for _, text in rows for gram in ngrams(text))
    scale = target_counts.total() / raw_counts.total()
    for row in apply_quality_rules(docs, fit_log_ratios(docs, trusted)).collect():
        log_ratios = [
            log((target_counts[gram] + 2) / (raw_counts[gram] * scale + 2))
            for gram in ngrams(row.text)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_rules_reject_junk_and_keep_clean_text(spark):
    repeated_phrase = f"{random_text(500, 5)} {random_text(500, 5)}"
    boundary_docs = [(501, random_text(1, 9)), (502, random_text(1, 10))]
    boundary_docs += [
        (503, f"{repeated_phrase} {random_text(2, 39)}"),
        (504, f"{repeated_phrase} {random_text(2, 40)}"),
    ]
    docs = make_documents_df(
        spark, GOOD_DOCS + JUNK_DOCS + EDGE_CASE_DOCS + boundary_docs
    )
    log_ratios = fit_log_ratios(docs, table(spark, "labels", TRUSTED_ROWS))
    rows = collect_and_check_passthrough(
        apply_quality_rules(docs.withColumn("kept", docs.lang), log_ratios)
    )
    assert len(rows) == 409
    assert {row.doc_id for row in rows if row.base_failed} == {400, 401, 501, 503}
    assert {row.doc_id for row in rows if not row.kept} == {*range(300, 402), 501, 503}
    assert [(row.n_words, row.score) for row in rows if not row.text] == [(0, 0)] * 2


def test_scores_are_neutral_without_trusted_documents(spark):
    docs = table(spark, "documents", JUNK_DOCS)
    empty_labels = table(spark, "labels", [])
    assert not fit_log_ratios(docs, empty_labels).any()
    assert set(
        to_multiset(score_quality(docs, fit_quality_model(docs, empty_labels)), "score")
    ) == {(0.5,)}


def test_classifier_estimates_prior_and_detects_junk_without_negative_labels(spark):
    docs = make_documents_df(spark, GOOD_DOCS + JUNK_DOCS + EDGE_CASE_DOCS)
    model = fit_quality_model(
        docs, table(spark, "labels", TRUSTED_ROWS), max_examples=350
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)
    rows = collect_and_check_passthrough(
        score_quality(docs.withColumn("score", docs.lang), model)
    )
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 405 and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if not row.predicted} - {400, 401} == set(
        range(300, 400)
    )
    assert scores[400] == scores[401]


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(held_out_label, source):
        labels = [
            (n, held_out_label if crc32(str(n).encode()) % 5 == 0 else int(n < 300), 0)
            for n in range(400)
        ]
        rows = [(*row, source, source) for row in GOOD_DOCS + JUNK_DOCS]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("labels"), documents=rows, labels=labels
        )
        return to_multiset(queries.quality_scores(spark, corpus_dir))

    assert compute_scores(0, "here") == compute_scores(1, "there")


def test_classifier_and_rules_match_labels_on_realistic_documents(
    spark, large_sample_dir
):
    labels = queries.read_corpus_table(spark, large_sample_dir, "labels")
    classifier_results = queries.quality_scores(spark, large_sample_dir).filter(
        "held_out"
    )
    rule_results = queries.quality_verdicts(spark, large_sample_dir)
    for result in (
        classifier_results,
        rule_results.withColumnRenamed("kept", "predicted"),
    ):
        predictions = result.join(labels, "doc_id").selectExpr(
            "quality", "double(predicted)"
        )
        acceptance_rates = dict(
            predictions.groupBy("quality").avg("predicted").collect()
        )
        assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.05
