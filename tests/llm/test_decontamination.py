"""Tests for the positional index, phrase search and benchmark decontamination."""

import random
from itertools import product

import numpy as np
import pytest

from duewatch.llm import corpus
from duewatch.llm.decontamination import decontaminate, find_contamination
from duewatch.llm.phrase_index import find_phrases, write_index
from duewatch.llm.postings import Postings, build_inverted_index
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    table,
)

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def find_minimal_spans(words, phrase, slop):
    """Return all minimal spans containing the phrase in order with at most `slop` extra words."""

    def contains_phrase(first, last):
        remaining = iter(words[first : last + 1])
        return all(term in remaining for term in phrase)

    spans = (
        (start, start + offset)
        for start in range(len(words))
        for offset in range(len(phrase) + slop)
    )
    return [
        (first, last)
        for first, last in spans
        if contains_phrase(first, last)
        and not contains_phrase(first + 1, last)
        and not contains_phrase(first, last - 1)
    ]


def random_texts(count):
    rng = random.Random(1)
    return [" ".join(rng.choices("aaaabbc", k=rng.randrange(25))) for _ in range(count)]


@pytest.mark.parametrize("slop", [0, 1, 3])
@pytest.mark.parametrize("width", [1, 2, 4])
def test_posting_list_intersection_matches_brute_force(width, slop):
    texts = random_texts(30)
    phrases = list(product("abc", repeat=width))
    terms, frequencies, posting_lists, lengths = build_inverted_index(
        [text.encode() for text in texts]
    )
    term_ids = np.array(
        [list(map(terms.to_pylist().index, phrase)) for phrase in phrases]
    )
    matches = Postings(posting_lists.to_pylist(), frequencies, lengths).find(
        term_ids, slop
    )
    assert sorted(zip(*matches)) == [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for span in find_minimal_spans(text.split(), phrase, slop)
    ]


def test_finds_phrases_across_segments_and_blocks_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    texts = random_texts(40)
    phrases = ["a b c", "c c", "c", "b zebra", "a a a a a a", "", None]
    docs = table(spark, "documents", list(enumerate(texts)))
    index = write_index(docs, f"{tmp_path}/index", segment_bytes=1000)
    assert index.select("segment").distinct().count() > 4
    queries_df = make_df(spark, "phrase string", [(phrase,) for phrase in phrases * 2])
    matches = find_phrases(index, queries_df, slop=1, phrases_per_block=2)
    assert to_multiset(
        matches, "doc.doc_id", "phrase", "first_word", "last_word"
    ) == to_multiset(
        (doc_id, phrase, *span)
        for phrase in phrases[:5]
        for doc_id, text in enumerate(texts)
        for span in find_minimal_spans(text.split(), phrase.split(), 1)
    )


BENCHMARK_ROWS = [
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT[4:]),
    (3, "Só É!"),
    (None, "nameless"),
    (4, None),
]
DOCUMENT_ROWS = [
    (1, f"Before: {BENCHMARK_TEXT.upper().replace(' ', ',\n')} after"),
    (2, BENCHMARK_TEXT.replace("six", "6")),
    *[(3, "só É, só é. Só É")] * 2,
    (3, "clean under the same id"),
    (None, "a nameless item"),
    (4, f"{random_text(1, 300_000)} {BENCHMARK_TEXT[:48]}"),
    (5, BENCHMARK_TEXT[:23]),
    (6, BENCHMARK_TEXT[24:]),
    (7, None),
    (8, " ... "),
]


def test_finds_contamination_from_long_short_and_null_id_items(spark):
    result = find_contamination(
        make_documents_df(spark, DOCUMENT_ROWS),
        table(spark, "benchmark", BENCHMARK_ROWS),
    )
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, ",".join(row.item_ids))
        for row in result.collect()
    ) == to_multiset(
        [
            (1, 14, 12, "10,9"),
            (2, 12, 0, ""),
            *[(3, 6, 4, "3")] * 2,
            (3, 5, 0, ""),
            (None, 3, 1, ""),
            (4, 300_010, 10, "10"),
            (5, 5, 0, ""),
            (6, 7, 0, ""),
            (7, 0, 0, ""),
            (8, 0, 0, ""),
        ]
    )


def test_drops_only_contaminated_rows(spark):
    clean_df = decontaminate(
        make_documents_df(spark, DOCUMENT_ROWS),
        table(spark, "benchmark", BENCHMARK_ROWS),
    )
    assert sorted(row.doc_id for row in collect_and_check_passthrough(clean_df)) == [
        2,
        3,
        5,
        6,
        7,
        8,
    ]
