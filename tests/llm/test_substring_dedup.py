"""Tests for paragraph and passage deduplication."""

import random
import re

import pytest

from duewatch.llm.corpus import select_keyed_texts
from duewatch.llm.passages import SlidingWindowConfig, repeated_passages
from duewatch.llm.substring_dedup import dedupe_substrings
from tests.llm.corpora import (
    brute_force_clusters,
    collect_and_check_passthrough,
    make_documents_df,
    replace_words,
    random_text,
)

PARAGRAPH = random_text(1, 100)
PASSAGE = random_text(2, 51)
SHORT = random_text(3, 31)
PARAGRAPH_EDITED_ONCE = replace_words(PARAGRAPH, 30, 60)
PARAGRAPH_EDITED_TWICE = replace_words(PARAGRAPH_EDITED_ONCE, 15, 80)
LONG_TEXT = random_text(4, 200_000)
DOCUMENT_ROWS = [
    (1, f"{PARAGRAPH}\n{SHORT}\n{random_text(10)} {PASSAGE} {random_text(11)}"),
    (2, f"ação\n{PARAGRAPH_EDITED_TWICE}\nand\n{SHORT}"),
    (3, f"{PARAGRAPH_EDITED_ONCE}\nend"),
    (4, replace_words(PARAGRAPH, 10, 35, 55, 75, word="y")),
    *[(5, f"{random_text(12)}\n{random_text(12)}\n")] * 2,
    (6, LONG_TEXT),
    (7, f"start {LONG_TEXT[: len(LONG_TEXT) // 2]}"),
    (8, None),
    (9, ""),
    (None, random_text(13)),
    (10, random_text(13)),
    (11, "ha " * 500 + random_text(14)),
    (12, "ha " * 300 + random_text(15)),
    *[
        (n, f"{random_text(n, n)} {PASSAGE} {random_text(n + 500)}")
        for n in range(100, 120)
    ],
    (120, f"{random_text(16)} {PASSAGE.replace(' ', '\n', 20)} {random_text(17)}"),
    (121, f"{random_text(18)} {' '.join(PASSAGE.split()[:49])} {random_text(19)}"),
]


@pytest.fixture(scope="module")
def results(spark):
    rows = collect_and_check_passthrough(
        dedupe_substrings(make_documents_df(spark, DOCUMENT_ROWS))
    )
    assert len(rows) == len(DOCUMENT_ROWS)
    return {row.doc_id: row for row in rows}


def test_keeps_only_first_of_transitively_similar_paragraphs(results):
    assert (results[2].text, results[3].text) == ("ação\nand\n", "end")
    assert (results[2].n_removed_paragraphs, results[2].n_removed_words) == (2, 131)
    assert (results[5].text, results[10].text) == (f"{random_text(12)}\n", "")


def test_deduplicates_paragraphs_of_any_length_and_preserves_blank_lines(spark):
    originals = [random_text(200 + n_words, n_words) for n_words in range(1, 34)]
    variants = [
        *originals * 2,
        *(f"\t{text.replace('b', 'B')} \r" for text in originals),
        *(replace_words(text, -1) for text in originals),
    ]
    blank_lines = "\n \t\x0b\x0c\r\n"
    rows = [(n, f"{text}\n{blank_lines}") for n, text in enumerate(variants)]
    actual = {
        row.doc_id: row.text
        for row in dedupe_substrings(make_documents_df(spark, rows)).collect()
    }

    cluster_ids = brute_force_clusters(variants, weighted=False)
    assert actual == {
        n: text if cluster_ids[n] == n else blank_lines for n, text in rows
    }
    # Replacing the last word keeps similarity >= 0.8 only at 13+ words, so the 12 shorter variants are kept.
    assert len(set(cluster_ids)) == len(originals) + 12


@pytest.mark.parametrize("doc_id", [1, 4, 6, 8, 9, None, 11, 121])
def test_first_occurrences_and_unique_documents_are_unchanged(results, doc_id):
    row = results[doc_id]
    assert (row.text, row.n_removed_words, row.removed_spans) == (
        dict(DOCUMENT_ROWS)[doc_id],
        0,
        [],
    )


def test_removes_duplicate_passage_embedded_in_other_paragraphs(results):
    for doc_id in range(100, 121):
        [(start, end)] = results[doc_id].removed_spans
        assert " ".join(dict(DOCUMENT_ROWS)[doc_id][start:end].split()) == PASSAGE
        assert results[doc_id].n_removed_words == 51


def test_removes_long_and_repetitive_passages_entirely(results):
    assert results[7].text.split() in (
        ["start"],
        ["start", dict(DOCUMENT_ROWS)[7].split()[-1]],
    )
    assert results[12].text == random_text(15)


def test_removed_spans_match_removed_text(results):
    for doc_id, text in DOCUMENT_ROWS:
        for start, end in reversed(results[doc_id].removed_spans):
            text = text[:start] + text[end:]
        assert text == results[doc_id].text


@pytest.mark.parametrize("size, window", [(8, 4), (7, 5), (6, 6)])
def test_repeated_passages_match_brute_force_ngram_search(spark, size, window):
    rng = random.Random(size)
    rows = [
        (n, " ".join(rng.choices("aAbçd", k=rng.randrange(70)))) for n in range(150)
    ]
    passages = repeated_passages(
        select_keyed_texts(make_documents_df(spark, rows)),
        SlidingWindowConfig(size, window),
    )
    ranges_by_doc = {row.doc.doc_id: row.ranges for row in passages.collect()}

    seen, n_duplicate_words = set(), 0
    for doc_id, text in rows:
        words = text.lower().split()
        ngrams = [tuple(words[n : n + size]) for n in range(len(words) - size + 1)]
        expected = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(size)
        }
        covered_offsets = {
            offset
            for start, end in ranges_by_doc.get(doc_id, ())
            for offset in range(start, end)
        }
        word_starts = [match.start() for match in re.finditer(rb"\S+", text.encode())]
        assert {
            n for n, start in enumerate(word_starts) if start in covered_offsets
        } == expected
        seen.update(ngrams)
        n_duplicate_words += len(expected)
    assert n_duplicate_words > 500
