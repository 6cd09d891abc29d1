"""Tests for the NumPy tokenization helpers against pure-Python reference implementations."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm.text_stats import STAT_COLUMNS, compute_text_stats
from duewatch.llm.words import ALPHANUMERIC, TokenizedTexts

TEXT_FRAGMENTS = [
    *"ab# \n\t\r\v\f\0\x1c\xa0é😀.",
    "a ",
    "b ",
    "abcdefgh",
    "a b a b a b ",
    "\nab\n",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def plain_stats(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    words = TokenizedTexts(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_text_stats_match_reference_implementation(texts):
    encoded = [text.encode() for text in texts]
    stats = compute_text_stats(encoded, TokenizedTexts(encoded))
    assert list(zip(*(stats[name] for name in STAT_COLUMNS))) == list(
        map(plain_stats, texts)
    )


def test_splits_on_ascii_punctuation_and_lowercases_only_ascii():
    words = TokenizedTexts(["Olá,MUNDO_É-1".encode()], ALPHANUMERIC, lower=True)
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == ["olá", "mundo", "É", "1"]
