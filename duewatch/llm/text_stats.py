"""Language-independent statistics for individual texts."""

from collections.abc import Sequence

import numpy as np

from duewatch.llm.words import NON_SPACE, TokenizedTexts

STAT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 5
_NON_SYMBOL_BYTES = bytes(byte for byte in range(256) if byte not in b"#*$%&|<>")
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = bytes(
    byte for byte in range(256) if not NON_SPACE[byte] or byte >> 6 == 0b10
)


def compute_text_stats(
    texts: Sequence[bytes], words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute STAT_COLUMNS for each text, given its words split on ASCII whitespace.

    `word_chars` counts code points in words, and `n_symbols` counts the characters `#*$%&|<>`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by 5-grams that occur more than once in the text, including the first occurrence.
    """
    counts = (
        words.counts,
        [len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in texts],
        [len(text.translate(None, _NON_SYMBOL_BYTES)) for text in texts],
        list(map(_count_duplicate_lines, texts)),
        _count_repeated_words(words),
    )
    return {
        name: np.asarray(values, np.int64) for name, values in zip(STAT_COLUMNS, counts)
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    shingles = words.shingles(_REPEAT_WINDOW)
    order, counts = shingles.by_value()
    repeat_starts = shingles.first_word[order[np.repeat(counts > 1, counts)]]
    is_repeated = np.zeros(len(words.text), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return words.per_text(is_repeated)
