"""Encode the posting lists of one index segment and intersect them for phrase search."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from duewatch.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    expand_counts,
    counts_to_offsets,
    run_start_mask,
)

_SEPARATORS = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_inverted_index(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Return the terms, term frequencies, encoded posting lists and per-text word counts.

    Positions are word offsets across all texts. Each list is delta-encoded and stored as varints:
    seven bits per byte, with the continuation bit set on all but the last byte of a value.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    token_bytes = words.data.translate(None, _SEPARATORS)
    tokens = _build_binary_array(
        pa.string(), counts_to_offsets(words.ends - words.starts), token_bytes
    )
    tokens = tokens.dictionary_encode()
    term_ids = tokens.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_ids)
    term_offsets = counts_to_offsets(frequencies)

    positions = (
        np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))) & _POSITION_MASK
    )
    deltas = np.diff(positions, prepend=0)
    deltas[term_offsets[:-1]] = positions[term_offsets[:-1]]
    varint_sizes = 1 + sum(deltas >= 1 << bits for bits in (7, 14, 21, 28))
    delta_idx, byte_idx = expand_counts(varint_sizes)
    varint_bytes = (deltas[delta_idx] >> 7 * byte_idx).astype(np.uint8) | 0x80
    byte_offsets = counts_to_offsets(varint_sizes)
    varint_bytes[byte_offsets[1:] - 1] &= 0x7F
    posting_lists = _build_binary_array(
        pa.binary(), byte_offsets[term_offsets], varint_bytes
    )
    return tokens.dictionary, frequencies, posting_lists, words.counts


def _build_binary_array(
    data_type: pa.DataType, offsets: np.ndarray, data: bytes | np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class Postings:
    """Decoded posting lists and text boundaries. A term's ID is its list's index in the input."""

    def __init__(
        self,
        posting_lists: Sequence[bytes],
        frequencies: np.ndarray,
        lengths: np.ndarray,
    ):
        varint_bytes = np.frombuffer(b"".join(posting_lists), np.uint8)
        last_byte_idx = np.flatnonzero(varint_bytes < 0x80)
        _, byte_idx = expand_counts(np.diff(last_byte_idx, prepend=-1))
        prefix_sums = counts_to_offsets(
            (varint_bytes & 0x7F).astype(np.int64) << 7 * byte_idx
        )
        prefix_sums = prefix_sums[np.concatenate(([0], last_byte_idx + 1))]
        self.frequencies = frequencies
        self.text_starts = counts_to_offsets(lengths)
        self._bounds = counts_to_offsets(frequencies)
        term_ids = np.repeat(np.arange(len(frequencies)), frequencies)
        entries = (
            term_ids << _POSITION_BITS
            | prefix_sums[1:] - prefix_sums[self._bounds[term_ids]]
        )
        # All lookups binary-search one sorted array. The sentinels at each end mean "not found".
        self._entries = np.concatenate(([-(1 << 62)], entries, [1 << 62]))

    def find(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Match phrases of equal length, given as rows of term IDs.

        Returns the phrase row, text index, and first and last word position of each match.
        Positions are relative to the start of the text.
        """
        rarest_first = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        anchor_cols = rarest_first[:, 0]
        anchor_terms = phrases[np.arange(len(phrases)), anchor_cols]
        row, occurrence_idx = expand_counts(self.frequencies[anchor_terms])
        anchor_pos = (
            self._entries[1 + self._bounds[anchor_terms[row]] + occurrence_idx]
            & _POSITION_MASK
        )

        for cols in rarest_first.T[1:]:
            offset = (cols - anchor_cols)[row]
            min_pos = anchor_pos + offset - slop * (offset < 0)
            within_slop = self._next(phrases[row, cols[row]], min_pos) <= min_pos + slop
            row = row[within_slop]
            anchor_pos = anchor_pos[within_slop]

        first = anchor_pos.copy()
        last = anchor_pos.copy()
        phrase_length = phrases.shape[1]
        for col in range(phrase_length):
            extend_right = anchor_cols[row] < col
            extend_left = anchor_cols[row] > phrase_length - 1 - col
            last[extend_right] = self._next(
                phrases[row[extend_right], col], last[extend_right] + 1
            )
            first[extend_left] = self._previous(
                phrases[row[extend_left], -1 - col], first[extend_left] - 1
            )
        text_idx = np.searchsorted(self.text_starts, anchor_pos, side="right") - 1
        text_start = self.text_starts[text_idx]
        text_end = self.text_starts[text_idx + 1]
        matches = np.flatnonzero(
            (last - first < phrase_length + slop)
            & (first >= text_start)
            & (last < text_end)
        )

        # Keep the shortest of the spans that share a start or end, regardless of the anchor term.
        matches = matches[
            run_start_mask(row[matches] << _POSITION_BITS | first[matches])
        ][::-1]
        matches = matches[
            run_start_mask(row[matches] << _POSITION_BITS | last[matches])
        ]
        return (
            row[matches],
            text_idx[matches],
            (first - text_start)[matches],
            (last - text_start)[matches],
        )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a huge value if none."""
        base = term_ids << _POSITION_BITS
        return (
            self._entries[np.searchsorted(self._entries[:-1], base + positions)] - base
        )

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before its position, or a negative if none."""
        base = term_ids << _POSITION_BITS
        return (
            self._entries[np.searchsorted(self._entries[1:], base + positions, "right")]
            - base
        )
