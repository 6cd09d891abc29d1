"""Vectorized word tokenization and shingling for batches of texts, using flat NumPy arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Lookup tables from byte to character class. A word is a run of one class; class 0 is a separator.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with SplitMix64; the mapping is bijective."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of these sizes, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its offset within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    return np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))


class Shingles(NamedTuple):
    """Windows of consecutive words (word n-grams), in text order."""

    hashes: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    def by_value(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sort indices that group each text's equal shingles, and the group sizes."""
        keys = self.hashes + self.text.astype(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(keys)
        return order, run_lengths(keys[order])


class TokenizedTexts:
    """A tokenized batch of texts. Word `i` is `data[starts[i]:ends[i]]`, from text `text[i]`."""

    def __init__(
        self,
        texts: Sequence[bytes],
        byte_classes: bytes = NON_SPACE,
        lower: bool = False,
    ):
        joined = b"\n".join([b"", *texts, b"\n" * 7])
        self.data = joined.lower() if lower else joined
        self.text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )
        classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_indices = np.flatnonzero(classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes = None

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.counts)])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        if self._hashes is None:
            uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
            lengths = self.ends - self.starts
            hashes = mix64(
                uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
            )
            word_ids, chunk_ids = expand_counts((lengths - 1) >> 3)
            byte_offsets = 8 * chunk_ids + 8
            tail_chunks = uint64_view[self.starts[word_ids] + byte_offsets]
            tail_chunks &= _LOW_BYTE_MASKS[
                np.minimum(lengths[word_ids] - byte_offsets, 8)
            ]
            np.add.at(hashes, word_ids, mix64(tail_chunks ^ mix64(byte_offsets)))
            self._hashes = hashes + lengths.astype(np.uint64)
        return self._hashes

    def shingles(self, size: int, at_least_one: bool = False) -> Shingles:
        """Return all shingles of `size` words. With `at_least_one`, a shorter text yields one."""
        padded_hashes = np.zeros(len(self.text) + size * len(self.counts), np.uint64)
        padded_hashes[np.arange(len(self.text)) + size * self.text] = self.hashes()
        rolling_hashes = np.zeros(len(padded_hashes) - size + 1, np.uint64)
        for offset in range(size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        text_ids, offset = expand_counts(
            np.maximum(self.counts - size + 1, int(at_least_one))
        )
        first_word = counts_to_offsets(self.counts)[text_ids] + offset
        return Shingles(
            mix64(rolling_hashes[first_word + size * text_ids]), text_ids, first_word
        )
