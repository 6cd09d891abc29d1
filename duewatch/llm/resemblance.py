"""Near-duplicate similarity settings and exact Jaccard verification within bounded-size tiles."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duewatch.llm.minhash import bag_minhash, compute_band_keys, set_minhash
from duewatch.llm.words import (
    TokenizedTexts,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_lengths,
)

# Relax the filter bounds so floating-point rounding never prunes a pair exactly at the threshold.
SIMILARITY_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and MinHash LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingles is at least
    `threshold`. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle, including an empty text, yields a single shingle. If `weighted` is set, shingles are
    compared as multisets. Texts with fewer than `min_words` words are excluded. A pair becomes a
    candidate if it matches in at least one of the `bands` LSH bands.
    """

    bands: int
    slots_per_band: int
    weighted: bool
    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity matches in at least one band."""
        return 1 - (1 - similarity**self.slots_per_band) ** self.bands

    def largest_partner(self, size, max_overlap):
        """Return the largest set size that can match a set of `size`, given `max_overlap`."""
        return max_overlap * (1 + 1 / self.threshold) - size + SIMILARITY_TOLERANCE

    def sign(self, texts: Sequence[bytes]) -> pa.Array:
        """Return each text's LSH band keys, or an empty list if it is shorter than `min_words`."""
        is_eligible = np.ones(len(texts), bool)
        if self.min_words:
            is_eligible = TokenizedTexts(texts).counts >= self.min_words
        band_keys = np.empty(0, np.int64)
        if eligible_texts := [texts[i] for i in np.flatnonzero(is_eligible)]:
            shingles = TokenizedTexts(eligible_texts, lower=True).shingles(
                self.shingle_words, at_least_one=True
            )
            minhash = bag_minhash if self.weighted else set_minhash
            band_keys = compute_band_keys(
                minhash(shingles, self.bands * self.slots_per_band), self.bands
            )
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_eligible * self.bands), band_keys.ravel()
        )

    def element_lists(self, texts: Sequence[bytes]) -> pa.Array:
        """Encode each text as a set whose plain Jaccard similarity is the configured metric."""
        text_idx, elements = self._elements(texts)
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_idx)),
            elements[np.argsort(text_idx)].view(np.int64),
        )

    def spanning_links(
        self, texts: Sequence[bytes], tile_ids: np.ndarray, component_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges forming a spanning forest of the near-duplicates within each tile.

        Texts with the same value in `component_ids` are already connected. To avoid enumerating
        all pairs, two texts are compared only if they are not yet connected and their prefixes
        share an element, with elements ordered by ascending document frequency (the positional
        prefix filter of Xiao et al., WWW 2008).
        """
        text_idx, elements = self._elements(texts)
        salted_elements = elements + mix64(tile_ids)[text_idx]
        _, element_ids, doc_freqs = np.unique(
            salted_elements, return_inverse=True, return_counts=True
        )
        freq_rank = np.empty(len(doc_freqs), np.int64)
        freq_rank[np.argsort(doc_freqs)] = np.arange(len(doc_freqs))
        ranks = np.sort(text_idx << 32 | freq_rank[element_ids]) & 0xFFFFFFFF
        sizes = np.bincount(text_idx)
        sets, component_ids = (
            np.split(ranks, counts_to_offsets(sizes)[1:-1]),
            component_ids.copy(),
        )

        text_idx, position = expand_counts(sizes)
        remaining = sizes[text_idx] - position
        in_prefix = (ranks >= np.sum(doc_freqs == 1)) & (
            remaining + SIMILARITY_TOLERANCE >= self.threshold * sizes[text_idx]
        )
        list_ids, text_idx, remaining = (
            ranks[in_prefix],
            text_idx[in_prefix],
            remaining[in_prefix],
        )
        order = np.lexsort((sizes[text_idx], list_ids))
        list_ids, text_idx = list_ids[order], text_idx[order]
        max_size = self.largest_partner(sizes[text_idx], remaining[order])

        while len(list_ids):
            # Each posting list's pivot is its first text that can be the smaller side of a pair.
            # Compare the pivot with all later entries, then keep only those for the next iteration.
            lengths = run_lengths(list_ids)
            entry_idx = np.arange(len(list_ids))
            starts = counts_to_offsets(lengths)[:-1]
            pivots = np.minimum.reduceat(
                np.where(max_size >= sizes[text_idx], entry_idx, len(list_ids)), starts
            )
            min_component, max_component = (
                f.reduceat(component_ids[text_idx], starts)
                for f in (np.minimum, np.maximum)
            )
            pivots = np.repeat(
                np.where(min_component < max_component, pivots, len(list_ids)), lengths
            )
            after_pivot = np.flatnonzero(entry_idx > pivots)
            left_idx = text_idx[pivots[after_pivot]]
            right_idx = text_idx[after_pivot]
            size_ok = (max_size[pivots[after_pivot]] >= sizes[right_idx]) & (
                max_size[after_pivot] >= sizes[left_idx]
            )
            pairs = (left_idx << 32 | right_idx)[
                size_ok & (component_ids[left_idx] != component_ids[right_idx])
            ]
            for left, right in (
                divmod(pair, 1 << 32) for pair in np.unique(pairs).tolist()
            ):
                if component_ids[left] != component_ids[right] and self._holds(
                    sets[left], sets[right]
                ):
                    component_ids[component_ids == component_ids[right]] = (
                        component_ids[left]
                    )
                    yield left, right
            list_ids, text_idx, max_size = (
                list_ids[after_pivot],
                text_idx[after_pivot],
                max_size[after_pivot],
            )

    def _holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap) >= self.threshold

    def _elements(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every set element.

        If `weighted` is set, each shingle's occurrence index is added to its hash, which converts
        the multiset to a set. Otherwise, shingles are deduplicated within each text.
        """
        shingles = TokenizedTexts(texts, lower=True).shingles(
            self.shingle_words, at_least_one=True
        )
        order, counts = shingles.by_value()
        _, occurrence_idx = expand_counts(counts)
        if not self.weighted:
            order = order[occurrence_idx == 0]
            occurrence_idx = occurrence_idx[occurrence_idx == 0]
        return shingles.text[order], shingles.hashes[order] + occurrence_idx.astype(
            np.uint64
        )
