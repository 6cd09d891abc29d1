"""MinHash signatures and LSH band keys for estimating shingle similarity between texts."""

import numpy as np

from duewatch.llm.words import (
    GOLDEN_RATIO_64,
    Shingles,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_start_mask,
)

# Arrival times are integers so that results do not depend on how many points are drawn per batch.
_TICK_SCALE = 2.0**44
_POINTS_PER_BATCH = 1 << 15


def set_minhash(shingles: Shingles, slots: int) -> np.ndarray:
    """Return one signature per text. Slots match with probability equal to the Jaccard similarity."""
    starts = np.flatnonzero(run_start_mask(shingles.text))
    permutations = mix64(np.arange(slots)) | 1
    return np.stack(
        [np.minimum.reduceat(shingles.hashes * p, starts) for p in permutations], 1
    )


def bag_minhash(shingles: Shingles, slots: int) -> np.ndarray:
    """Like `set_minhash`, but for weighted Jaccard similarity with shingle counts as weights.

    Implements BagMinHash (Ertl, KDD 2018) with integer weight steps. Each step of a shingle is a
    rate-1 Poisson process whose points are assigned to random slots, and each slot keeps its
    earliest point. Steps are grouped in a binary hierarchy: {1}, {2}, {3, 4}, {5..8} and so on each
    run as one process. Random bits assign a point to a step within its group, and the point is
    accepted if the weight reaches that step. A process stops once its time exceeds every slot's
    value, so a text costs about slots * log(slots) points plus the logarithm of each weight.
    """
    order, weights = shingles.by_value()
    distinct_idx = order[counts_to_offsets(weights)[:-1]]
    shingle_idx, level = expand_counts(1 + np.ceil(np.log2(weights)).astype(np.int64))
    steps_below = (1 << level) >> 1
    steps, residual_weights = (
        np.maximum(steps_below, 1),
        weights[shingle_idx] - steps_below,
    )
    seeds = mix64(shingles.hashes[distinct_idx][shingle_idx] ^ mix64(level))
    text_idx, elapsed = shingles.text[distinct_idx][shingle_idx], np.zeros(
        len(seeds), np.int64
    )

    signatures = np.full((shingles.text[-1] + 1, slots), np.iinfo(np.int64).max)
    n_drawn = 0
    while len(seeds):
        stride = min(max(1, _POINTS_PER_BATCH // len(seeds)), 2 * slots)
        random_bits = mix64(
            seeds
            + np.arange(n_drawn, n_drawn + stride, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        wait_times = np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53) * (
            -_TICK_SCALE / steps
        )
        arrival_times = elapsed + np.cumsum(wait_times.astype(np.int64), axis=0)
        assignment_bits = (mix64(random_bits) >> 1).view(np.int64)
        accepted = (assignment_bits & (steps - 1)) < residual_weights
        slot_idx = (assignment_bits >> 31) * slots >> 32
        np.minimum.at(
            signatures.ravel(),
            (text_idx * slots + slot_idx)[accepted],
            arrival_times[accepted],
        )
        active = np.flatnonzero(arrival_times[-1] < signatures.max(axis=1)[text_idx])
        seeds, steps, residual_weights, text_idx = (
            a[active] for a in (seeds, steps, residual_weights, text_idx)
        )
        elapsed = arrival_times[-1][active]
        n_drawn = n_drawn + stride
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one 64-bit LSH key per text and band. Keys match when all slots in the band match."""
    salted = mix64(signatures.view(np.uint64) ^ mix64(np.arange(signatures.shape[1])))
    return salted.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)
