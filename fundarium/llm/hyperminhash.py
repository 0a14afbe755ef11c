"""HyperMinHash sketches of sets of 64-bit hashes, based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020).

A hash's leading bits select a bucket. For the minimum hash in each bucket, a 16-bit register stores the
number of leading zeros and the bits after the first set bit. An empty bucket borrows another's register
and flags it, so that LSH banding also works for small sets (Shrivastava, "Optimal Densification", 2017).
"""

import math

import numpy as np

from fundarium.llm.texts import run_starts, mix64

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
REGISTER_BYTES = 2

# Register layout, high to low bits: the borrowed flag, five bits of rank (leading zeros + 1), and the mantissa.
_BORROWED_FLAG = 1 << 15
_MANTISSA_BITS = 10
_MAX_RANK = 31
_FRACTION_BITS = 52

# At this size similar sets match in many bands, leaving some spare. Shorter bands add false positives.
_REGISTERS_PER_BAND = 4
_COLUMN_BATCH_SIZE = 4096


def _densify_registers(registers: np.ndarray) -> None:
    """Fill each empty bucket in place from the first non-empty bucket in its own fixed probe order."""
    probe_orders = np.argsort(
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
    )
    original = registers.copy()
    set_indices, buckets = np.nonzero(
        (original == 0) & original.any(axis=1, keepdims=True)
    )
    for source_buckets in probe_orders.T:
        borrowed = original[set_indices, source_buckets[buckets]]
        registers[set_indices, buckets] = borrowed | _BORROWED_FLAG
        set_indices = set_indices[borrowed == 0]
        buckets = buckets[borrowed == 0]
        if not len(set_indices):
            break


def sketch_sets(
    hashes: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute each set's registers from hashes sorted by set index and value. An empty set gets all zeros."""
    flat_indices = set_indices * BUCKETS + (hashes >> (64 - _BUCKET_BITS)).view(
        np.int64
    )
    min_indices = run_starts(flat_indices)
    mantissas, exponents = np.frexp(
        (hashes[min_indices] << _BUCKET_BITS >> (64 - _FRACTION_BITS) | 1).astype(
            np.float64
        )
    )
    ranks = np.minimum(_FRACTION_BITS - exponents + 1, _MAX_RANK)

    registers = np.zeros((num_sets, BUCKETS), "<u2")
    registers.flat[flat_indices[min_indices]] = ranks << _MANTISSA_BITS | (
        (2 * mantissas - 1) * 2**_MANTISSA_BITS
    ).astype(np.int32)
    _densify_registers(registers)
    return registers


def choose_band_params(similarity: float, max_miss_prob: float) -> tuple[int, int]:
    """Return the number of registers per band and the number of spare bands.

    Two sets with this similarity match in more bands than the spare count, with probability at least ``1 - max_miss_prob``.
    """
    for band_size in range(_REGISTERS_PER_BAND, 0, -1):
        num_bands, match_prob = BUCKETS // band_size, similarity**band_size
        pmf = [
            math.comb(num_bands, hits)
            * match_prob**hits
            * (1 - match_prob) ** (num_bands - hits)
            for hits in range(num_bands)
        ]
        if min_hits := int(np.count_nonzero(np.cumsum(pmf) <= max_miss_prob)):
            return band_size, min_hits - 1
    return 1, 0


def count_intersections(
    values: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the intersection size of each pair of distinct sets. ``values`` must be unique within each set.

    Multiplies the incidence matrix by its transpose, skipping values that occur in only one set.
    """
    order = np.argsort(values)
    value_counts = np.diff(run_starts(values[order]), append=len(values))
    set_indices = set_indices[order][np.repeat(value_counts > 1, value_counts)]
    value_counts = value_counts[value_counts > 1]
    columns = np.repeat(np.arange(len(value_counts)), value_counts)

    intersections = np.zeros((num_sets, num_sets))
    for batch_start in range(0, len(value_counts), _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, (batch_start, batch_start + _COLUMN_BATCH_SIZE))
        )
        incidence = np.zeros(
            (num_sets, min(_COLUMN_BATCH_SIZE, len(value_counts) - batch_start)),
            np.float32,
        )
        incidence[set_indices[batch], columns[batch] - batch_start] = 1
        intersections += incidence @ incidence.T
    return intersections


def expected_collisions(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions for each pair of disjoint sets with these sizes."""
    rank_cdf = np.exp(-np.outer(sizes / BUCKETS, 0.5 ** np.arange(_MAX_RANK + 1)))
    rank_probs = np.diff(rank_cdf, axis=1)
    return BUCKETS * rank_probs @ rank_probs.T / 2**_MANTISSA_BITS


def estimate_similarities(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and number of buckets used for each pair of distinct, non-empty sets."""
    occupied = (registers & _BORROWED_FLAG == 0).astype(np.float32)
    set_indices, buckets = np.nonzero(occupied)
    match_counts = count_intersections(
        buckets << 16 | registers[set_indices, buckets], set_indices, len(registers)
    )
    occupied_counts = occupied.sum(axis=1)
    union_counts = occupied_counts[:, None] + occupied_counts - occupied @ occupied.T
    return (match_counts - expected_collisions(sizes)) / union_counts, union_counts


def may_reach_threshold(
    registers: np.ndarray,
    sizes: np.ndarray,
    similarity: float,
    num_stddevs: float = 5.0,
) -> np.ndarray:
    """Check whether each pair's estimate reaches ``similarity``, allowing ``num_stddevs`` standard deviations plus two buckets."""
    estimates, union_counts = estimate_similarities(registers, sizes)
    return estimates + 2 / union_counts >= similarity - num_stddevs * math.sqrt(
        similarity * (1 - similarity) / BUCKETS
    )
