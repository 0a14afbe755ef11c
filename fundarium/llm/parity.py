"""Parity sketches for sets of 64-bit hashes, based on the odd sketches of Mitzenmacher, Pagh and Pham (2014).

Each element flips one bit of its set's sketch. Elements common to two sets cancel out, so the
Hamming distance between their sketches is at most the size of their symmetric difference.

A sketch is split into 32-bit *parts*. If two sets differ in at most d elements, their sketches
differ in at most d parts, and by the pigeonhole principle the remaining parts are equal. Each part is
stored with a 32-bit checksum, the XOR of its elements' hashes, to make accidental collisions rare.
"""

import math
from fractions import Fraction

import numpy as np

from fundarium.llm.texts import sizes_to_offsets, run_starts

_PART_BITS = 32
_PARITY_MASK = (1 << _PART_BITS) - 1

# With wider bands fewer sets are sketched twice, but a band's smaller sets get more parts than they need.
_BAND_WIDTH = Fraction(7, 5)
# Add one spare part per this many parts. Spare parts let a set skip oversized buckets.
_SPARE_PART_INTERVAL = 4
_MAX_SET_SIZE = 1 << 32


class SizeBands:
    """Set-size bands wide enough that sets with Jaccard similarity >= ``least`` fall in the same or adjacent bands.

    Band b covers sizes up to ``tops[b]``. A set in that band differs from any similar set, including a
    larger one, in at most ``differences[b]`` elements. Their sketches therefore match in more than
    ``spare[b]`` of their ``parts[b]`` parts.
    """

    def __init__(self, least: Fraction):
        self._least, upper_bounds = least, [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_WIDTH, 1 / least))
            )
        self.tops = np.array(upper_bounds)
        self.differences = np.array(
            [math.floor(bound * (1 / least - 1)) for bound in upper_bounds]
        )
        self.spare = 1 + self.differences // _SPARE_PART_INTERVAL
        self.parts = self.differences + 1 + self.spare

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and band of each required sketch, sorted by set index.

        A pair is compared in the band of its smaller set. Each set is therefore sketched for its own
        band, and for the band below if that could contain a similar set. Bands in which only identical
        sets meet the similarity threshold are skipped.
        """
        own_band = np.searchsorted(self.tops, sizes)
        bands = np.stack((own_band - 1, own_band), axis=1)
        needs_lower_band = (own_band > 0) & (
            sizes * self._least.numerator
            <= self.tops[own_band - 1] * self._least.denominator
        )
        needs_sketch = np.stack((needs_lower_band, sizes > 0), axis=1) & (
            self.differences[bands] > 0
        )
        return np.nonzero(needs_sketch)[0], bands[needs_sketch]


def sketch_sets(
    hashes: np.ndarray, set_indices: np.ndarray, part_counts: np.ndarray
) -> np.ndarray:
    """Return the concatenated sketches of all sets, with ``part_counts[i]`` parts for set i.

    ``hashes`` must be sorted by set index and then by value.
    """
    scaled_hashes = (hashes >> 32) * part_counts.astype(np.uint64)[set_indices]
    part_indices = sizes_to_offsets(part_counts)[set_indices] + (
        scaled_hashes >> 32
    ).view(np.int64)
    xor_masks = hashes << _PART_BITS | np.uint64(1) << (
        (scaled_hashes & 0xFFFFFFFF) * _PART_BITS >> 32
    )

    sketches = np.zeros(part_counts.sum(), np.uint64)
    group_starts = run_starts(part_indices)
    sketches[part_indices[group_starts]] = np.bitwise_xor.reduceat(
        xor_masks, group_starts
    )
    return sketches


def hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the rows of ``sketches``, counting parity bits only."""
    parity_bits = (sketches & _PARITY_MASK).astype(np.uint32)
    return np.array(
        [
            np.bitwise_count(row ^ parity_bits).sum(axis=1, dtype=np.int64)
            for row in parity_bits
        ]
    )
