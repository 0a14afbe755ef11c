"""Compute a sequence packing plan from a histogram of piece lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Time and memory depend only on the window size, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingStrategy(NamedTuple):
    """A combination of piece ``lengths`` packed into one sequence, and the number of sequences that use it."""

    lengths: tuple[int, ...]
    repeats: int


class Slot(NamedTuple):
    """Placement of ``count`` pieces of the same ``length``, starting at rank ``first_rank``.

    Positions are global token offsets across all sequences. The first piece starts at ``position``,
    and each subsequent piece starts ``stride`` tokens later.
    """

    length: int
    first_rank: int
    count: int
    position: int
    stride: int
    placed_by: str


def enumerate_exact_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that exactly fill the window.

    Each row is one combination, sorted in descending order and zero-padded.
    """
    window = len(histogram) - 1
    is_present = np.concatenate(([True], histogram[1:] > 0))
    lengths = np.flatnonzero(is_present)
    combinations = []
    for shortest in lengths[lengths <= window // 3]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= window - shortest)]
        middle = middle[is_present[window - shortest - middle]]
        combinations.append(
            np.column_stack(
                (window - shortest - middle, middle, np.full_like(middle, shortest))
            )
        )
    return np.concatenate(combinations)


class _InverseGram:
    """A symmetric matrix that buffers rank-one updates, which are much cheaper to apply in batches."""

    def __init__(self, size: int, batch_size: int = 48):
        self._matrix = np.zeros((size, size))
        self._vectors = np.zeros((batch_size, size))
        self._factors = np.zeros(batch_size)
        self._pending = 0

    def times(self, sparse_vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_vector)
        coefficients = self._factors * (
            self._vectors[:, nonzero] @ sparse_vector[nonzero]
        )
        return (
            sparse_vector[nonzero] @ self._matrix[nonzero]
            + coefficients @ self._vectors
        )

    def add(self, vector: np.ndarray, factor: float) -> None:
        self._vectors[self._pending], self._factors[self._pending] = vector, factor
        self._pending = (self._pending + 1) % len(self._factors)
        if not self._pending:
            self._matrix += (self._vectors.T * self._factors) @ self._vectors
            self._factors[:] = 0


def solve_repeat_counts(
    combinations: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve for the repeat counts that best fit the histogram, using weighted non-negative least squares.

    Uses the Lawson-Hanson active-set method: add the combination with the steepest gradient, then
    step towards the unconstrained optimum over the selected combinations, dropping any that reach
    zero. The solution uses no more combinations than there are lengths, so rounding error is small.
    Iteration stops once no gradient exceeds ``tolerance``.
    """
    size = len(histogram)
    basis = np.zeros(size, int)
    in_use = np.zeros(size, bool)
    inverse_gram = _InverseGram(size)
    repeats = np.zeros(size)
    longest, middle, shortest = np.ascontiguousarray(combinations.T)

    def compute_histogram(counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            combinations[basis[in_use]].ravel(), np.repeat(counts[in_use], 3), size
        )

    for _ in range(10 * size):
        residuals = weights * (histogram - compute_histogram(repeats))
        gradients = (
            residuals.take(longest) + residuals.take(middle) + residuals.take(shortest)
        )
        if gradients.max(initial=0) <= tolerance:
            break
        entering_idx = gradients.argmax()
        free_idx = in_use.argmin()
        column = np.bincount(combinations[entering_idx], minlength=size)
        direction = (
            -inverse_gram.times(
                (weights * column)[combinations[basis]].sum(axis=1) * in_use
            )
            * in_use
        )
        basis[free_idx], in_use[free_idx], direction[free_idx] = entering_idx, True, 1
        curvature = weights @ compute_histogram(direction) ** 2
        inverse_gram.add(direction, 1 / curvature)
        optimum = repeats + direction * gradients[entering_idx] / curvature

        while len(negative := np.flatnonzero(optimum < 0)):
            step_sizes = repeats[negative] / (repeats[negative] - optimum[negative])
            leaving_idx = negative[step_sizes.argmin()]
            repeats = np.maximum(repeats + step_sizes.min() * (optimum - repeats), 0)
            pivot_row = inverse_gram.times(np.eye(1, size, leaving_idx)[0])
            inverse_gram.add(pivot_row, -1 / pivot_row[leaving_idx])
            in_use[leaving_idx] = False
            optimum = (
                optimum - pivot_row * optimum[leaving_idx] / pivot_row[leaving_idx]
            ) * in_use
        repeats = optimum
    return np.bincount(basis[in_use], repeats[in_use], len(combinations))


def _allocate_sequences(
    lengths: tuple[int, ...], max_repeats: int, remaining: np.ndarray
) -> PackingStrategy:
    """Allocate up to ``max_repeats`` sequences with these piece lengths, decrementing ``remaining`` in place."""
    length_counts = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
    )
    for length, count in length_counts.items():
        remaining[length] -= repeats * count
    return PackingStrategy(lengths, repeats)


def _pack_least_squares(remaining: np.ndarray) -> Iterator[PackingStrategy]:
    """Yield padding-free strategies from the rounded least-squares solution, capped by the remaining pieces."""
    combinations = enumerate_exact_combinations(remaining)
    # Weight by length: long leftover pieces are harder to pack than short ones, and length 0 is only a placeholder.
    weights = np.linspace(0, 1, len(remaining))
    solution = solve_repeat_counts(
        combinations,
        remaining.astype(float),
        weights,
        max(0.25, 1e-4 * remaining.mean()),
    )
    repeats = np.rint(solution).astype(np.int64)
    for idx in sorted(np.flatnonzero(repeats), key=lambda i: -combinations[i, 0]):
        yield _allocate_sequences(
            tuple(int(length) for length in combinations[idx] if length),
            repeats[idx],
            remaining,
        )


def _pack_greedy(remaining: np.ndarray) -> Iterator[PackingStrategy]:
    """Pack all remaining pieces greedily, filling each sequence with the longest pieces that fit."""
    while lengths := np.flatnonzero(remaining).tolist():
        selected = []
        capacity = len(remaining) - 1
        end = len(lengths)
        while end := bisect_right(lengths, capacity, hi=end):
            end -= 1
            count = int(min(remaining[lengths[end]], capacity // lengths[end]))
            selected += [lengths[end]] * count
            capacity -= lengths[end] * count
        yield _allocate_sequences(tuple(selected), remaining.max(), remaining)


def plan_slots(histogram: np.ndarray, max_padding: int) -> list[Slot]:
    """Assign every piece to a slot. ``histogram[n]`` counts the pieces of n tokens, for n up to the window size.

    Full-window pieces get their own sequence (``whole``). Most other pieces are packed into sequences
    with no padding (``least_squares``), and the rest are packed greedily (``greedy``). If a sequence
    would need more than ``max_padding`` padding tokens, its pieces are instead concatenated across
    sequence boundaries (``overflow``).
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    strategies = [
        ("whole", _allocate_sequences((window,), remaining[window], remaining))
    ]
    strategies += [
        ("least_squares", strategy) for strategy in _pack_least_squares(remaining)
    ]
    strategies += [("greedy", strategy) for strategy in _pack_greedy(remaining)]

    slots = []
    assigned_counts = Counter()
    position = 0
    for placed_by, (lengths, repeats) in strategies:
        if repeats and window - sum(lengths) <= max_padding:
            offset = 0
            for length in lengths:
                slots.append(
                    Slot(
                        length,
                        assigned_counts[length],
                        repeats,
                        position + offset,
                        window,
                        placed_by,
                    )
                )
                assigned_counts[length] += repeats
                offset += length
            position += repeats * window
    for length in range(window, 0, -1):
        if count := int(histogram[length]) - assigned_counts[length]:
            slots.append(
                Slot(
                    length, assigned_counts[length], count, position, length, "overflow"
                )
            )
            position += count * length
    return slots
