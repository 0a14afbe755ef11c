"""Greedy string tiling with running Karp-Rabin hashes.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fundarium.llm.texts import hash_base_powers, prefix_hashes


class Tile(NamedTuple):
    """A match of ``length`` consecutive words between two texts, with its zero-based word offset in each."""

    item_start: int
    doc_start: int
    length: int


class _Unmarked:
    """The words of a text not yet covered by a tile. Matches cannot span a gap in ``positions``."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words, self.positions = words, positions
        self.free = np.ones(len(words), bool)
        powers, self._falling = hash_base_powers(len(words))
        self._sums = prefix_hashes(words, powers)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every window of ``length`` consecutive words."""
        ends = self.positions[length - 1 :]
        starts = np.flatnonzero(ends - self.positions[: len(ends)] == length - 1)
        return (self._sums[starts + length] - self._sums[starts]) * self._falling[
            starts
        ], starts

    def rest(self) -> "_Unmarked":
        return _Unmarked(self.words[self.free], self.positions[self.free])


def _longest_match_length(
    item: _Unmarked, document: _Unmarked, min_length: int, max_length: int
) -> int:
    """Binary search for the longest length in range at which both texts share a window hash. Return 0 if none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if set(item.runs(length)[0].tolist()).isdisjoint(
            document.runs(length)[0].tolist()
        ):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_tiles(item: _Unmarked, document: _Unmarked, length: int) -> Iterator[Tile]:
    """Mark and yield matches of ``length`` words as tiles, left to right, skipping any that overlap an existing tile."""
    (item_hashes, item_starts), (doc_hashes, doc_starts) = item.runs(
        length
    ), document.runs(length)
    starts_by_hash = {window_hash: [] for window_hash in item_hashes.tolist()}
    for window_hash, doc_start in zip(
        doc_hashes[::-1].tolist(), doc_starts[::-1].tolist()
    ):
        if window_hash in starts_by_hash:
            starts_by_hash[window_hash].append(doc_start)

    for window_hash, item_start in zip(item_hashes.tolist(), item_starts.tolist()):
        item_span = slice(item_start, item_start + length)
        while starts_by_hash[window_hash] and item.free[item_span].all():
            doc_start = starts_by_hash[window_hash].pop()
            doc_span = slice(doc_start, doc_start + length)
            if document.free[doc_span].all() and np.array_equal(
                item.words[item_span], document.words[doc_span]
            ):
                item.free[item_span] = document.free[doc_span] = False
                yield Tile(
                    int(item.positions[item_start]),
                    int(document.positions[doc_start]),
                    length,
                )


def greedy_tiles(
    item_words: np.ndarray,
    doc_words: np.ndarray,
    doc_positions: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Repeatedly tile the longest non-overlapping match, down to a minimum of ``min_match`` words.

    ``doc_words`` may be a subset of the document; ``doc_positions`` gives each word's original position.
    """
    item = _Unmarked(item_words, np.arange(len(item_words)))
    document = _Unmarked(doc_words, doc_positions)
    tiles, limit = [], len(item_words)
    while length := _longest_match_length(
        item, document, min_match, min(limit, len(item.words), len(document.words))
    ):
        tiles += _mark_tiles(item, document, length)
        item = item.rest()
        document = document.rest()
        limit = length - 1
    return tiles
