"""Executor-side helpers that convert Arrow text columns to NumPy arrays of code points, words and n-grams."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

NUM_CODE_POINTS = sys.maxunicode + 1

# Base of all polynomial hashes (mod 2**64). It is odd, so it has a modular inverse.
HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)

# Text batch size, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Kana and Chinese characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts in order, in batches of about ``batch_bytes``. Nulls become "" and invalid UTF-8 U+FFFD."""
    batch, buffered_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        raw = text.as_py() or b""
        batch.append(raw.decode(errors="replace"))
        buffered_bytes += len(raw) + 64
        if buffered_bytes >= batch_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_code_points(texts: Sequence[str]) -> np.ndarray:
    """Return the concatenated code points of all texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``values`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_long_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow list array of 64-bit ``values`` split at ``offsets``, viewed as signed integers for Spark."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))[
            : len(sorted_values)
        ]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its inverse."""
    return np.cumprod(np.full(count, HASH_BASE, np.uint64)), np.cumprod(
        np.full(count, _HASH_BASE_INVERSE, np.uint64)
    )


def prefix_hashes(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return Karp-Rabin prefix sums. The hash of ``values[a:b]`` is ``(sums[b] - sums[a]) * inverse_powers[a]``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def all_characters() -> np.ndarray:
    """Return an array of all Unicode characters, indexed by code point."""
    return np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1")


def build_lowercase_table(char_mask: np.ndarray) -> np.ndarray:
    """Build a code point lookup table: lowercase for characters in ``char_mask`` and combining marks, 0 otherwise."""
    table = np.where(char_mask, np.arange(NUM_CODE_POINTS, dtype=np.uint32), 0)
    combining_marks = [
        code
        for code in range(0x300, 0x2100)
        if unicodedata.category(chr(code)).startswith("M")
    ]
    uppercase_codes = np.flatnonzero(char_mask & np.strings.istitle(all_characters()))
    table[combining_marks] = combining_marks
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts. The words of text i are ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-gram at the ascending ``offsets`` from each word, skipping n-grams that cross a text boundary.

        Returns the hashes and the index of each n-gram's first word.
        """
        max_offset = offsets[-1]
        count = max(len(self.hashes) - max_offset, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            hashes += self.hashes[offset : offset + count] * pow(
                HASH_BASE, offset, 1 << 64
            )
        is_valid = np.ones(count, bool)
        crossing_starts = (self.bounds[1:, None] - np.arange(1, max_offset + 1)).ravel()
        is_valid[
            crossing_starts[(crossing_starts >= 0) & (crossing_starts < count)]
        ] = False
        starts = np.flatnonzero(is_valid)
        return mix64(hashes[starts]), starts


class WordHasher:
    """Vectorized word splitting and hashing for batches of texts.

    ``symbol_table`` maps each code point to its normalized form, or to 0 for word separators. Each
    character in ``unspaced_ranges`` is treated as a separate word.
    """

    def __init__(
        self, symbol_table: np.ndarray, unspaced_ranges: Sequence[tuple[int, int]] = ()
    ):
        self._symbols = symbol_table
        self._unspaced = unspaced_ranges
        self._rising, self._falling = hash_base_powers(0)

    @classmethod
    def alphanumeric(cls) -> Self:
        """Create a hasher whose words are runs of letters and digits in any script, ignoring case and punctuation."""
        return cls(
            build_lowercase_table(np.strings.isalnum(all_characters())),
            _UNSPACED_SCRIPT_RANGES,
        )

    def read(self, texts: Sequence[str]) -> HashedWords:
        return self.read_with_stems(texts, ())[0]

    def read_with_stems(
        self, texts: Sequence[str], stem_lengths: Sequence[int]
    ) -> list[HashedWords]:
        """Return the hashes of the full words, followed by those of the words truncated to each of ``stem_lengths``."""
        symbols = self._symbols.take(to_code_points([" ", " ".join(texts), " "]))
        if len(symbols) > len(self._rising):
            self._rising, self._falling = hash_base_powers(len(symbols) + SLICE_BYTES)

        in_word = symbols != 0
        joinable, max_symbol = in_word, symbols.max()
        for low, high in self._unspaced:
            if max_symbol >= low:
                joinable = joinable & ((symbols < low) | (symbols >= high))
        is_boundary = ~(joinable[1:] & joinable[:-1])
        starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1

        sums = prefix_hashes(symbols, self._rising)
        start_sums = sums[starts]
        inverse_powers = self._falling[starts]
        text_offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        ends_by_length = [
            ends,
            *(np.minimum(ends, starts + length) for length in stem_lengths),
        ]
        return [
            HashedWords(
                mix64((sums[stops] - start_sums) * inverse_powers), text_offsets
            )
            for stops in ends_by_length
        ]
