"""Unigram token counting with the Viterbi algorithm over a trie of pre-tokens.

A *pre-token* is a span of text whose boundaries no vocabulary piece can cross, so its best
segmentation is independent of its context. Each task builds a trie from the distinct pre-tokens in
a few megabytes of text and computes each node's forward score once, no matter how many words share
that prefix. A document's token count is the sum of the counts at its pre-tokens' terminal nodes.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundarium.llm.columns import BatchFunction, apply_text_udf, broadcast_model
from fundarium.llm.texts import (
    NUM_CODE_POINTS,
    sizes_to_offsets,
    to_binary_array,
    to_code_points,
)

_SLICE_BYTES = 2 << 20
_UNKNOWN_TOKEN_PENALTY = 10.0
_BIGRAM_TABLE_SIZE = 1 << 22
# Longer pre-tokens rarely share prefixes, and the overhead of a trie level is too high for a single character.
_MAX_TRIE_DEPTH = 128
# Special states in the vocabulary trie: _DEAD if no piece has this prefix, _ROOT before any input is consumed.
_DEAD, _ROOT = 0, 1


def _hash_bigrams(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * 2053 + codes[1:]) % _BIGRAM_TABLE_SIZE


class Vocabulary:
    """Pieces and log probabilities. An unknown character is one token, or one per byte with ``byte_fallback``."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.longest = max(map(len, scores))
        self.unknown_score = min(scores.values()) - _UNKNOWN_TOKEN_PENALTY

        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(["", *prefixes], _ROOT)}
        self._edges = np.array(
            [
                states[prefix[:-1]] * NUM_CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self.state_scores = np.array(
            [-np.inf, -np.inf, *(scores.get(prefix, -np.inf) for prefix in prefixes)]
        )
        self._inside_pieces = np.unique(
            np.concatenate([_hash_bigrams(to_code_points([piece])) for piece in scores])
        )

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> Self:
        """Build a vocabulary from a SentencePiece model. BPE scores are only ranks, so Zipf's law gives probabilities."""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls(scores, byte_fallback=any(map(model.is_byte, range(len(model)))))

    def joins(self, codes: np.ndarray) -> np.ndarray:
        """Return whether each character may share a piece with the next. False positives only lengthen pre-tokens."""
        bigram_table = np.zeros(_BIGRAM_TABLE_SIZE, bool)
        bigram_table[self._inside_pieces] = True
        return bigram_table[_hash_bigrams(codes)]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the next trie states after each row of ``states`` consumes its character from ``codes``."""
        rows, columns = np.nonzero(states)
        edges = states[rows, columns] * NUM_CODE_POINTS + codes[rows]
        edge_indices = np.minimum(
            np.searchsorted(self._edges, edges), len(self._edges) - 1
        )
        next_states = np.zeros_like(states)
        next_states[rows, columns] = np.where(
            self._edges[edge_indices] == edges, edge_indices + _ROOT + 1, _DEAD
        )
        return next_states

    def unknown_tokens(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of tokens each character produces if it is out of vocabulary."""
        return 1 + self.byte_fallback * np.searchsorted(
            [0x80, 0x800, 0x10000], codes, side="right"
        )


def _viterbi_trie(
    vocabulary: Vocabulary, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the score and token count of each pre-token, processing one trie level at a time.

    Each node stores the forward scores and counts of its nearest ancestors, most recent first, along
    with the vocabulary trie state of the piece that would start at each of them.
    """
    results = np.zeros((len(starts), 2))
    active = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    states = np.full((1, 1), _ROOT)
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    for depth in range(lengths.max(initial=0)):
        edges, nodes = np.unique(
            nodes * NUM_CODE_POINTS + codes[starts[active] + depth], return_inverse=True
        )
        parents, characters = np.divmod(edges, NUM_CODE_POINTS)
        states = vocabulary.step(states[parents], characters)
        scores = scores[parents]
        counts = counts[parents]

        piece_scores = vocabulary.state_scores[states]
        is_unknown = np.isinf(piece_scores[:, 0])
        piece_scores[is_unknown, 0] = vocabulary.unknown_score
        totals = scores + piece_scores
        rows = np.arange(len(edges))
        best = totals.shape[1] - 1 - totals[:, ::-1].argmax(axis=1)
        added_tokens = np.where(
            is_unknown & (best == 0), vocabulary.unknown_tokens(characters), 1
        )

        lookback = slice(vocabulary.longest - 1)
        states = np.column_stack((np.full(len(edges), _ROOT), states[:, lookback]))
        scores = np.column_stack((totals[rows, best], scores[:, lookback]))
        counts = np.column_stack(
            (counts[rows, best] + added_tokens, counts[:, lookback])
        )

        finished = lengths[active] == depth + 1
        results[active[finished]] = np.column_stack(
            (scores[nodes[finished], 0], counts[nodes[finished], 0])
        )
        active = active[~finished]
        nodes = nodes[~finished]
    return results


def _viterbi_single(vocabulary: Vocabulary, codes: np.ndarray) -> tuple[float, int]:
    """Return the Viterbi score and token count of a single pre-token that is too long for the trie."""
    text = codes.tobytes().decode("utf-32-le")
    history = [(0.0, 0)]
    for end, fallback_count in enumerate(vocabulary.unknown_tokens(codes).tolist(), 1):
        best = (
            history[0][0] + vocabulary.unknown_score,
            history[0][1] + fallback_count,
        )
        for length, (score, count) in enumerate(history, 1):
            total = score + vocabulary.scores.get(text[end - length : end], -math.inf)
            if total >= best[0]:
                best = (total, count + 1)
        history = [best, *history[: vocabulary.longest - 1]]
    return history[0]


def segment(
    vocabulary: Vocabulary, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log probability of the most likely segmentation of each normalized text."""
    codes = to_code_points(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins(codes)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    pre_tokens = to_binary_array(codes, offsets).dictionary_encode()

    lengths = pc.binary_length(pre_tokens.dictionary).to_numpy() // codes.itemsize
    starts = sizes_to_offsets(lengths)[:-1]
    dictionary_codes = np.frombuffer(
        pre_tokens.dictionary.buffers()[2] or b"", np.uint32, lengths.sum()
    )
    results = np.zeros((len(lengths), 2))
    fits_trie = lengths <= _MAX_TRIE_DEPTH
    results[fits_trie] = _viterbi_trie(
        vocabulary, dictionary_codes, starts[fits_trie], lengths[fits_trie]
    )
    for idx in np.flatnonzero(~fits_trie):
        results[idx] = _viterbi_single(
            vocabulary, dictionary_codes[starts[idx] : starts[idx] + lengths[idx]]
        )

    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_offsets))
    )
    scores, counts = (
        np.bincount(text_indices, values[pre_tokens.indices.to_numpy()], len(texts))
        for values in results.T
    )
    return counts.astype(np.int64), scores


def _make_token_counter(shared: Broadcast) -> BatchFunction:
    model_bytes, vocabulary = shared.value
    model = SentencePieceProcessor(model_proto=model_bytes)
    return lambda texts: segment(vocabulary, [model.normalize(text) for text in texts])


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Count the tokens in the full text of each row of ``documents`` (doc_id, text), without a shuffle.

    ``model_file`` is a SentencePiece model, which is also used to normalize the texts. For a unigram
    model, the counts match the tokenizer's. For a BPE model, they come from the most likely segmentation
    into the same pieces, which only approximates the result of applying its merges. Ties are broken in
    favor of the segmentation that ends in the longest piece.

    Returns one row per input row: doc_id, n_tokens and log_probability. Null or empty text gives 0
    for both. Duplicate rows and null ids are processed like any other row, extra columns are ignored,
    and empty input returns no rows.
    """
    model_bytes = Path(model_file).read_bytes()
    vocabulary = Vocabulary.of(SentencePieceProcessor(model_proto=model_bytes))
    counter_factory = partial(
        _make_token_counter, broadcast_model(documents, (model_bytes, vocabulary))
    )
    counts_col = apply_text_udf(
        F.col("text"),
        counter_factory,
        "n_tokens: long, log_probability: double",
        _SLICE_BYTES,
    )
    return documents.select("doc_id", counts_col.alias("counted")).select(
        "doc_id", "counted.*"
    )
