import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundarium.llm.jobs import PACKING_TOKENIZER, packed_pieces
from fundarium.llm.packing import assemble_sequences, pack_documents
from fundarium.llm.recipes import (
    enumerate_exact_combinations,
    solve_repeat_counts,
    plan_slots,
)
from fundarium.llm.tokenizing import Encoder, read_tokenizer_json, tokenizer_path
from tests.llm.support import make_documents_df, make_random_texts
from tests.support import values


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_reference_tokenizer(path, ids_of):
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000a1.'é語😀<",
        "  ",
        "'s",
        " the",
        "'ll",
        "<|endoftext|>",
    ]
    unicode_text = "".join(
        f"a{chr(code)}'s {chr(code)}" for code in range(0x20, 0x3400, 7)
    )
    texts = [
        "",
        " the",
        "the",
        *make_random_texts(fragments, 5000, 12),
        unicode_text,
        "a" * 50_000,
        " " * 1_100_000 + "x",
        "",
    ]
    ids, offsets = Encoder(read_tokenizer_json(path)).encode(texts)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer_json(tokenizer_path("word_bpe_49k.json"))


def test_enumerates_all_combinations_that_fill_window():
    histogram = np.array([0, 3, 0, 1, 1, 2, 1, 0, 4, 1, 0, 1, 0])
    lengths = [0, *np.flatnonzero(histogram)]
    expected = [
        triple[::-1]
        for triple in combinations_with_replacement(lengths, 3)
        if sum(triple) == 12
    ]
    assert sorted(map(tuple, enumerate_exact_combinations(histogram))) == sorted(
        expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_kkt_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 30, 41) ** 3.0
    combinations = enumerate_exact_combinations(histogram)
    weights = np.linspace(0, 1, 41)
    repeats = solve_repeat_counts(combinations, histogram, weights, tolerance=1e-6)

    matrix = np.array(
        [np.bincount(combination, minlength=41) for combination in combinations]
    ).T
    neg_gradient = matrix.T @ (weights * (histogram - matrix @ repeats))
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


@cache
def fewest_sequences(lengths, rooms=()):
    """Return the minimum number of 16-token sequences needed to pack the pieces, by exhaustive search.

    ``rooms`` holds the remaining capacity of each open sequence.
    """
    if not lengths:
        return len(rooms)
    candidates = [
        (*rooms[:i], capacity - lengths[0], *rooms[i + 1 :])
        for i, capacity in enumerate((*rooms, 16))
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(remaining)))
        for remaining in candidates
        if min(remaining) >= 0
    )


def test_plan_without_splitting_is_near_optimal():
    excess = Counter()
    for lengths in np.random.default_rng(1).integers(1, 13, (200, 11)):
        slots = plan_slots(np.bincount(lengths, minlength=17), max_padding=16)
        pieces = sorted(
            (slot.position + i * slot.stride, slot.length)
            for slot in slots
            for i in range(slot.count)
        )
        positions = [
            position
            for start, length in pieces
            for position in range(start, start + length)
        ]
        assert len(set(positions)) == lengths.sum() and all(
            start % 16 + length <= 16 for start, length in pieces
        )
        excess[
            positions[-1] // 16
            + 1
            - fewest_sequences(tuple(sorted(lengths.tolist(), reverse=True)))
        ] += 1
    assert set(excess) <= {0, 1} and excess[0] >= 180


@pytest.mark.parametrize(
    "counts",
    [
        {},
        {1: 10**12},
        {70: 10**9, 3: 5},
        {128: 2, 127: 1},
        dict.fromkeys(range(1, 129), 1000),
    ],
)
def test_plan_places_each_piece_once_within_padding_limit(counts):
    histogram = np.array([counts.get(length, 0) for length in range(129)])
    slots = plan_slots(histogram, max_padding=2)
    placed = Counter()
    for slot in slots:
        assert slot.first_rank == placed[slot.length]
        placed[slot.length] += slot.count
    assert placed == counts
    end = max(
        (
            slot.position + (slot.count - 1) * slot.stride + slot.length
            for slot in slots
        ),
        default=0,
    )
    assert end * 126 / 128 <= histogram @ np.arange(129) <= end


def test_sequences_contain_each_token_once_for_edge_case_rows(spark, path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "long " * 30_000),
        (None, "no id"),
        *[(4, "twice")] * 2,
        (5, " a" * 15),
    ]
    rows += [(doc_id, " b" * 9) for doc_id in range(10, 50)] + list(
        enumerate(make_random_texts("abc d\n", 60, 40), 50)
    )
    pieces_df = pack_documents(
        make_documents_df(spark, rows).repartition(3),
        path,
        window=16,
        end_id=7,
        max_padding=1,
    )
    assert {strategy for (strategy,) in values(pieces_df, "placed_by")} >= {
        "whole",
        "least_squares",
        "overflow",
    }

    sequences = values(assemble_sequences(pieces_df, window=16, pad_id=9))
    tokens = Counter()
    for index, (
        sequence_id,
        doc_ids,
        starts,
        lengths,
        n_tokens,
        token_ids,
    ) in enumerate(sequences):
        ids = np.frombuffer(token_ids, "<u4").tolist()
        assert sequence_id == index and (n_tokens >= 15 or index == len(sequences) - 1)
        assert ids[n_tokens:] == (
            [] if n_tokens in (1, 2, 4, 8) else [9] * (16 - n_tokens)
        )
        positions = [
            (doc_id, start + i)
            for doc_id, start, length in zip(doc_ids, starts, lengths)
            for i in range(length)
        ]
        tokens.update(zip(positions, ids[:n_tokens], strict=True))
    assert tokens == Counter(
        ((doc_id, i), token)
        for doc_id, text in rows
        for i, token in enumerate([*ids_of(text), 7])
    )


def test_empty_input_produces_no_sequences(spark, path):
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), path)
    ).isEmpty()


def test_sample_is_packed_mostly_by_least_squares(
    spark, sample_dir, sample_documents, ids_of
):
    ids = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4")
        for row in sample_documents
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    covered_positions = defaultdict(list)
    for piece in pieces:
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
        covered_positions[piece.doc_id] += range(
            piece.start, piece.start + piece.length
        )
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(tokens)))
        for doc_id, tokens in ids.items()
    )
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)
    strategy_counts = Counter(piece.placed_by for piece in pieces)
    assert (
        strategy_counts["least_squares"]
        > strategy_counts["greedy"] + strategy_counts["overflow"]
    )
