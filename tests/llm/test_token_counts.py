import math
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from fundarium.llm.jobs import COUNTING_TOKENIZER, token_counts
from fundarium.llm.token_counts import Vocabulary, count_tokens, segment
from fundarium.llm.tokenizing import tokenizer_path
from tests.llm.support import make_documents_df, make_random_texts
from tests.support import values

# Appending these bytes to a serialized model sets the model type in its trainer spec to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_path(COUNTING_TOKENIZER))


def reference_viterbi(vocabulary, text):
    """Return the token count and score of the best segmentation, without pre-tokenization or a trie."""
    best = [(0.0, 0, 0)]
    for end in range(1, len(text) + 1):
        unknown_tokens = len(text[end - 1].encode()) if vocabulary.byte_fallback else 1
        candidates = [
            (best[-1][0] + vocabulary.unknown_score, 0, best[-1][2] + unknown_tokens)
        ]
        for start in range(max(0, end - vocabulary.longest), end):
            score = best[start][0] + vocabulary.scores.get(text[start:end], -math.inf)
            candidates.append((score, end - start, best[start][2] + 1))
        best.append(max(candidates))
    return best[-1][2], best[-1][0]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_viterbi_with_ties_and_unknown_characters(byte_fallback):
    scores = {
        "a": -1.0,
        "b": -2.0,
        "ab": -3.0,
        "ba": -2.5,
        "aaa": -3.0,
        "abab": -4.0,
        "céa": -1.0,
        "b b": -1.5,
    }
    vocabulary = Vocabulary(scores, byte_fallback)
    texts = [
        "",
        *make_random_texts(["a", "a", "b", " ", "cé", "😀"], 2000, 14),
        *make_random_texts(["ab", "a"], 20, 400),
        "acéa" * 99,
        "",
    ]
    assert list(zip(*segment(vocabulary, texts))) == [
        reference_viterbi(vocabulary, text) for text in texts
    ]
    assert list(zip(*segment(vocabulary, ["", ""]))) == [(0, 0.0)] * 2


def test_counts_match_sentencepiece_unigram_segmenter(model, sample_documents):
    # The model scores spaces at -1e9, which swamps all small scores in SentencePiece's float32 sums.
    model_bytes = Path(tokenizer_path(COUNTING_TOKENIZER)).read_bytes()
    rescored_bytes = model_bytes.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    unigram = SentencePieceProcessor(
        model_proto=rescored_bytes + UNIGRAM_MODEL_TYPE_BYTES
    )
    scores = {
        piece: unigram.get_score(unigram.piece_to_id(piece))
        for piece in Vocabulary.of(model).scores
    }
    texts = sorted(
        {word for row in sample_documents[:100] for word in row["text"].split()}
    )
    counts, _ = segment(
        Vocabulary(scores, byte_fallback=True),
        [model.normalize(text) for text in texts],
    )
    assert counts.tolist() == [len(unigram.encode(text)) for text in texts]


def test_count_tokens_handles_edge_case_rows(spark, model):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "Two  words\n語")] * 2,
        (4, "a" * 20_000),
        (5, "word " * 20_000),
    ]
    vocabulary = Vocabulary.of(model)
    path = tokenizer_path(COUNTING_TOKENIZER)
    actual = values(count_tokens(make_documents_df(spark, rows), path))
    for (doc_id, text), row in zip(rows, actual, strict=True):
        assert row == pytest.approx(
            (doc_id, *reference_viterbi(vocabulary, model.normalize(text or "")))
        )
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()


def test_sample_total_is_close_to_bpe_token_count(
    spark, sample_dir, sample_documents, model
):
    total = sum(
        count for (count,) in values(token_counts(spark, sample_dir), "n_tokens")
    )
    assert total == pytest.approx(
        sum(len(model.encode(row["text"])) for row in sample_documents), rel=0.03
    )
