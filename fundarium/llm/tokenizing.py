"""Encode text to token ids using a byte-level BPE tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from fundarium.llm.texts import sizes_to_offsets, to_binary_array

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in byte-level vocabularies; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path on the submitting machine, under ``directory`` or by default ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. Raise ``ValueError`` unless it is plain byte-level BPE with ids in merge order."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("BPE", "ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip")
        )
    )
    merge_ids = (
        [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
        if is_supported
        else []
    )
    if not is_supported or merge_ids != sorted(merge_ids):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, about six times faster.

    A space before a visible character always starts a token, so texts are split there and each
    distinct word is encoded once. BPE merges are delegated to ``tiktoken`` with the same vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES), 0x100
            )
        )
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
            if token not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

        token_to_id = ranks | {
            token.encode(): rank for token, rank in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._starts_word = np.ones(0x100, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex fails on runs of about a million characters of the same class.
            return np.array(
                Tokenizer.from_str(self._definition)
                .encode(text, add_special_tokens=False)
                .ids,
                np.uint32,
            )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = [text.encode() for text in texts]
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        is_leading_space = np.zeros(len(raw) + 1, bool)
        is_leading_space[:-2] = (raw[:-1] == ord(" ")) & self._starts_word[raw[1:]]
        is_boundary = is_leading_space.copy()
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(raw, word_offsets).dictionary_encode()
        word_indices = words.indices.to_numpy()

        # A word with a leading space can be encoded in the same call as the preceding dictionary entry.
        joins_previous = np.zeros(len(words.dictionary) + 1, bool)
        joins_previous[word_indices[is_leading_space[word_offsets[:-1]]]] = True
        joins_previous[0] = False
        dict_bytes = words.dictionary.buffers()[2]
        dict_offsets = sizes_to_offsets(pc.binary_length(words.dictionary).to_numpy())
        id_chunks = [
            self._ids(str(dict_bytes[start:end], "utf-8"))
            for start, end in pairwise(dict_offsets[~joins_previous])
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *id_chunks])

        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), dict_offsets
        )
        token_counts = np.diff(id_offsets)[word_indices]
        output_offsets = sizes_to_offsets(token_counts)
        gather_indices = np.arange(output_offsets[-1]) + np.repeat(
            id_offsets[word_indices] - output_offsets[:-1], token_counts
        )
        return (
            ids[gather_indices],
            output_offsets[np.searchsorted(word_offsets, text_offsets)],
        )
