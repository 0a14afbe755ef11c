"""Brute-force reference implementations and adversarial corpora for similarity clustering tests."""

import random
from collections import Counter
from contextlib import contextmanager
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from fundarium.llm import linking
from tests.llm.support import words
from tests.support import values

# Two distinct words that collide under every polynomial hash modulo 2^64.
THUE_MORSE_WORDS = [
    "".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba")
]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_similarity_clusters(rows, shingle_size, threshold_pct):
    """Return each row's ID, shingle count, component ID (the lowest reachable ID) and link count."""

    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            hash(tuple(tokens[i : i + shingle_size]))
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    def is_similar(left, right):
        return (
            100 * (overlap := len(left & right))
            >= threshold_pct * (len(left) + len(right) - overlap)
            > 0
        )

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
    ]
    roots = reference_connected_components(ids, ((ids[a], ids[b]) for a, b in edges))
    degrees = Counter(chain(*edges))
    return sorted(
        (doc_id, len(shingle_sets[i]), roots[doc_id], degrees[i])
        for i, doc_id in enumerate(ids)
    )


def make_templated_pages(count):
    """Generate pages sharing 170 of 200 words (below the threshold), followed by near-duplicates of the first 20."""
    texts = [
        words(170, seed=-1, vocabulary=10**9) + words(30, seed)
        for seed in range(2, count + 2)
    ]
    return list(enumerate(map(" ".join, [*texts, *(text[:-5] for text in texts[:20])])))


def make_linked_templated_pages():
    """Generate pages linked through their unfilled template, through shared slot values, or by small edits."""
    rng = random.Random(1)
    template = words(100, seed=1)
    form = words(60, seed=2)
    base = words(120, seed=3)
    extended = [template + words(rng.randrange(25), seed) for seed in range(10, 200)]
    filled = [
        form
        + [word for slot in range(4) for word in words(4, 9 * slot + rng.randrange(8))]
        for _ in range(300)
    ]
    edited = [
        [word if rng.random() > 0.025 else f"x{rng.random()}" for word in base]
        for _ in range(200)
    ]
    texts = [*extended, *filled, *edited]
    return list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))


@contextmanager
def noting_tiles():
    """Yield a list that records the member count of each tile. Members of a tile are compared pairwise."""

    def record_tile_sizes(*args):
        tiles_df = original_filled_tiles(*args)
        tile_sizes.extend(
            size for (size,) in values(tiles_df.select(F.size("members")))
        )
        return tiles_df

    original_filled_tiles = linking._filled_tiles
    tile_sizes = []
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(linking, "_filled_tiles", record_tile_sizes)
        yield tile_sizes
