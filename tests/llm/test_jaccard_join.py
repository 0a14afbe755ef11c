import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundarium.llm.jaccard_join import jaccard_join
from fundarium.llm.jobs import similar_document_groups
from fundarium.llm.parity import SizeBands, hamming_distances, sketch_sets
from fundarium.llm.shingles import JaccardConfig, _get_prefix_shingles, flatten_sets
from fundarium.llm.sql import SIMILAR_DOCUMENT_GROUPS
from tests.llm.similarity import (
    THUE_MORSE_WORDS,
    noting_tiles,
    reference_similarity_clusters,
    make_templated_pages,
    make_linked_templated_pages,
)
from tests.llm.support import make_documents_df, words
from tests.support import assert_matches_sql, values

HASH_SETS = st.sets(st.integers(0, 2**64 - 1), max_size=40)


@settings(max_examples=300, deadline=None)
@given(HASH_SETS, HASH_SETS, HASH_SETS, st.integers(1, 12))
def test_sketch_distance_is_bounded_by_symmetric_difference(
    shared, left, right, num_parts
):
    sets = [np.array(sorted(shared | extra), np.uint64) for extra in (left, right)]
    sketches = sketch_sets(
        *flatten_sets(sets), np.array([num_parts, num_parts])
    ).reshape(2, num_parts)
    difference = len((shared | left) ^ (shared | right))
    assert hamming_distances(sketches)[0, 1] in range(difference, -1, -2)
    assert np.count_nonzero(sketches[0] != sketches[1]) <= difference


@pytest.mark.parametrize(
    "least", [Fraction(9, 10), Fraction(4, 5), Fraction(3, 10), Fraction(1)]
)
def test_compatible_set_sizes_share_a_band_with_enough_parts(least):
    bands = SizeBands(least)
    bands_by_size = {size: set() for size in range(700)}
    for size, band in zip(*bands.entries(np.arange(700))):
        bands_by_size[size].add(band)
    for small in range(1, 200):
        for large in range(small, int(small / least) + 1):
            min_overlap = -(-least * (small + large) // (1 + least))
            if max_difference := small + large - 2 * min_overlap:
                shared_bands = bands_by_size[small] & bands_by_size[large]
                assert any(
                    bands.parts[band] - max_difference > bands.spare[band]
                    for band in shared_bands
                )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50)])
def test_clusters_and_link_counts_match_reference(spark, width, percent):
    rng = random.Random(1)
    sequence = words(400, seed=4)
    long_text = words(150_000, seed=5, vocabulary=10**9)
    windows = [sequence[start : start + 100] for start in range(0, 300, 5)]
    near_threshold = [
        words(size + 2, seed=-n)
        for n in range(10, 130)
        for size in (n, n * percent // 100)
    ]
    texts = [text for _, text in make_linked_templated_pages()[::2]]
    texts += map(
        " ".join,
        (
            *windows,
            *near_threshold,
            *[sequence[:101]] * 60,
            long_text,
            long_text[15_000:],
        ),
    )
    texts += [
        None,
        "",
        " \n",
        "",
        "One",
        "one\t",
        "a b",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "a a a",
        "a a a a a",
        "a\x00",
        "a",
    ]
    rows = list(
        zip(rng.sample(range(-900, 900), len(texts) + 2), texts + THUE_MORSE_WORDS)
    )

    expected = reference_similarity_clusters([*rows, rows[0]], width, percent)
    assert 100 < len({root for _, _, root, _ in expected}) < len(rows) - 150
    result_df = jaccard_join(
        make_documents_df(spark, [*rows, rows[0]]),
        JaccardConfig(width, percent / 100, 32),
        count_links=True,
    )
    assert values(result_df) == expected


@pytest.mark.parametrize("least", [Fraction(9, 10), Fraction(1, 2), Fraction(1)])
def test_prefix_shingles_match_reference_ranking(spark, least):
    rng = random.Random(2)
    sets = [
        rng.sample(range(-40, 40), rng.randrange(1, 30)) + [100 + i] * (i % 2)
        for i in range(40)
    ] + [[999]]
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    expected = [
        (member, shingle, int(suffix_len * (1 + 1 / least)) - len(shingles))
        for member, shingles in enumerate(sets)
        for suffix_len, (_, shingle) in enumerate(
            sorted((-doc_freq[x], x) for x in shingles), 1
        )
        if doc_freq[shingle] > 1 and suffix_len >= least * len(shingles)
    ]
    members_df = spark.createDataFrame(
        pa.table({"member": range(len(sets)), "payload": sets})
    )
    prefix_df = _get_prefix_shingles(
        members_df.selectExpr("*", "0 AS group", "member AS root", "0.5D AS load"),
        least,
    )
    assert values(prefix_df, "member", "shingle", "largest_partner") == sorted(expected)


def test_scales_linearly_with_templated_pages_and_near_duplicates(spark):
    base = words(300, seed=0)
    near_duplicates = [(-i, " ".join([*base, f"x{i}"])) for i in range(1, 4001)]
    with noting_tiles() as tile_sizes:
        result_df = jaccard_join(
            make_documents_df(spark, make_templated_pages(8000) + near_duplicates),
            JaccardConfig(3, 0.9),
        )
    linked_rows = values(
        result_df.filter("doc_id > component_id"), "doc_id", "component_id"
    )
    assert linked_rows == [(doc_id, -4000) for doc_id in range(-3999, 0)] + [
        (8000 + i, i) for i in range(20)
    ]
    assert max(tile_sizes) < 700 and sum(tile_sizes) < 3 * 12_000


def test_counts_links_in_large_clusters_without_pairwise_comparison(spark):
    rng = random.Random(1)
    edit_base = words(400, seed=1)
    signature_base = words(202, seed=2)
    edits = [rng.sample(range(400), 3) for _ in range(3000)]
    texts = [
        [f"x{pos}" if pos in positions else word for pos, word in enumerate(edit_base)]
        for positions in edits
    ]
    texts += [
        [*signature_base, *(f"s{i}-{pos}" for pos in range(i % 20 + 1))]
        for i in range(3000)
    ]
    corpus_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    with noting_tiles() as sizes_without_counts:
        jaccard_join(corpus_df, JaccardConfig(3, 0.9))
    with noting_tiles() as sizes_with_counts:
        result_df = jaccard_join(corpus_df, JaccardConfig(3, 0.9), count_links=True)

    # Texts with a signature share 200 shingles, so two are linked if their signatures total at most 22 words.
    link_counts = [
        150 * min(20, 22 - length) - (length <= 11) for length in range(1, 21)
    ]
    assert values(result_df, "doc_id", "n_links") == list(
        enumerate([2999] * 3000 + link_counts * 150)
    )
    assert (
        0 < sum(sizes_with_counts) - sum(sizes_without_counts) <= 2 * len(link_counts)
    )


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_link_counts_match_reference_for_variants_with_shared_edits(spark, percent):
    rng = random.Random(percent)
    base = words(40, seed=3)
    subsets = (rng.sample(base, 40 - rng.randrange(9)) for _ in range(400))
    rows = list(
        enumerate(
            " ".join(subset + rng.sample("abcdefghij", rng.randrange(5)))
            for subset in subsets
        )
    )
    result_df = jaccard_join(
        make_documents_df(spark, rows),
        JaccardConfig(1, percent / 100, 32),
        count_links=True,
    )
    assert values(result_df) == reference_similarity_clusters(rows, 1, percent)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, None),
        (2, "a b"),
        (3, "c d"),
        (4, "A B"),
        (4, "a  b"),
        (4, "C D"),
        (4, None),
    ]
    assert values(jaccard_join(make_documents_df(spark, rows), count_links=True)) == [
        (None, 0, None, 0),
        (None, 1, None, 0),
        (2, 1, 2, 2),
        (3, 1, 2, 1),
        (4, 0, 2, 0),
        (4, 1, 2, 1),
        *[(4, 1, 2, 2)] * 2,
    ]


def test_handles_empty_input_and_rejects_zero_similarity(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="above 0"):
        JaccardConfig(similarity=0)


def test_sample_clusters_match_sql(spark, sample_dir):
    clusters_df = similar_document_groups(spark, sample_dir)
    assert_matches_sql(clusters_df, SIMILAR_DOCUMENT_GROUPS, sample_dir)
    assert clusters_df.filter("doc_id > component_id").count() > 20
