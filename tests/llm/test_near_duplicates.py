import random
from itertools import combinations

import numpy as np
import pytest

from fundarium.llm.hyperminhash import (
    BUCKETS,
    choose_band_params,
    expected_collisions,
    estimate_similarities,
    sketch_sets,
)
from fundarium.llm.jobs import near_duplicate_groups
from fundarium.llm.linking import link_within_groups
from fundarium.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from fundarium.sources.scratch import Scratch
from tests.llm.similarity import (
    THUE_MORSE_WORDS,
    reference_connected_components,
    noting_tiles,
    reference_similarity_clusters,
    make_templated_pages,
    make_linked_templated_pages,
)
from tests.llm.support import make_documents_df, words
from tests.support import values


def reference_near_duplicates(rows, shingle_size, threshold_pct):
    clusters = reference_similarity_clusters(rows, shingle_size, threshold_pct)
    return [(doc_id, size, root, root == doc_id) for doc_id, size, root, _ in clusters]


def build_sketches(sets):
    sizes = np.array([len(hashes) for hashes in sets])
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    return (
        sketch_sets(
            np.concatenate([np.sort(hashes) for hashes in sets]), set_indices, len(sets)
        ),
        sizes,
    )


@pytest.mark.parametrize("size", [10, 300, 20_000])
def test_estimates_and_register_match_rate_approximate_jaccard_similarity(size):
    unions = np.random.default_rng(size).integers(0, 2**64, (60, size), np.uint64)
    registers, sizes = build_sketches(
        [*unions[:, : -size // 10], *unions[:, size // 10 :]]
    )
    estimates, _ = estimate_similarities(registers, sizes)
    assert np.diagonal(estimates, 60).mean() == pytest.approx(0.8, abs=0.015)
    assert (registers[:60] == registers[60:]).mean() == pytest.approx(0.8, abs=0.015)


def test_collision_correction_removes_bias_for_disjoint_sets():
    registers, sizes = build_sketches(
        np.random.default_rng(1).integers(0, 2**64, (400, 5000), np.uint64)
    )
    pair_indices = np.triu_indices(400, 1)
    bias = expected_collisions(sizes)[pair_indices].mean() / BUCKETS
    assert (
        bias > 1e-4
        and abs(estimate_similarities(registers, sizes)[0][pair_indices].mean())
        < 0.1 * bias
    )


@pytest.mark.parametrize(
    ("size", "similarity"), [(40, 0.8), (400, 0.8), (400, 0.85), (400, 0.5)]
)
def test_matching_bands_exceed_spare_bands_at_threshold(size, similarity):
    unions = np.random.default_rng(size).integers(0, 2**64, (2000, size), np.uint64)
    num_unique, (band_width, spare_bands) = round(
        size * (1 - similarity) / 2
    ), choose_band_params(similarity, NearDuplicateConfig().max_miss)
    register_matches = (
        build_sketches(unions[:, :-num_unique])[0]
        == build_sketches(unions[:, num_unique:])[0]
    )
    bands = register_matches[:, : BUCKETS - BUCKETS % band_width].reshape(
        len(unions), -1, band_width
    )
    assert bands.all(axis=2).sum(axis=1).min() > spare_bands > 0


@pytest.mark.parametrize("links_per_task", [100, 100_000])
def test_multi_block_linking_matches_all_pairs_comparison(
    spark, monkeypatch, links_per_task
):
    def make_comparator():
        return (
            lambda payloads: np.abs(np.subtract.outer(*[payloads.to_numpy()] * 2)) <= 1
        )

    monkeypatch.setattr("fundarium.llm.linking._LINKS_PER_TASK", links_per_task)
    rng = random.Random(3)
    members = [
        (0, node, 0 if node % 3 == 0 else rng.randrange(400)) for node in range(300)
    ]
    members += [(1, 299, 5), (1, 300, 6), (1, 301, 9)]
    edges = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= 1
    ]
    members_df = spark.createDataFrame(
        [(*row, 8) for row in members], "group long, node long, payload long, bytes int"
    )
    result_df = link_within_groups(
        members_df, make_comparator, Scratch(spark), block_rows=16
    )
    assert values(result_df) == sorted(
        pair
        for pair in reference_connected_components(range(302), edges).items()
        if pair[0] != pair[1]
    )


def test_clusters_match_reference_near_threshold(spark):
    rng = random.Random(1)
    base = words(120, seed=1)
    sequence = words(400, seed=2)
    edited = [
        [word if rng.random() > 0.02 else f"x{rng.random()}" for word in base]
        for _ in range(150)
    ]
    windows = [sequence[start : start + 100] for start in range(0, 300, 6)]
    near_threshold = [
        words(22, seed=3),
        words(19, seed=3),
        words(102, seed=4),
        words(86, seed=4),
    ]
    texts = [
        " ".join(tokens)
        for tokens in (*edited, *windows, *near_threshold, *[base[:30]] * 100)
    ]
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
    long_text = words(150_000, seed=5)
    rows = list(
        zip(
            rng.sample(range(-500, 500), len(texts) + 2),
            [*texts, " ".join(long_text), " ".join(long_text[9000:])],
        )
    )

    expected = reference_near_duplicates([*rows, rows[0]], 3, 85)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 150
    result_df = find_near_duplicates(
        make_documents_df(spark, [*rows, rows[0]]),
        NearDuplicateConfig(3, 0.85, block_rows=32),
    )
    assert values(result_df) == expected


def test_shared_boilerplate_causes_no_bucket_skew_or_missed_pairs(spark):
    texts = [words(60, seed=3000) + words(140, seed) for seed in range(3000)]
    rows = list(
        enumerate(map(" ".join, [*texts, *(text[:-35] for text in texts[:100])]))
    )
    with noting_tiles() as tile_sizes:
        duplicates_df = find_near_duplicates(make_documents_df(spark, rows)).filter(
            "NOT kept"
        )
    assert values(duplicates_df, "doc_id", "component_id") == [
        (3000 + i, i) for i in range(100)
    ]
    assert max(tile_sizes) < 110 and sum(tile_sizes) < 1200


def test_scales_linearly_with_templated_pages(spark):
    comparison_counts = {}
    for count in (1000, 8000):
        with noting_tiles() as tile_sizes:
            result_df = find_near_duplicates(
                make_documents_df(spark, make_templated_pages(count)),
                NearDuplicateConfig(3, 0.85),
            )
        assert values(result_df.filter("NOT kept"), "doc_id", "component_id") == [
            (count + i, i) for i in range(20)
        ]
        comparison_counts[count] = sum(size * (size - 1) // 2 for size in tile_sizes)
    assert (
        comparison_counts[8000] < 8 * comparison_counts[1000]
        and comparison_counts[8000] < 600 * 8000
    )


def test_templated_page_clusters_match_reference(spark):
    rows = make_linked_templated_pages()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), NearDuplicateConfig(3, 0.85, block_rows=16)
    )
    assert values(result_df) == reference_near_duplicates(rows, 3, 85)


def test_polynomial_hash_collisions_stay_separate_and_duplicate_ids_merge_clusters(
    spark,
):
    rows = [
        *enumerate(THUE_MORSE_WORDS),
        (2, "a b"),
        (3, "c d"),
        (4, "A B"),
        (4, "C D"),
        (4, "e f g h i j"),
    ]
    assert values(
        find_near_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        *((doc_id, 1, doc_id) for doc_id in range(3)),
        *((doc_id, 1, 2) for doc_id in (3, 4, 4)),
        (4, 2, 2),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = words(24, seed=1)
    rows = [
        (2, " ".join(text)),
        *[(1, " ".join(text[:20]))] * 2,
        (3, " ".join(text[10:])),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, (None, " ".join(text))])
    )
    assert deduplicated_df.columns == make_documents_df(spark, []).columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 4, 5)
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_clusters_match_reference(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert values(
        near_duplicate_groups(spark, sample_dir)
    ) == reference_near_duplicates(rows, 3, 85)
