import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from fundarium.llm import decontamination
from fundarium.llm.decontamination import drop_contaminated, find_contamination
from fundarium.llm.jobs import benchmark_contamination
from fundarium.llm.tiling import greedy_tiles
from tests.llm.support import make_documents_df, table, words
from tests.support import values

INTEGER_LISTS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item, document, min_match):
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_match - 1, -1):
        for item_pos in range(len(item) - length + 1):
            for doc_pos in range(len(document) - length + 1):
                if (
                    item[item_pos : item_pos + length]
                    == document[doc_pos : doc_pos + length]
                ):
                    (
                        item[item_pos : item_pos + length],
                        document[doc_pos : doc_pos + length],
                    ) = [None] * length, [...] * length
                    tiles.append((item_pos, doc_pos, length))
    return tiles


def make_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


@settings(max_examples=300, deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, document, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64),
        np.array(document, np.uint64),
        np.arange(len(document)),
        min_match,
    )
    assert tiles == reference_tiles(item, document, min_match)


def test_candidate_joins_find_all_pairs_with_templated_items(spark):
    rng, template = random.Random(2), words(5, seed=0)
    items = [
        template + words(rng.randrange(1, 12), seed, vocabulary=4) for seed in range(40)
    ]
    texts = [
        template * (seed % 2) + words(rng.randrange(14), seed, vocabulary=4)
        for seed in range(100, 160)
    ]
    distinct_items = set(map(tuple, items))
    trigram_freq = Counter(
        trigram
        for item in distinct_items
        for trigram in set(zip(item, item[1:], item[2:]))
    )

    def compute_coverage(item, text):
        boilerplate = {
            i + offset
            for i in range(len(item))
            if trigram_freq[item[i : i + 3]] > 16
            for offset in range(3)
        }
        if len(content := set(range(len(item))) - boilerplate) < 3:
            return float(bool(reference_tiles(item, text, len(item))))
        covered = {
            start + offset
            for start, _, length in reference_tiles(item, text, 3)
            for offset in range(length)
        }
        return len(content & covered) / len(content)

    result_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        3,
        0.6,
    )
    coverages = [
        [
            coverage
            for item in distinct_items
            if (coverage := compute_coverage(item, text)) >= 0.6
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, coverages)) < 60
    expected = [
        (doc_id, len(matches), max(matches, default=None))
        for doc_id, matches in enumerate(coverages)
    ]
    assert values(result_df, "doc_id", "n_items", "coverage") == expected


def test_template_overlap_yields_no_candidates_and_short_items_require_full_match(
    spark, monkeypatch
):
    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_tiled(pairs_df)

    template = words(12, seed=1000)
    item_body = words(10, seed=7)
    items = [" ".join(template + words(10, seed)) for seed in range(150)] + [
        "Yes.",
        "two words",
        "three, not four",
    ]
    texts = [" ".join(words(seed % 20, seed) + template) for seed in range(200, 350)]
    texts += [
        " ".join([*item_body[5:], "and", *item_body[:5]]),
        "Three not four?",
        "four not three",
        "yes, yes: two words",
    ]
    original_tiled = decontamination._tiled
    pair_counts = []
    monkeypatch.setattr(decontamination, "_tiled", record_pair_count)

    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert values(
        result_df.filter("contaminated OR n_short_items > 0").drop("tiles")
    ) == [
        (150, True, 1, 0, 7, 1.0),
        (151, True, 1, 0, 152, 1.0),
        (153, False, 0, 2, None, None),
    ]
    assert pair_counts == [2] and result_df.count() == len(texts)


def test_handles_reordered_passages_and_edge_cases(spark):
    item = words(16, seed=1)
    text = " ".join(item)
    filler = " ".join(words(200_000, seed=2))
    rows = [
        (1, f"{' '.join(item[10:]).upper()}!\nSo, {', '.join(item[:10])}."),
        (2, " ".join(item[:8])),
        (3, " ".join(item[:7])),
        (4, f"{filler} {text}"),
        *[(5, text)] * 2,
        (5, "clean"),
        (6, None),
        (7, ""),
        (8, "前言天地玄黃宇宙洪荒後記"),
        (None, text),
    ]
    items_df = make_benchmark_df(
        spark,
        [
            (9, text),
            (8, text.title()),
            (7, None),
            (6, ""),
            (5, "clean"),
            (None, "天地玄黃，宇宙洪荒"),
        ],
    )
    result_df = find_contamination(make_documents_df(spark, rows), items_df)
    assert values(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == [
        (None, True, 1, 8, 1.0),
        (1, True, 1, 8, 1.0),
        (2, True, 1, 8, 0.5),
        (3, False, 0, None, None),
        (4, True, 1, 8, 1.0),
        (5, False, 0, None, None),
        *[(5, True, 1, 8, 1.0)] * 2,
        (6, False, 0, None, None),
        (7, False, 0, None, None),
        (8, True, 1, None, 1.0),
    ]
    assert result_df.filter("doc_id = 1").first().tiles == [(0, 7, 10), (10, 0, 6)]

    clean_df = drop_contaminated(make_documents_df(spark, rows), items_df)
    assert clean_df.columns == make_documents_df(spark, []).columns
    assert values(clean_df, "doc_id", "text") == [
        rows[2],
        (5, "clean"),
        (6, None),
        (7, ""),
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four")]
    assert values(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {row["doc_id"]: normalize(row["text"]) for row in sample_documents}
    expected = sorted(
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    )
    assert (
        expected
        and values(
            benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
        )
        == expected
    )
