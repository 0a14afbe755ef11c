import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from fundarium.operators.components import connected_components
from fundarium.operators.constraints import split_by_keys, split_by_row_rules
from fundarium.operators.numbering import number_by_position, with_preceding_sum
from fundarium.schema import ANALYSIS
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Warehouse
from tests.support import make_companies, make_records, settings, values

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_for_any_position_distribution(spark):
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(-70_000, 70_000, 97),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    }
    df = spark.createDataFrame(
        [(position,) for position in positions], "position bigint"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert values(
            number_by_position(df, ["position"], "n"), "n", "position"
        ) == list(enumerate(sorted(positions), 1))


def test_preceding_sum_respects_sort_order_within_groups(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS side", "string(id) AS name", "id AS weight"
    )
    with settings(spark, NO_COALESCE_SETTINGS), Scratch(spark) as scratch:
        actual = values(
            with_preceding_sum(
                df, [F.desc("name")], F.col("weight"), "before", scratch, ["side"]
            ),
            "weight",
            "before",
        )
    expected = []
    for side in (0, 1):
        weights = sorted(range(side, 600, 2), key=str, reverse=True)
        expected += zip(weights, accumulate(weights[:-1], initial=0), strict=True)
    assert actual == sorted(expected)


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(-1000, 0)),
        *pairwise(rng.sample(range(500), 500)),
        *((2000, leaf) for leaf in range(1000, 1500)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)),
        (5000, 5000),
    ]
    with Scratch(spark) as scratch:
        actual = values(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), scratch
            )
        )
    assert actual == reference_component_roots(edges)


@pytest.fixture
def faulty(spark, folder_with):
    rows = make_records(
        "id company_id year quick_ratio",
        *[(1, 1, 2024, None)] * 2,
        (2, 1, 2024, 0.0),
        (3, None, 23, -1.0),
        (4, None, 23, 1.0),
        (5, 9, 2100, 1.0),
    )
    return Warehouse(spark, folder_with(companies=make_companies("A"), analysis=rows))


def test_split_by_row_rules_reports_all_violations(faulty):
    accepted_df, rejected_df = split_by_row_rules(faulty["analysis"], ANALYSIS)
    assert values(accepted_df, "id") == [(1,), (1,), (2,), (5,)]
    assert values(rejected_df, "id", "broken_rules") == [
        (3, ["company_id_required", "year_check", "quick_ratio_check"]),
        (4, ["company_id_required", "year_check"]),
    ]


def test_split_by_keys_keeps_one_copy_of_duplicate_rows(faulty):
    accepted_df, rejected_df = split_by_keys(
        faulty["analysis"], ANALYSIS, faulty["companies"]
    )
    assert accepted_df.columns == faulty["analysis"].columns
    assert values(accepted_df, "id") == [(1,), (3,), (4,)]
    assert values(rejected_df, "id", "broken_rules") == [
        (1, ["repeated_id"]),
        (2, ["unique_company_year"]),
        (5, ["no_parent"]),
    ]
