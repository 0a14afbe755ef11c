"""Tests for approximate jobs: sketches are compared with exact results, and models are evaluated on held-out rows."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundarium.plans.analytics.prices import approx_price_coverage
from fundarium.plans.analytics.sectors import approx_valuation_quartiles
from fundarium.plans.models.anomalies import score_statement_anomalies
from fundarium.plans.models.notes import classify_note_type
from fundarium.plans.models.peers import SCORE_COLUMNS, company_peer_groups
from fundarium.plans.models.ratings import predict_analyst_rating
from fundarium.plans.sql import (
    select_latest_period,
    join_company_dimension,
    deduplicate_by_period,
)
from fundarium.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, make_records, run_sql, values

OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)


def accuracy(pairs):
    labelled = [(actual, predicted) for actual, predicted in pairs if actual]
    assert len(labelled) >= 200
    return sum(actual == predicted for actual, predicted in labelled) / len(labelled)


def unexplained_variance_ratio(peers_df):
    peers_pdf = peers_df.toPandas()
    scores = peers_pdf[list(SCORE_COLUMNS.values())]
    squared_residuals = (
        scores - scores.groupby(peers_pdf.peer_group).transform("mean")
    ) ** 2
    return (
        squared_residuals.to_numpy().sum()
        / ((scores - scores.mean()) ** 2).to_numpy().sum()
    )


def test_coverage_estimates_are_within_five_percent(spark, sample_dir):
    exact = run_sql(
        """SELECT period, count(*) AS n, count(DISTINCT company_id) AS companies,
            count(DISTINCT (company_id, price_date)) AS days
        FROM stock_prices, unnest([strftime(price_date, '%Y-%m'), strftime(price_date, '%Y'), 'ALL']) t(period)
        WHERE company_id IS NOT NULL AND price_date IS NOT NULL GROUP BY period ORDER BY period""",
        sample_dir,
    )
    for row, estimate in zip(
        exact.to_pylist(), values(approx_price_coverage(spark, sample_dir)), strict=True
    ):
        assert estimate[:2] == (row["period"], row["n"])
        assert estimate[2:] == pytest.approx(
            (row["companies"], row["days"]), rel=0.05, abs=2
        )


def test_coverage_estimates_ignore_duplicates_order_and_partitioning(spark):
    prices_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS company_id", "DATE '2024-03-01' AS price_date"
    )
    original, duplicated = (
        {"stock_prices": df}
        for df in (prices_df, prices_df.union(prices_df).repartition(5))
    )
    estimates = [
        values(approx_price_coverage(spark, tables).drop("price_rows"))
        for tables in (original, duplicated)
    ]
    assert estimates[0] == estimates[1]


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    exact = run_sql(
        f"""SELECT list(pe_ratio ORDER BY pe_ratio) AS ratios FROM {join_company_dimension(deduplicate_by_period("financial_ratios"))}
        WHERE pe_ratio > 0 GROUP BY sector_name, year ORDER BY sector_name NULLS FIRST, year""",
        sample_dir,
    )
    estimates = values(approx_valuation_quartiles(spark, sample_dir))
    for ratios, (_, _, count, *quartiles) in zip(
        exact["ratios"].to_pylist(), estimates, strict=True
    ):
        assert count == len(ratios)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = range(
                bisect_left(ratios, quartile) + 1, bisect_right(ratios, quartile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_peer_groups_have_low_variance_and_are_independent_of_partitioning(
    spark, sample_dir
):
    peers_df = company_peer_groups(spark, sample_dir)
    score_exprs = ", ".join(
        f"(rank() OVER (ORDER BY {ratio}) - 1) / count(*) OVER () AS {score}"
        for ratio, score in SCORE_COLUMNS.items()
    )
    reference_sql = f"SELECT company_id, year, {score_exprs} FROM {select_latest_period('analysis')} WHERE {' + '.join(SCORE_COLUMNS)} IS NOT NULL"
    assert_matches_sql(peers_df.drop("peer_group"), reference_sql, sample_dir)

    assert values(peers_df.select("peer_group").distinct()) == [
        (group,) for group in range(8)
    ]
    assert unexplained_variance_ratio(peers_df) <= 0.55

    repartitioned_tables = {
        "analysis": Warehouse(spark, sample_dir)["analysis"].repartition(5)
    }
    assert values(company_peer_groups(spark, repartitioned_tables)) == values(peers_df)


def test_peer_groups_have_low_variance_when_most_companies_tie(spark, folder_with):
    rows = [
        {
            "company_id": company_id,
            "year": 2024,
            **dict.fromkeys(SCORE_COLUMNS, min(company_id, 9)),
        }
        for company_id in range(200)
    ]
    assert (
        unexplained_variance_ratio(
            company_peer_groups(spark, folder_with(analysis=rows))
        )
        <= 0.55
    )


def test_peer_groups_separate_close_scores(spark, folder_with):
    ratios = [*range(7), *[7] * 193]
    rows = [
        {"company_id": company_id, "year": 2024, **dict.fromkeys(SCORE_COLUMNS, ratio)}
        for company_id, ratio in enumerate(ratios)
    ]
    assert (
        unexplained_variance_ratio(
            company_peer_groups(spark, folder_with(analysis=rows))
        )
        < 0.02
    )


@pytest.mark.parametrize("companies", [0, 1, 3])
def test_too_few_distinct_companies_form_one_peer_group(spark, folder_with, companies):
    rows = [
        {"company_id": company_id, "year": 2024, **dict.fromkeys(SCORE_COLUMNS, 1.0)}
        for company_id in range(companies)
    ]
    assert (
        values(
            company_peer_groups(spark, folder_with(analysis=rows)),
            "roe_score",
            "peer_group",
        )
        == [(0.0, 0)] * companies
    )


def test_rating_model_beats_majority_baseline_without_label_leakage(spark, sample_dir):
    predictions_df = predict_analyst_rating(spark, sample_dir)
    pairs = values(predictions_df, "actual_rating", "predicted_rating")
    ((majority_class, _),) = Counter(
        actual for actual, _ in pairs if actual
    ).most_common(1)
    assert (
        accuracy(pairs)
        >= accuracy((actual, majority_class) for actual, _ in pairs) + 0.15
    )

    masked_df = Warehouse(spark, sample_dir)["analysis"].withColumn(
        "analyst_rating", F.expr("if(year < 2022, analyst_rating, 'SELL')")
    )
    assert values(
        predict_analyst_rating(spark, {"analysis": masked_df}).drop("actual_rating")
    ) == values(predictions_df.drop("actual_rating"))


@pytest.mark.parametrize(
    ("past", "expected"),
    [
        ([], "HOLD"),
        (["buy"], "HOLD"),
        (["SELL"], "SELL"),
        (["BUY", "SELL", "BUY"], "BUY"),
    ],
)
def test_rating_model_handles_insufficient_training_data(
    spark, folder_with, past, expected
):
    rows = make_records(
        "company_id year analyst_rating",
        (1, 2204, None),
        *((company_id, 2021, rating) for company_id, rating in enumerate(past)),
    )
    assert values(predict_analyst_rating(spark, folder_with(analysis=rows))) == [
        (1, 2204, None, expected)
    ]


def test_note_classifier_meets_accuracy_threshold_on_held_out_notes(spark, sample_dir):
    assert (
        accuracy(
            values(
                classify_note_type(spark, sample_dir), "actual_type", "predicted_type"
            )
        )
        >= 0.8
    )


def test_note_classifier_uses_full_text_and_ignores_case(spark, folder_with):
    train_rows = make_records(
        "type description",
        ("PRO", "Sales rose"),
        ("CON", "Sales fell"),
        ("CON", "Debt rose"),
        ("PRO", "Debt fell"),
    )
    holdout_rows = make_records(
        "id type description",
        *[(7, "pro", "DEBT ROSE")] * 2,
        (8, "PRO", "… " * 50_000 + "debt fell"),
        (9, "PRO", ""),
    )
    data_dir = folder_with(
        prosandcons=[
            *({**row, "created_at": OLD_TIMESTAMP} for row in train_rows),
            *holdout_rows,
        ]
    )
    assert values(classify_note_type(spark, data_dir)) == [
        (7, None, "CON"),
        (8, "PRO", "PRO"),
    ]
    assert (
        values(
            classify_note_type(spark, folder_with(prosandcons=holdout_rows)),
            "predicted_type",
        )
        == [("PRO",)] * 2
    )


def test_decimal_point_errors_rank_among_top_anomalies(spark, sample_dir, folder_with):
    tables = {
        name: run_sql(deduplicate_by_period(name), sample_dir).to_pylist()
        for name in ("profitandloss", "balancesheet", "cashflow")
    }
    rng, injected_keys = random.Random(4), set()
    # Inject synthetic typos. None of them violates a fixed validation rule.
    for table, column, factor in [
        ("profitandloss", "expenses", 0.1),
        ("profitandloss", "net_profit", 10),
        ("profitandloss", "depreciation", 100),
        ("balancesheet", "fixed_assets", 10),
        ("balancesheet", "reserves", 0.01),
    ]:
        for row in rng.sample(
            sorted(
                (row for row in tables[table] if row[column]), key=lambda row: row["id"]
            ),
            8,
        ):
            row[column] *= factor
            injected_keys.add((row["company_id"], row["year"]))

    data_dir = folder_with(
        **tables, companies=pq.read_table(f"{sample_dir}/companies.parquet").to_pylist()
    )
    ranked_rows = values(
        score_statement_anomalies(spark, data_dir),
        "anomaly_rank",
        "company_id",
        "year",
        "suspect",
    )
    assert [row[0] for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    injected_ranks = [
        rank for rank, *key, _ in ranked_rows if tuple(key) in injected_keys
    ]
    assert len(injected_ranks) >= 25
    assert sum(rank <= 0.05 * len(ranked_rows) for rank in injected_ranks) >= 0.9 * len(
        injected_ranks
    )
    assert sum(suspect for *_, suspect in ranked_rows) <= 0.05 * len(ranked_rows)

    zero_sales_keys = {
        (row["company_id"], row["year"])
        for row in tables["profitandloss"]
        if row["sales"] == 0
    }
    assert zero_sales_keys and not zero_sales_keys & {row[1:3] for row in ranked_rows}


def test_typos_in_short_histories_rank_above_clean_years(spark, folder_with):
    baseline_rows = [
        (company_id, year, 500 + company_id, 9 + company_id % 3)
        for company_id in range(1, 21)
        for year in (2022, 2023, 2024)
    ]
    # These typos are synthetic.
    short_history_rows = [
        (21, 2023, 500, 10),
        (21, 2024, 500, 1000),
        (22, 2024, 500, 1000),
        (23, 2024, 500, 10),
    ]
    data_dir = folder_with(
        companies=[{"ticker": str(i), "sector_id": 1} for i in range(23)],
        profitandloss=make_records(
            "company_id year sales depreciation", *baseline_rows, *short_history_rows
        ),
    )
    ranked_df = score_statement_anomalies(spark, data_dir)
    assert ranked_df.count() == 64
    assert values(
        ranked_df.where("suspect OR anomaly_rank <= 2"),
        "company_id",
        "year",
        "figure",
        "suspect",
    ) == [
        (21, 2024, "depreciation", True),
        (22, 2024, "depreciation", True),
    ]
