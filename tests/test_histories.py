"""Tests for the time-series jobs: backtests, restatement history and the sector index. All data is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from fundarium.plans.analytics.restatements import restatement_history
from fundarium.plans.analytics.sector_index import sector_price_index
from fundarium.plans.analytics.sql import RESTATEMENT_HISTORY
from fundarium.plans.screens.backtest import backtest_screens
from fundarium.plans.screens.sql import BACKTESTED_PICKS
from fundarium.schema import ANNUAL_SPECS
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, make_records, settings, values


def may_timestamp(day):
    return datetime(2024, 5, day, tzinfo=UTC)


def test_backtest_handles_out_of_order_rows_and_outlier_dates(spark, folder_with):
    tables = generate_edge_case_tables(seed=2)
    for row in (row for spec in ANNUAL_SPECS for row in tables[spec.name]):
        rng = random.Random(row["id"])
        quarter_start = datetime(
            rng.randrange(2021, 2026), rng.choice([1, 4, 7, 10]), 1, tzinfo=UTC
        )
        row["created_at"] = quarter_start - timedelta(microseconds=rng.randrange(2))
        row["company_id"] = rng.choice([1, 2, 3, row["company_id"], row["company_id"]])
    outlier_date_rows = [
        (5000 + year, 1, date(year, 8, 1), 1.0) for year in (1999, 2204, 2205)
    ]
    tables["stock_prices"] += make_records(
        "id company_id price_date adjusted_close", *outlier_date_rows
    )
    data_dir = folder_with(**tables)
    assert (
        assert_matches_sql(
            backtest_screens(spark, data_dir), BACKTESTED_PICKS, data_dir
        )
        > 500
    )


def test_restatement_history_lists_changed_columns_and_writes_all_versions(
    spark, folder_with, tmp_path
):
    rows = make_records(
        "id company_id year created_at roe analyst_rating",
        (9, 1, 2024, may_timestamp(1), 5.0, None),
        *[(2, 1, 2024, may_timestamp(2), 5.0, None)] * 2,
        (3, 1, 2024, may_timestamp(3), 6.0, "BUY"),
        (4, 1, 2024, may_timestamp(3), 6.0, "buy"),
        (5, 1, 2024, may_timestamp(4), 5.0, None),
        (6, 7, 23, may_timestamp(1), None, None),
        (7, None, 2024, may_timestamp(1), 1.0, None),
        (8, 1, None, may_timestamp(1), 1.0, None),
    )
    assert values(
        restatement_history(spark, folder_with(analysis=rows), tmp_path).drop(
            "table_name"
        )
    ) == [
        (1, 2024, 1, 9, may_timestamp(1), may_timestamp(3), ""),
        (1, 2024, 2, 3, may_timestamp(3), may_timestamp(3), "roe,analyst_rating"),
        (1, 2024, 3, 4, may_timestamp(3), may_timestamp(4), "analyst_rating"),
        (1, 2024, 4, 5, may_timestamp(4), None, "roe,analyst_rating"),
        (7, 23, 1, 6, may_timestamp(1), None, ""),
    ]
    history_df = spark.read.parquet(str(tmp_path / "analysis_history.parquet"))
    assert values(history_df, "id", "roe") == [
        (3, 6.0),
        (4, 6.0),
        (5, 5.0),
        (6, None),
        (9, 5.0),
    ]


def test_restatement_history_handles_hot_key_spanning_many_partitions(
    spark, folder_with
):
    rng = random.Random(1)
    hot_key_rows = [
        (1, 2024, may_timestamp(1 + i // 500), rng.random() < 0.1 and not 400 < i < 900)
        for i in range(2000)
    ]
    other_rows = [
        (
            rng.randrange(3),
            rng.randrange(2000, 2050),
            may_timestamp(1),
            rng.randrange(3),
        )
        for _ in range(600)
    ]
    rows = [(*row, float(cash_flow)) for *row, cash_flow in hot_key_rows + other_rows]
    data_dir = folder_with(
        cashflow=make_records("company_id year created_at net_cash_flow", *rows)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert (
            assert_matches_sql(
                restatement_history(spark, data_dir), RESTATEMENT_HISTORY, data_dir
            )
            > 500
        )


def test_sector_index_is_continuous_across_constituent_changes_and_price_gaps(
    spark, folder_with
):
    closes = {
        1: {1: 10, 2: 11, 4: 22},
        2: {2: 5, 3: 10},
        3: {6: 4, 7: 5},
        4: {1: 1, 7: 9},
        99: {5: 1, 8: 0},
    }
    prices = [
        (company_id, date(2024, 1, day), float(close))
        for company_id in closes
        for day, close in closes[company_id].items()
    ]
    data_dir = folder_with(
        sectors=make_records("sector_name", ("Mills",)),
        companies=make_records(
            "sector_id market_cap", (1, 220.0), (1, 1e20), (1, 50.0), (1, 0.0)
        ),
        stock_prices=make_records(
            "company_id price_date adjusted_close",
            *prices,
            (1, date(2024, 1, 2), 999.0),
        ),
    )
    actual = [
        (price_date.day, *metrics)
        for _, price_date, *metrics in values(sector_price_index(spark, data_dir))
    ]
    expected = [
        (1, 1, 1, 100, 100),
        (2, 2, 2, 5e19, 110),
        (3, 2, 1, 1e20, 220),
        (4, 1, 1, 220, 440),
        (6, 1, 1, 40, 440),
        (7, 1, 1, 50, 550),
    ]
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]


@pytest.mark.parametrize("job", [backtest_screens, sector_price_index])
def test_empty_input_returns_no_rows(spark, folder_with, job):
    assert job(spark, folder_with()).isEmpty()
