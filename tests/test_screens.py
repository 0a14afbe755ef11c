from datetime import date

import pytest

from fundarium.plans.screens import standard
from fundarium.plans.screens.publish import SCREENS, publish_screens
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Warehouse
from tests.support import make_companies, make_records, values

COMPANIES = make_companies("D", "C", "B", "A")


def collect_in_order(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_top_revenue_keeps_ties_and_eps_leaders_breaks_ties_by_ticker(
    spark, folder_with
):
    rows = make_records(
        "company_id year sales eps",
        (1, 2024, 9, 9),
        (2, 2024, 5, 5),
        (3, 2024, 5, 5),
        (4, 2024, 1, 1),
        (99, 2024, 50, 50),
    )
    tables = folder_with(companies=COMPANIES, profitandloss=rows)
    assert collect_in_order(
        standard.top_revenue(spark, tables, k=2), "revenue_rank", "ticker"
    ) == [(1, "D"), (2, "B"), (2, "C")]
    assert collect_in_order(
        standard.eps_leaders(spark, tables, k=2), "eps_rank", "ticker"
    ) == [(1, "D"), (2, "B")]


def test_top_revenue_uses_only_first_row_of_latest_year(spark, folder_with):
    rows = make_records(
        "company_id year sales",
        (1, 2023, 7),
        (1, 2024, None),
        (1, 2024, 8),
        (2, 2019, 300),
    )
    warehouse = Warehouse(spark, folder_with(companies=COMPANIES, profitandloss=rows))
    table_dfs = {
        name: warehouse[name] for name in ("profitandloss", "companies", "sectors")
    }
    leaders_df = standard.top_revenue(spark, table_dfs, crore_per_billion=100)
    assert values(leaders_df, "company_id", "sector_name", "sales_billion_inr") == [
        (2, None, 3.0)
    ]


@pytest.mark.parametrize(
    ("periods", "growth"), [("reported", 100.0), ("elapsed", 41.42)]
)
def test_revenue_cagr_with_missing_years(spark, folder_with, periods, growth):
    rows = make_records(
        "company_id year sales",
        (1, 2020, 100),
        (1, 2021, 200),
        (1, 2024, 400),
        (1, 2025, 0),
        (2, 2023, 1),
        (2, 2024, 9),
    )
    leaders_df = standard.revenue_growth(
        spark, folder_with(companies=COMPANIES, profitandloss=rows), periods=periods
    )
    assert values(leaders_df, "company_id", "revenue_cagr_pct") == [(1, growth)]


def test_debt_heavy_includes_companies_without_matching_balance_sheet(
    spark, folder_with
):
    tables = folder_with(
        companies=COMPANIES,
        analysis=make_records(
            "company_id year debt_to_equity",
            (1, 2024, 4),
            (2, 2024, 3),
            (3, 2024, 2),
            (4, 2024, 1),
        ),
        balancesheet=make_records(
            "company_id year equity_capital reserves",
            (1, 2023, 5, 5),
            (2, 2024, 5, None),
            (3, 2024, None, 5),
        ),
    )
    assert collect_in_order(
        standard.debt_heavy(spark, tables), "company_id", "net_worth_cr"
    ) == [(1, None), (2, 5.0), (3, None)]


def test_52_week_window_ending_on_leap_day_starts_on_1_march(spark, folder_with):
    rows = make_records(
        "company_id price_date high_price low_price close_price",
        (1, date(2023, 2, 28), 99, 1, 50),
        (1, date(2023, 3, 1), 20, 10, 15),
        (1, date(2024, 2, 29), 16, 14, 15),
        (2, date(2024, 1, 1), 5, 5, 5),
        (3, date(2024, 1, 1), 5, 0, 5),
    )
    tables = folder_with(companies=COMPANIES, stock_prices=rows)
    actual = collect_in_order(
        standard.range_52_weeks(spark, tables),
        "company_id",
        "pct_from_52w_high",
        "pct_from_52w_low",
    )
    assert actual == [(1, -25.0, 50.0), (3, 0.0, None)]
    assert collect_in_order(
        standard.range_52_weeks(spark, tables, nearest_first=True), "company_id"
    ) == [(3,), (1,)]


def test_dividend_rank_counts_higher_yields_excluded_from_top_k(spark, folder_with):
    tables = folder_with(
        companies=COMPANIES,
        profitandloss=make_records(
            "company_id year dividend_payout",
            (1, 2020, 90),
            (2, 2024, 10),
            (3, 2024, 20),
        ),
        financial_ratios=make_records(
            "company_id year dividend_yield",
            (1, 2020, 1.00001),
            (2, 2024, 1.00002),
            (3, 2024, 1.00002),
        ),
    )
    leaders_df = standard.dividend_leaders(spark, tables, k=2)
    assert collect_in_order(leaders_df, "div_rank", "company_id", "data_years") == [
        (3, 1, None),
        (1, 3, 1),
    ]


def test_publish_overwrites_previous_results_even_with_empty_output(
    spark, folder_with, tmp_path
):
    result_store = TableStore(spark, tmp_path)
    result_store.replace("screen_top_roe", spark.range(3))
    assert publish_screens(spark, folder_with(), tmp_path).count() == 0
    assert spark.read.parquet(str(tmp_path / "screen_top_roe.parquet")).columns[:2] == [
        "roe_rank",
        "company_id",
    ]
    assert all(name in result_store for name in SCREENS)


def test_publish_raises_on_missing_input_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_screens(spark, tmp_path)
