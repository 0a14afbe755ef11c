"""Tests of jobs on small synthetic inputs with hand-computed results: nulls, duplicates, ties and boundary values."""

from datetime import UTC, date, datetime, timedelta

import pytest

from fundarium.plans.analytics import prices, sectors, statements
from fundarium.plans.loading import diagnostics, jobs
from fundarium.plans.maintenance.integrity import first_price_rows
from fundarium.plans.quality import checks
from fundarium.plans.screens import standard
from fundarium.plans.screens.backtest import backtest_screens
from fundarium.streaming.monthly_bars import stream_monthly_bars
from fundarium.streaming.price_quality import stream_price_quality
from fundarium.streaming.year_ranges import stream_year_ranges
from tests.support import make_records, sheet, values

# Company 1 is duplicated, company 3 references a missing sector, and company 9 does not exist.
COMPANIES = make_records(
    "company_id ticker sector_id",
    (1, "Z", 1),
    (1, "Z", 1),
    (2, "Y", 1),
    (3, "X", 7),
    (4, None, 1),
)


@pytest.fixture
def run(spark, folder_with):
    """Return a function that runs a job on the given tables plus ``COMPANIES`` and a single sector."""
    dimension_tables = {"sectors": [{"sector_name": "Mills"}], "companies": COMPANIES}
    return lambda job, **tables: job(spark, folder_with(**dimension_tables, **tables))


def day(month, day_of_month, year=2024):
    return date(year, month, day_of_month)


def test_detects_duplicate_primary_keys(run):
    violations_df = run(
        checks.repeated_primary_keys,
        filings=make_records("id", (5,), (5,), (5,), (6,)),
        analysis=make_records("id", (1,), (1,)),
    )
    assert values(violations_df) == [
        ("DQ-01", "CRITICAL", "companies", "company_id", "1", "unique", "count=2"),
        ("DQ-01", "CRITICAL", "filings", "id", "5", "unique", "count=3"),
    ]


def test_detects_duplicate_company_years(run):
    rows = make_records(
        "company_id year",
        (1, 2024),
        (1, 2024),
        (1, 2023),
        (None, None),
        (None, None),
        (2, 2024),
    )
    assert values(
        run(checks.repeated_company_years, analysis=rows, cashflow=rows[:1])
    ) == [
        (
            "DQ-02",
            "CRITICAL",
            "analysis",
            "(company_id, year)",
            "company_id=1, year=2024",
            "unique pair",
            "count=2",
        ),
        (
            "DQ-02",
            "CRITICAL",
            "analysis",
            "(company_id, year)",
            "company_id=null, year=null",
            "unique pair",
            "count=2",
        ),
    ]


def test_short_histories_count_distinct_years(run):
    rows = make_records(
        "company_id year",
        (1, 2022),
        (1, 2023),
        (1, 2024),
        (2, 2023),
        (2, 2024),
        (2, 2024),
        (None, 2024),
    )
    assert values(
        run(checks.short_histories, profitandloss=rows),
        "severity",
        "row_identifier",
        "actual",
    ) == [
        ("WARNING", "company_id=2", "2 years"),
        ("WARNING", "company_id=null", "1 years"),
    ]


def test_nulls_are_counted_per_column(run):
    violations_df = run(
        checks.missing_values,
        profitandloss=make_records(
            "year sales net_profit", (2024, None, 0), (2024, None, 1)
        ),
    )
    assert values(violations_df, "table_name", "column_name", "severity", "actual") == [
        ("companies", "company_name", "CRITICAL", "5 null(s)"),
        ("companies", "ticker", "CRITICAL", "1 null(s)"),
        ("profitandloss", "sales", "WARNING", "2 null(s)"),
    ]


def test_scorecard(run):
    rows = make_records(
        "company_id year sales dividend_payout",
        (1, 2024, 0, -1),
        (1, 2023, -5, 0),
        (9, 2024, 0, 0),
    )
    filings = make_records("company_id url", (2, "ftp://x"))
    scorecard_df = run(
        checks.company_quality_scorecard, profitandloss=rows, filings=filings
    )
    assert values(scorecard_df) == [
        (1, "Z", 2, 2, "DQ-06,DQ-09,DQ-12"),
        (2, "Y", 0, 1, "DQ-10"),
        (3, "X", 0, 0, ""),
        (4, None, 0, 0, ""),
    ]


def test_top_roe_gives_ties_equal_rank_and_uses_only_latest_year(run):
    rows = make_records(
        "company_id year roe roce",
        (1, 2024, -2.125, None),
        (2, 2020, 8, 1),
        (3, 2024, 8, 0.125),
        (4, 2023, 99, 1),
        (4, 2024, None, 1),
        (9, 2024, 50, 1),
    )
    assert values(
        run(standard.top_roe, analysis=rows),
        "roe_rank",
        "ticker",
        "sector_name",
        "roe_pct",
        "roce_pct",
    ) == [
        (1, "X", None, 8.0, 0.13),
        (1, "Y", "Mills", 8.0, 1.0),
        (3, "Z", "Mills", -2.13, None),
    ]


def test_top_margin_requires_positive_margin(run):
    rows = make_records(
        "company_id year opm_percent sales",
        (1, 2024, 0, 1),
        (2, 2024, 0.001, None),
        (3, 2024, 120, 5.5),
    )
    leaders_df = run(standard.top_margin, profitandloss=rows)
    assert values(leaders_df, "opm_rank", "company_id", "opm_pct", "sales_cr") == [
        (1, 3, 120.0, 5.5),
        (2, 2, 0.0, None),
    ]


def test_sector_profit_rounds_averages_half_away_from_zero(run):
    rows = make_records(
        "company_id year net_profit opm_percent",
        (1, 2024, 1.0, None),
        (2, 2024, 1.01, 7.125),
        (3, 2024, -4, None),
        (4, 2024, None, 50),
    )
    assert values(run(standard.sector_profit, profitandloss=rows)) == [
        (None, 1, -4.0, -4.0, None, -4.0, -4.0),
        ("Mills", 2, 1.01, 2.01, 7.13, 1.0, 1.01),
    ]


def test_dividend_leaders_round_average_payout_and_rank_null_yields_last(run):
    leaders_df = run(
        standard.dividend_leaders,
        profitandloss=make_records(
            "company_id year dividend_payout",
            (1, 2021, 90),
            (1, 2022, 1),
            (1, 2024, 1.01),
            (2, 2020, 5),
        ),
        financial_ratios=make_records(
            "company_id year dividend_yield", (2, 2020, 0.12345), (1, 2022, 9)
        ),
    )
    assert values(
        leaders_df,
        "div_rank",
        "company_id",
        "avg_div_payout_3yr",
        "div_yield_pct",
        "data_years",
    ) == [
        (1, 2, None, 0.1235, None),
        (2, 1, 1.01, None, 2),
    ]


CASH_FLOWS = make_records(
    "company_id year cash_from_operating cash_from_investing",
    (1, 2024, -3, 10),
    (2, 2024, 9, -2),
    (3, 2024, 5, None),
)


def test_cash_rich_allows_outflows_and_joins_first_balance_sheet_of_same_year(run):
    balance_sheets = make_records(
        "company_id year investments", (1, 2024, 4), (1, 2024, 5), (2, 2023, 6)
    )
    leaders_df = run(
        standard.cash_rich, cashflow=CASH_FLOWS, balancesheet=balance_sheets
    )
    assert values(leaders_df, "cf_rank", "company_id", "investments_cr") == [
        (1, 2, None),
        (2, 3, None),
        (3, 1, 4.0),
    ]


def test_free_cash_flow_requires_operating_and_investing_cash_flows(run):
    leaders_df = run(statements.free_cash_flow_leaders, cashflow=CASH_FLOWS)
    assert values(leaders_df, "fcf_rank", "company_id", "free_cash_flow") == [
        (1, 1, 7.0),
        (1, 2, 7.0),
    ]


def test_load_analysis_accepts_boundary_values_and_deduplicates_by_key(run):
    rows = sheet(
        "analysis",
        "a.xlsx",
        ["company_id", "year", "debt_to_equity", "analyst_rating"],
        ["1", "2000", "0", " BUY "],
        ["1", "2101", "1", "BUY"],
        ["1", "2100", "-0.1", "BUY"],
        ["1", "2100", "1,000", None],
        ["1", "2100", "2", "SELL"],
        ["2", "2024", "2", "buy"],
        ["2", "2023", "2", "HOLD"],
        ["9", "2024", "2", "HOLD"],
    )
    loaded_df = run(
        jobs.load_analysis,
        sheet_rows=rows,
        analysis=make_records("company_id year", (2, 2023)),
    )
    assert values(loaded_df, "row_id", "year", "debt_to_equity", "analyst_rating") == [
        (1, 2000, 0.0, "BUY"),
        (4, 2100, None, None),
    ]


def test_load_financial_ratios_requires_positive_multiples(run):
    headers = ["year", "company_id", "pe_ratio", "dividend_yield"]
    rows = sheet(
        "financial_ratios",
        "r.xlsx",
        headers,
        ["2024", "1", "0", "1"],
        ["2024.0", "1", "1e1", "0"],
        ["", "2"],
    )
    loaded_df = run(jobs.load_financial_ratios, sheet_rows=rows)
    assert values(
        loaded_df, "row_id", "company_id", "year", "pe_ratio", "dividend_yield"
    ) == [(2, 1, 2024, 10.0, 0.0)]


def test_load_filings_deduplicates_by_url(run):
    rows = sheet(
        "filings",
        "f.xlsx",
        ["company_id", "doc_type", "title", "url"],
        ["1", "OTHER", "Old", "http://a"],
        ["1", "OTHER", "", "http://b"],
        ["1", "CONCALL", " Q1  call ", " http://b"],
        ["2", "OTHER", "Again", "http://b"],
        ["2", "MEMO", "Memo", "http://c"],
    )
    loaded_df = run(jobs.load_filings, sheet_rows=rows, filings=[{"url": "http://a"}])
    assert values(loaded_df) == [(3, 1, "CONCALL", None, "Q1 call", "http://b", None)]


def test_price_deduplication_keeps_lowest_id_and_treats_null_keys_as_equal(run):
    rows = make_records(
        "id company_id price_date close_price",
        (8, 1, day(1, 1), 5),
        (3, 1, day(1, 1), None),
        (3, 1, day(1, 1), None),
        (4, None, None, 1),
        (5, None, None, 2),
    )
    deduplicated_df = run(first_price_rows, stock_prices=rows)
    assert values(deduplicated_df, "id", "close_price", "rows_dropped") == [
        (3, None, 2),
        (4, 1.0, 1),
    ]


def test_align_statements_counts_matched_rows_even_with_null_values(run):
    aligned_df = run(
        statements.align_statements,
        profitandloss=make_records(
            "company_id year sales",
            (9, 2024, 1),
            (9, 2024, 2),
            (9, 2023, 3),
            (None, 2024, 4),
        ),
        balancesheet=make_records(
            "company_id year total_assets", (9, 2024, None), (9, 2024, 7)
        ),
        analysis=make_records("company_id year roe", (9, 2024, 5), (9, 2022, 6)),
    )
    assert values(
        aligned_df, "year", "sales", "total_assets", "roe", "tables_matched"
    ) == [
        (2023, 3.0, None, None, 0),
        (2024, 1.0, None, 5.0, 2),
    ]


def test_snapshot_uses_latest_period_of_each_table(run):
    snapshot_df = run(
        statements.latest_company_snapshot,
        profitandloss=make_records(
            "company_id year sales",
            (1, 2023, 5),
            (1, 2024, None),
            (1, 2024, 6),
            (9, 2024, 1),
        ),
        analysis=make_records("company_id year roe", (1, 2020, 2), (1, None, 3)),
        stock_prices=make_records(
            "company_id price_date close_price", (3, day(2, 1), 4), (3, day(1, 1), 8)
        ),
    )
    assert values(
        snapshot_df,
        "company_id",
        "sector_name",
        "pl_year",
        "sales",
        "analysis_year",
        "close_price",
    ) == [
        (1, "Mills", 2024, None, 2020, None),
        (2, "Mills", None, None, None, None),
        (3, None, None, None, None, 4.0),
        (4, "Mills", None, None, None, None),
    ]


def test_valuation_uses_last_positive_close_as_of_31_march(run):
    valuation_df = run(
        statements.fiscal_year_end_valuation,
        profitandloss=make_records(
            "company_id year eps", (1, 2023, 1), (1, 2024, 4), (1, 2025, 0)
        ),
        stock_prices=make_records(
            "company_id price_date close_price",
            (1, day(3, 30), 10),
            (1, day(3, 31), 0),
            (1, day(4, 1), 7),
        ),
    )
    assert values(valuation_df, "year", "price_date", "market_pe") == [
        (2023, None, None),
        (2024, day(3, 30), 2.5),
        (2025, day(4, 1), None),
    ]


def test_profit_growth_streak_resets_on_missing_year_flat_profit_or_loss(run):
    profits = {1: (9, 1, 2, 3, 4), 2: (1, 2, 2, 3, 4), 3: (-2, -1, 2, 3, 4)}
    rows = [
        (company_id, 2020 + offset, profit)
        for company_id in profits
        for offset, profit in enumerate(profits[company_id])
    ]
    rows += [(4, year, year) for year in (2019, 2020, 2022, 2023, 2024)]
    streaks_df = run(
        statements.consistent_profit_growth,
        profitandloss=make_records("company_id year net_profit", *rows),
    )
    assert values(streaks_df) == [(1, "Z", "Mills", 2021, 2024, 3, 1.0, 4.0)]


def test_moving_averages_are_null_until_window_is_full(run):
    rows = [(1, day(1, 1) + timedelta(offset), offset) for offset in range(201)]
    price_records = make_records(
        "company_id price_date close_price", *rows, (1, day(1, 3), 99)
    )
    trends_df = run(prices.price_trends, stock_prices=price_records)
    assert values(
        trends_df.filter("close_price IN (0, 1, 2)"), "close_price", "return_pct"
    ) == [(1.0, None), (2.0, 100.0)]
    boundary_df = trends_df.filter("close_price IN (49, 50, 199, 200)")
    assert values(boundary_df, "close_price", "avg_close_50", "avg_close_200") == [
        (49.0, None, None),
        (50.0, 25.5, None),
        (199.0, 174.5, None),
        (200.0, 175.5, 100.5),
    ]


def test_breakout_requires_close_outside_prior_52_week_range(run):
    rows = make_records(
        "company_id price_date high_price low_price close_price",
        (1, day(3, 1, 2023), 20, 2, 10),
        (1, day(6, 1, 2023), 12, 8, 30),
        (1, day(3, 1), 12, 8, 20),
        (1, day(3, 2), 13, 9, 13),
        (1, day(3, 3), 9, 0, 7),
    )
    assert values(run(prices.price_52_week_breakouts, stock_prices=rows)) == [
        (1, day(3, 2), 13.0, 12.0, 8.0, "HIGH"),
        (1, day(3, 3), 7.0, 13.0, 8.0, "LOW"),
    ]


SALES = make_records(
    "company_id year sales",
    (1, 2021, 5),
    (1, 2023, 10),
    (1, 2024, 30),
    (2, 2024, 10),
    (3, 2024, 50),
    (4, 2024, 10),
)


def test_sector_leaders_keep_ties(run):
    leaders_df = run(
        lambda spark, tables: sectors.sector_revenue_leaders(spark, tables, k=2),
        profitandloss=SALES,
    )
    assert values(
        leaders_df, "sector_name", "sector_rank", "company_id", "share_pct"
    ) == [
        (None, 1, 3, 100.0),
        ("Mills", 1, 1, 60.0),
        ("Mills", 2, 2, 20.0),
        ("Mills", 2, 4, 20.0),
    ]


def test_heatmap_growth_is_null_after_missing_year(run):
    assert values(run(sectors.sector_revenue_heatmap, profitandloss=SALES)) == [
        (None, 2024, 1, 50.0, 50.0, None),
        ("Mills", 2021, 1, 5.0, 100.0, None),
        ("Mills", 2023, 1, 10.0, 100.0, None),
        ("Mills", 2024, 3, 50.0, 50.0, 400.0),
    ]


def test_invalid_and_null_ratings_are_unrated(run):
    rows = make_records(
        "company_id year analyst_rating",
        (1, 2023, "SELL"),
        (1, 2024, "buy"),
        (2, 2024, None),
        (3, 2024, "BUY"),
    )
    distribution_df = run(sectors.analyst_rating_distribution, analysis=rows)
    assert values(distribution_df) == [
        (None, "BUY", 1, 100.0),
        ("Mills", "UNRATED", 2, 100.0),
    ]


def test_dividend_is_covered_when_earnings_yield_equals_dividend_yield(run):
    rows = make_records(
        "company_id year dividend_yield earnings_yield",
        (1, 2024, 2, 2),
        (2, 2024, 4, -1),
        (3, 2024, 0, 1),
        (4, 2024, 9, None),
    )
    yields_df = run(sectors.dividend_vs_earnings_yield, financial_ratios=rows)
    assert values(
        yields_df,
        "company_id",
        "yield_gap",
        "covered",
        "sector_dividend_yield",
        "sector_earnings_yield",
    ) == [
        (1, 0.0, True, 3.0, 0.5),
        (2, -5.0, False, 3.0, 0.5),
        (3, 1.0, True, 0.0, 1.0),
    ]


def test_key_ratios_differ_only_when_both_tolerances_are_exceeded(run):
    reconciled_df = run(
        statements.reconcile_key_ratios,
        analysis=make_records(
            "company_id year roe debt_to_equity interest_cover asset_turnover",
            (9, 2024, 26.25, 0.6, 3, 0.07),
        ),
        profitandloss=make_records(
            "company_id year net_profit profit_before_tax interest sales",
            (9, 2024, 2, 3, 0, 1),
        ),
        balancesheet=make_records(
            "company_id year equity_capital borrowings total_assets",
            (9, 2024, 8, 4, 16),
        ),
    )
    assert values(reconciled_df, "ratio", "derived", "outcome") == [
        ("asset_turnover", 0.0625, "agrees"),
        ("debt_to_equity", 0.5, "differs"),
        ("interest_cover", None, "unchecked"),
        ("roce", 25.0, "fillable"),
        ("roe", 25.0, "agrees"),
    ]


def test_risk_profile_uses_only_returns_between_consecutive_trading_days(run):
    closes = {1: (100, 200, 100), 2: (10, 10, 10), 9: (8, 0, 6)}
    rows = [
        (company_id, day(1, 1 + 3 * i), close)
        for company_id in closes
        for i, close in enumerate(closes[company_id])
    ]
    price_records = make_records("company_id price_date adjusted_close", *rows)
    assert values(run(prices.stock_risk_profile, stock_prices=price_records)) == [
        (1, 2, pytest.approx(1.5 * 126**0.5 * 100), pytest.approx(2.0), 50.0),
        (2, 2, 0.0, 0.0, 0.0),
        (9, 0, None, None, 25.0),
    ]


def test_backtest_uses_only_rows_created_before_quarter_start(run):
    before_quarter = datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC)
    quarter_start = datetime(2024, 1, 1, tzinfo=UTC)
    closes = (
        (1, day(1, 2), 10),
        (1, day(3, 31), 15),
        (2, day(2, 1), 4),
        (2, day(2, 2), 3),
        (1, day(4, 1), 9),
    )
    backtest_df = run(
        backtest_screens,
        analysis=make_records(
            "company_id year roe created_at",
            (1, 2022, 5, before_quarter),
            (1, 2023, 7, quarter_start),
        ),
        stock_prices=make_records(
            "company_id price_date adjusted_close",
            *closes,
            (9, day(1, 1), 1),
            (9, day(1, 2), 9)
        ),
    )
    assert values(backtest_df) == [
        ("screen_top_roe", day(1, 1), 1, 5.0, 50.0, 12.5),
        ("screen_top_roe", day(4, 1), 1, 7.0, None, None),
    ]


INCOMING_PRICES = make_records(
    "company_id price_date open_price high_price low_price close_price volume created_at",
    (1, day(2, 28, 2023), 1, 50, 1, 2, 1, datetime(2024, 3, 7, 23, 59, tzinfo=UTC)),
    (1, day(2, 1), None, 9, 4, 5, None, datetime(2024, 3, 7, tzinfo=UTC)),
    (1, day(2, 29), 6, 7, 8, None, 3, datetime(2024, 3, 7, tzinfo=UTC)),
    (1, day(2, 29), 9, 8, 2, 3, 7, datetime(2024, 3, 8, tzinfo=UTC)),
    (9, None, 1, 1, 1, 1, 1, datetime(2024, 3, 8, tzinfo=UTC)),
)


def test_stream_monthly_bars(run):
    assert values(run(stream_monthly_bars, stock_prices=INCOMING_PRICES)) == [
        (1, day(2, 1, 2023), 1.0, 50.0, 1.0, 2.0, 1, 1),
        (1, day(2, 1), None, 9.0, 4.0, None, 3, 2),
    ]


def test_stream_year_ranges(run):
    ranges_df = run(stream_year_ranges, stock_prices=INCOMING_PRICES)
    assert values(ranges_df) == [(1, day(2, 29), day(3, 1, 2023), None, 9.0, 4.0, 2)]


def test_stream_price_quality(run):
    assert values(run(stream_price_quality, stock_prices=INCOMING_PRICES)) == [
        (day(3, 7), 3, 0, 1, 0, 0, 2),
        (day(3, 8), 2, 1, 0, 1, 1, 1),
    ]


def test_reports_unknown_tickers(run):
    rows = [
        *sheet(
            "stock_prices",
            "p.csv",
            ["Ticker"],
            ["new.ns"],
            ["NEW"],
            ["z"],
            ["lost"],
            [""],
        ),
        *sheet("cashflow", "c.xlsx", ["NSE ticker", "FY24"], ["New", "1"]),
        *sheet("companies", "m.xlsx", ["Ticker"], ["NEW"], ["UNUSED"]),
    ]
    unknown_df = run(diagnostics.unknown_tickers, sheet_rows=rows)
    assert values(unknown_df, "ticker", "sheet_rows", "files", "announced") == [
        ("LOST", 1, 1, False),
        ("NEW", 3, 2, True),
    ]


def test_reports_misspelled_and_shadowed_headers(run):
    rows = [
        *sheet(
            "stock_prices",
            "p.csv",
            ["Ticker", "Close", "close_price", "ADJ-CLOSE", "Note", None],
            [],
            [],
        ),
        *sheet("stock_prices", "q.csv", ["close_price", "Note", "Note"], []),
        *sheet("profitandloss", "s.xlsx", ["Ticker", "metric", "FY24", "2023-24"], []),
    ]
    assert values(run(diagnostics.unrecognized_headers, sheet_rows=rows)) == [
        ("profitandloss", "2023-24", "shadowed", 1, 1, "2024"),
        ("profitandloss", "metric", "unknown", 1, 1, "Metric"),
        ("stock_prices", "ADJ-CLOSE", "unknown", 1, 2, "adjusted_close"),
        ("stock_prices", "Note", "unknown", 2, 3, None),
        ("stock_prices", "close_price", "shadowed", 1, 2, "close_price"),
    ]
