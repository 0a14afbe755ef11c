"""Check that every job expressible in SQL returns the same result as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundarium.plans import refresh
from fundarium.plans.analytics import (
    identity,
    prices,
    restatements,
    sector_index,
    sectors,
    statements,
)
from fundarium.plans.analytics import sql as analytics_sql
from fundarium.plans.cleaning import cells
from fundarium.plans.cleaning import sql as cleaning_sql
from fundarium.plans.loading import diagnostics, replay, retraction
from fundarium.plans.loading import jobs as loads
from fundarium.plans.loading import sql as loading_sql
from fundarium.plans.maintenance import (
    cascades,
    consolidation,
    integrity,
    merges,
    rebuild,
    withdrawals,
    writes,
)
from fundarium.plans.maintenance import sql as maintenance_sql
from fundarium.plans.quality import checks, report
from fundarium.plans.quality import sql as quality_sql
from fundarium.plans.screens import backtest, publish, standard
from fundarium.plans.screens import sql as screens_sql
from fundarium.streaming import monthly_bars, price_load, price_quality, year_ranges
from fundarium.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

JOBS = {
    cells.stripped_cells: cleaning_sql.STRIPPED_CELLS,
    cells.header_years: cleaning_sql.HEADER_YEARS,
    cells.tickers: cleaning_sql.TICKERS,
    cells.company_names: cleaning_sql.COMPANY_NAMES,
    cells.percentages: cleaning_sql.PERCENTAGES,
    cells.amounts: cleaning_sql.AMOUNTS,
    cells.note_texts: cleaning_sql.NOTE_TEXTS,
    cells.web_addresses: cleaning_sql.CLEANED_URLS,
    cells.price_dates: cleaning_sql.PRICE_DATES,
    cells.price_numbers: cleaning_sql.PRICE_NUMBERS,
    cells.unpivot_statements: cleaning_sql.STATEMENT_CELLS,
    loads.load_sectors: loading_sql.SECTOR_OUTCOMES,
    loads.load_companies: loading_sql.INSERTED_COMPANIES,
    loads.load_profit_loss: loading_sql.INSERTED_PROFIT_AND_LOSS,
    loads.load_balance_sheet: loading_sql.INSERTED_BALANCE_SHEETS,
    loads.load_cash_flow: loading_sql.INSERTED_CASH_FLOWS,
    loads.load_stock_prices: loading_sql.INSERTED_PRICES,
    loads.load_analysis: loading_sql.INSERTED_ANALYSIS,
    loads.load_financial_ratios: loading_sql.INSERTED_RATIOS,
    loads.load_filings: loading_sql.INSERTED_FILINGS,
    loads.load_pros_and_cons: loading_sql.INSERTED_NOTES,
    loads.load_prices_all_or_nothing: loading_sql.ALL_OR_NOTHING_AUDIT,
    diagnostics.explain_price_rows: loading_sql.PRICE_ROW_OUTCOMES,
    diagnostics.unknown_tickers: loading_sql.UNKNOWN_TICKERS,
    diagnostics.unrecognized_headers: loading_sql.UNRECOGNIZED_HEADERS,
    loads.load_full: loading_sql.FULL_LOAD_AUDIT,
    loads.report_load_audit: loading_sql.AUDIT_SUMMARY,
    loads.rehearse_restart: loading_sql.RESTART_RECONCILIATION,
    withdrawals.load_around_a_withdrawal: loading_sql.LOAD_DELETE_LOAD_COUNTS,
    replay.replay_after_late_companies: loading_sql.REPLAY_OUTCOMES,
    retraction.rehearse_retraction: loading_sql.COUNTS_AFTER_RETRACTION,
    checks.repeated_primary_keys: quality_sql.DUPLICATE_PRIMARY_KEYS,
    checks.repeated_company_years: quality_sql.DUPLICATE_COMPANY_YEARS,
    checks.orphan_rows: quality_sql.ORPHAN_ROWS,
    checks.unbalanced_sheets: quality_sql.UNBALANCED_SHEETS,
    checks.misstated_margins: quality_sql.MISSTATED_MARGINS,
    checks.non_positive_sales: quality_sql.NON_POSITIVE_SALES,
    checks.unreconciled_cash_flows: quality_sql.UNRECONCILED_CASH_FLOWS,
    checks.implausible_tax_rates: quality_sql.IMPLAUSIBLE_TAX_RATES,
    checks.negative_dividends: quality_sql.NEGATIVE_DIVIDENDS,
    checks.malformed_urls: quality_sql.MALFORMED_URLS,
    checks.contrary_eps: quality_sql.EPS_SIGN_MISMATCHES,
    checks.short_histories: quality_sql.SHORT_HISTORIES,
    checks.contradictory_prices: quality_sql.INCONSISTENT_OHLC_PRICES,
    checks.missing_values: quality_sql.MISSING_VALUES,
    checks.repeated_natural_keys: quality_sql.DUPLICATE_NATURAL_KEYS,
    checks.table_sizes: quality_sql.TABLE_SIZES,
    checks.company_quality_scorecard: quality_sql.COMPANY_SCORECARD,
    report.validate_all: quality_sql.ALL_FAILURES,
    report.report_validation: quality_sql.FAILURE_SUMMARY,
    report.rehearse_report_writes: quality_sql.URL_AND_PRICE_FAILURES,
    refresh.load_validate_publish: quality_sql.FAILURES_BEFORE_AND_AFTER,
    integrity.enforce_row_constraints: maintenance_sql.ROW_RULE_VIOLATIONS,
    integrity.enforce_keys: maintenance_sql.KEY_VIOLATIONS,
    integrity.first_price_rows: maintenance_sql.FIRST_PRICE_ROWS,
    integrity.assign_ids_and_stamps: maintenance_sql.NEW_IDS_AND_TIMESTAMPS,
    cascades.cascade_delete: maintenance_sql.COUNTS_AFTER_DELETE,
    cascades.cascade_rekey: maintenance_sql.REFERENCES_AFTER_REKEY,
    merges.update_companies: maintenance_sql.UPDATED_COMPANIES,
    merges.merge_price_corrections: maintenance_sql.MERGED_PRICES,
    merges.corrected_figures: maintenance_sql.CORRECTED_MEASURES,
    merges.rehearse_undoing: maintenance_sql.COUNTS_AFTER_UNDO,
    merges.merge_restated_profit_loss: maintenance_sql.MERGED_PROFIT_AND_LOSS,
    consolidation.merge_duplicate_companies: maintenance_sql.MERGED_COMPANY_ROWS,
    rebuild.rebuild_clean_tables: maintenance_sql.REBUILD_OUTCOMES,
    writes.rehearse_table_writes: maintenance_sql.TABLE_AFTER_EACH_WRITE,
    standard.top_revenue: screens_sql.TOP_REVENUE,
    standard.top_roe: screens_sql.TOP_ROE,
    standard.top_margin: screens_sql.TOP_MARGIN,
    standard.sector_profit: screens_sql.SECTOR_PROFIT,
    standard.revenue_growth: screens_sql.REVENUE_GROWTH,
    standard.eps_leaders: screens_sql.EPS_LEADERS,
    standard.debt_heavy: screens_sql.DEBT_HEAVY,
    standard.cash_rich: screens_sql.CASH_RICH,
    standard.range_52_weeks: screens_sql.RANGE_52_WEEKS,
    standard.dividend_leaders: screens_sql.DIVIDEND_LEADERS,
    publish.publish_screens: screens_sql.PUBLISHED_HEADLINE_METRICS,
    backtest.backtest_screens: screens_sql.BACKTESTED_PICKS,
    statements.reconcile_key_ratios: analytics_sql.RECONCILED_KEY_RATIOS,
    statements.latest_company_snapshot: analytics_sql.LATEST_COMPANY_SNAPSHOT,
    statements.align_statements: analytics_sql.ALIGNED_STATEMENTS,
    statements.revenue_growth_spans: analytics_sql.REVENUE_GROWTH_SPANS,
    statements.recent_payout_average: analytics_sql.RECENT_PAYOUT_AVERAGE,
    statements.fiscal_year_end_valuation: analytics_sql.FISCAL_YEAR_END_VALUATION,
    statements.free_cash_flow_leaders: analytics_sql.FREE_CASH_FLOW_LEADERS,
    statements.consistent_profit_growth: analytics_sql.CONSISTENT_PROFIT_GROWTH,
    sectors.sector_revenue_leaders: analytics_sql.SECTOR_REVENUE_LEADERS,
    sectors.sector_revenue_heatmap: analytics_sql.SECTOR_REVENUE_HEATMAP,
    sectors.analyst_rating_distribution: analytics_sql.ANALYST_RATING_DISTRIBUTION,
    sectors.dividend_vs_earnings_yield: analytics_sql.DIVIDEND_VS_EARNINGS_YIELD,
    prices.trailing_year_range: analytics_sql.TRAILING_YEAR_RANGE,
    prices.price_trends: analytics_sql.PRICE_TRENDS,
    prices.price_52_week_breakouts: analytics_sql.PRICE_BREAKOUTS,
    prices.stock_risk_profile: analytics_sql.STOCK_RISK_PROFILES,
    identity.company_identity_groups: analytics_sql.COMPANY_IDENTITY_GROUPS,
    restatements.restatement_history: analytics_sql.RESTATEMENT_HISTORY,
    sector_index.sector_price_index: analytics_sql.SECTOR_PRICE_INDEX,
    price_load.stream_price_load: loading_sql.INSERTED_PRICES,
    price_quality.stream_price_quality: streaming_sql.DAILY_PRICE_QUALITY,
    year_ranges.stream_year_ranges: analytics_sql.TRAILING_YEAR_RANGE,
    monthly_bars.stream_monthly_bars: streaming_sql.MONTHLY_BARS,
}

# Together, these jobs cover every cleaner, loader, rule and screen.
END_TO_END_JOBS = (
    loads.load_full,
    report.validate_all,
    publish.publish_screens,
    cells.unpivot_statements,
    prices.price_trends,
    backtest.backtest_screens,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir):
    """Run the selected comparisons in a thread pool, since a single job on tiny tables leaves most cores idle."""
    dataset_dirs = {"odd": odd_dir, "sample": sample_dir}

    def compare(job, tables):
        return assert_matches_sql(
            job(spark, dataset_dirs[tables]), JOBS[job], dataset_dirs[tables]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as executor:
        yield {
            item: executor.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "tables"),
    [*((job, "odd") for job in JOBS), *((job, "sample") for job in END_TO_END_JOBS)],
)
def test_job_matches_reference_sql(request, comparisons, job, tables):
    assert comparisons[request.node].result() > 0
