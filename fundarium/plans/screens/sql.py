"""DuckDB SQL reference implementations of the standard screens."""

from fundarium.plans.analytics.sql import (
    RECENT_PAYOUT_AVERAGE,
    REVENUE_GROWTH_SPANS,
    TRAILING_YEAR_RANGE,
)
from fundarium.plans.sql import (
    select_latest_period,
    join_company_dimension,
    round_sql,
    deduplicate_by_period,
    union_all,
)

_COMPANY_COLUMNS = "company_id, company_name, ticker, sector_name"


def _select_rounded(**measures: str) -> str:
    return ", ".join(
        f"{round_sql(measure)} AS {name}" for name, measure in measures.items()
    )


def _select_rounded_means(**means: str) -> str:
    return ", ".join(
        f"{round_sql(mean, half=0.500001)} AS {name}" for name, mean in means.items()
    )


TOP_REVENUE = f"""
SELECT rank() OVER (ORDER BY sales DESC)::INT AS revenue_rank, {_COMPANY_COLUMNS}, year,
    {_select_rounded(sales_cr="sales", sales_billion_inr="sales / 10000")}
FROM {join_company_dimension(select_latest_period("profitandloss"))} WHERE sales IS NOT NULL QUALIFY revenue_rank <= 10"""

TOP_ROE = f"""
SELECT rank() OVER (ORDER BY roe DESC)::INT AS roe_rank, {_COMPANY_COLUMNS}, year, {_select_rounded(roe_pct="roe", roce_pct="roce")}
FROM {join_company_dimension(select_latest_period("analysis"))} WHERE roe IS NOT NULL ORDER BY roe_rank, ticker, company_id LIMIT 10"""

TOP_MARGIN = f"""
SELECT rank() OVER (ORDER BY opm_percent DESC)::INT AS opm_rank, {_COMPANY_COLUMNS}, year,
    {_select_rounded(opm_pct="opm_percent", sales_cr="sales", op_profit_cr="operating_profit")}
FROM {join_company_dimension(select_latest_period("profitandloss"))} WHERE opm_percent > 0 ORDER BY opm_rank, ticker, company_id LIMIT 10"""

SECTOR_PROFIT = f"""
SELECT sector_name, count(*) AS company_count, {_select_rounded_means(avg_net_profit_cr="avg(net_profit)")},
    {_select_rounded(total_net_profit_cr="sum(net_profit)")}, {_select_rounded_means(avg_opm_pct="avg(opm_percent)")},
    {_select_rounded(min_net_profit_cr="min(net_profit)", max_net_profit_cr="max(net_profit)")}
FROM {join_company_dimension(select_latest_period("profitandloss"))} WHERE net_profit IS NOT NULL GROUP BY sector_name"""

REVENUE_GROWTH = f"""
SELECT rank() OVER (ORDER BY {round_sql("cagr_pct")} DESC)::INT AS cagr_rank, {_COMPANY_COLUMNS}, start_year, end_year,
    {_select_rounded(sales_start_cr="start_sales", sales_end_cr="end_sales", revenue_cagr_pct="cagr_pct")}
FROM {join_company_dimension(f"({REVENUE_GROWTH_SPANS})")} ORDER BY cagr_rank, ticker, company_id LIMIT 10"""

EPS_LEADERS = f"""
SELECT rank() OVER (ORDER BY eps DESC)::INT AS eps_rank, {_COMPANY_COLUMNS}, year,
    {_select_rounded(eps_rs="eps", net_profit_cr="net_profit", sales_cr="sales")}
FROM {join_company_dimension(select_latest_period("profitandloss"))} WHERE eps > 0 ORDER BY eps_rank, ticker, company_id LIMIT 10"""

DEBT_HEAVY = f"""
SELECT rank() OVER (ORDER BY a.debt_to_equity DESC)::INT AS leverage_rank, {_COMPANY_COLUMNS}, year,
    {_select_rounded(debt_to_equity="a.debt_to_equity", total_borrowings_cr="borrowings")},
    {_select_rounded(net_worth_cr="equity_capital + ifnull(reserves, 0)", interest_cover_x="interest_cover")}
FROM {join_company_dimension(select_latest_period("analysis"))} a LEFT JOIN {deduplicate_by_period("balancesheet")} b USING (company_id, year)
WHERE a.debt_to_equity > 1 ORDER BY leverage_rank, ticker, company_id LIMIT 15"""

CASH_RICH = f"""
SELECT rank() OVER (ORDER BY cash_from_operating DESC)::INT AS cf_rank, {_COMPANY_COLUMNS}, year,
    {_select_rounded(operating_cf_cr="cash_from_operating", investing_cf_cr="cash_from_investing")},
    {_select_rounded(financing_cf_cr="cash_from_financing", net_cash_flow_cr="net_cash_flow", investments_cr="investments")}
FROM {join_company_dimension(select_latest_period("cashflow"))} c LEFT JOIN {deduplicate_by_period("balancesheet")} b USING (company_id, year)
WHERE cash_from_operating IS NOT NULL ORDER BY cf_rank, ticker, company_id LIMIT 10"""

RANGE_52_WEEKS = f"""
SELECT {_COMPANY_COLUMNS}, as_of_date, {_select_rounded(current_price="c", high_52w="h", low_52w="l")},
    {round_sql("(c - l) / (h - l) * 100", 1)} AS pct_of_52w_range,
    {_select_rounded(pct_from_52w_high="(c / nullif(h, 0) - 1) * 100", pct_from_52w_low="(c / nullif(l, 0) - 1) * 100")}
FROM (SELECT * RENAME (close_price AS c, high_52w AS h, low_52w AS l) FROM {join_company_dimension(f"({TRAILING_YEAR_RANGE})")})
WHERE c IS NOT NULL AND h > l ORDER BY pct_from_52w_high, ticker, company_id LIMIT 20"""

DIVIDEND_LEADERS = f"""
SELECT rank() OVER (ORDER BY dividend_yield DESC NULLS LAST)::INT AS div_rank, {_COMPANY_COLUMNS}, year,
    {_select_rounded(div_payout_pct="dividend_payout")}, {_select_rounded_means(avg_div_payout_3yr="a.avg_div_payout_3yr")},
    {round_sql("dividend_yield", 4)} AS div_yield_pct, {_select_rounded(eps_rs="eps", net_profit_cr="net_profit")}, data_years
FROM {join_company_dimension(select_latest_period("profitandloss"))} p
LEFT JOIN {deduplicate_by_period("financial_ratios")} r USING (company_id, year)
LEFT JOIN ({RECENT_PAYOUT_AVERAGE}) a USING (company_id)
WHERE dividend_payout > 0 ORDER BY div_yield_pct DESC NULLS LAST, div_payout_pct DESC, ticker, company_id LIMIT 10"""


def _select_headline_metric(
    screen: str, query: str, headline_column: str, company_id: str = "company_id"
) -> str:
    return f"""SELECT '{screen}' AS screen, {company_id} AS company_id, sector_name, {headline_column} AS headline
        FROM ({query})"""


_ANNUAL_HEADLINE_METRICS = [
    _select_headline_metric("screen_top_revenue", TOP_REVENUE, "sales_cr"),
    _select_headline_metric("screen_top_roe", TOP_ROE, "roe_pct"),
    _select_headline_metric("screen_top_margin", TOP_MARGIN, "opm_pct"),
    _select_headline_metric(
        "screen_revenue_growth", REVENUE_GROWTH, "revenue_cagr_pct"
    ),
    _select_headline_metric("screen_eps_leaders", EPS_LEADERS, "eps_rs"),
    _select_headline_metric("screen_debt_heavy", DEBT_HEAVY, "debt_to_equity"),
    _select_headline_metric("screen_cash_rich", CASH_RICH, "operating_cf_cr"),
    _select_headline_metric(
        "screen_dividend_leaders", DIVIDEND_LEADERS, "div_yield_pct"
    ),
]

PUBLISHED_HEADLINE_METRICS = union_all(
    [
        *_ANNUAL_HEADLINE_METRICS,
        _select_headline_metric(
            "screen_sector_profit",
            SECTOR_PROFIT,
            "total_net_profit_cr",
            company_id="NULL",
        ),
        _select_headline_metric(
            "screen_52_week_range", RANGE_52_WEEKS, "pct_from_52w_high"
        ),
    ]
)

# Shadow each annual table with its snapshot as of the quarter start, so the screen queries run unchanged.
_POINT_IN_TIME_CTES = ", ".join(
    f"{table} AS (FROM main.{table} WHERE timezone('UTC', created_at) < q.quarter_start)"
    for table in (
        "profitandloss",
        "balancesheet",
        "cashflow",
        "analysis",
        "financial_ratios",
    )
)

BACKTESTED_PICKS = f"""
WITH returns AS (
    SELECT company_id, date_trunc('quarter', price_date)::DATE AS quarter_start, CASE WHEN count(*) > 1
        THEN (arg_max(adjusted_close, price_date) / arg_min(adjusted_close, price_date) - 1) * 100 END AS return_pct
    FROM {deduplicate_by_period("stock_prices", "price_date")} WHERE adjusted_close > 0 GROUP BY 1, 2),
market AS (
    SELECT quarter_start, avg(return_pct) AS market_pct FROM returns SEMI JOIN companies USING (company_id) GROUP BY 1),
picks AS (
    SELECT screen, quarter_start, company_id, headline
    FROM (SELECT DISTINCT quarter_start FROM returns) q, LATERAL (WITH {_POINT_IN_TIME_CTES} {union_all(_ANNUAL_HEADLINE_METRICS)}))
FROM picks LEFT JOIN returns USING (company_id, quarter_start) LEFT JOIN market USING (quarter_start)"""
