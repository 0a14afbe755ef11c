"""DuckDB SQL equivalents of the analytics jobs."""

from fundarium.plans.sql import (
    COMPANY_DIMENSION,
    select_latest_period,
    join_company_dimension,
    round_sql,
    deduplicate_by_period,
    union_all,
    subtract_one_year,
)
from fundarium.schema import ANNUAL_SPECS, TableSpec

_DEDUPLICATED_PRICES = deduplicate_by_period("stock_prices", "price_date")

LATEST_COMPANY_SNAPSHOT = f"""
SELECT company_id, ticker, company_name, sector_name, p.year AS pl_year, sales, net_profit,
    b.year AS bs_year, total_assets, a.year AS analysis_year, roe, price_date, close_price
FROM {COMPANY_DIMENSION}
LEFT JOIN {select_latest_period("profitandloss")} p USING (company_id)
LEFT JOIN {select_latest_period("balancesheet")} b USING (company_id)
LEFT JOIN {select_latest_period("analysis")} a USING (company_id)
LEFT JOIN {select_latest_period("stock_prices", "price_date")} s USING (company_id)"""

ALIGNED_STATEMENTS = f"""
SELECT company_id, year, sales, net_profit, total_assets, borrowings, cash_from_operating, roe, pe_ratio,
    list_count([b.id, c.id, a.id, r.id])::INT AS tables_matched
FROM {deduplicate_by_period("profitandloss")} p
LEFT JOIN {deduplicate_by_period("balancesheet")} b USING (company_id, year)
LEFT JOIN {deduplicate_by_period("cashflow")} c USING (company_id, year)
LEFT JOIN {deduplicate_by_period("analysis")} a USING (company_id, year)
LEFT JOIN {deduplicate_by_period("financial_ratios")} r USING (company_id, year)"""

REVENUE_GROWTH_SPANS = f"""
SELECT *, (pow(end_sales / start_sales, 1 / (year_count - 1)) - 1) * 100 AS cagr_pct,
    (pow(end_sales / start_sales, 1 / (end_year - start_year)) - 1) * 100 AS elapsed_cagr_pct
FROM (
    SELECT company_id, min(year) AS start_year, max(year) AS end_year, count(*) AS year_count,
        first(sales ORDER BY year) AS start_sales, last(sales ORDER BY year) AS end_sales
    FROM {deduplicate_by_period("profitandloss")} WHERE sales > 0 GROUP BY company_id HAVING count(*) >= 3)"""

RECENT_PAYOUT_AVERAGE = f"""
SELECT company_id, avg(dividend_payout) AS avg_div_payout_3yr, count(*) AS data_years
FROM {deduplicate_by_period("profitandloss")}
WHERE dividend_payout IS NOT NULL AND year >= (SELECT max(year) FROM profitandloss) - 2
GROUP BY company_id"""

FISCAL_YEAR_END_VALUATION = f"""
SELECT p.company_id, p.year, eps, price_date, close_price,
    CASE WHEN eps > 0 THEN close_price / eps END AS market_pe, pe_ratio AS stored_pe
FROM {deduplicate_by_period("profitandloss")} p
LEFT JOIN {deduplicate_by_period("financial_ratios")} r USING (company_id, year)
LEFT JOIN (SELECT * FROM {_DEDUPLICATED_PRICES} WHERE close_price > 0) d
    ON d.company_id = p.company_id
    AND price_date BETWEEN make_date(p.year - 1, 4, 1) AND make_date(p.year, 3, 31)
QUALIFY row_number() OVER (PARTITION BY p.company_id, p.year ORDER BY price_date DESC) = 1"""

FREE_CASH_FLOW_LEADERS = f"""
SELECT rank() OVER (ORDER BY free_cash_flow DESC)::INT AS fcf_rank, *
FROM (
    SELECT company_id, company_name, ticker, sector_name, year, cash_from_operating, cash_from_investing,
        {round_sql("cash_from_operating + cash_from_investing")} AS free_cash_flow
    FROM {join_company_dimension(select_latest_period("cashflow"))})
WHERE free_cash_flow IS NOT NULL ORDER BY free_cash_flow DESC, ticker, company_id LIMIT 10"""

CONSISTENT_PROFIT_GROWTH = f"""
WITH RECURSIVE years AS {deduplicate_by_period("profitandloss")},
streaks AS (
    SELECT company_id, year AS start_year, year AS end_year, net_profit AS start_profit, net_profit AS end_profit
    FROM {select_latest_period("profitandloss")}
    UNION ALL
    SELECT s.company_id, y.year, end_year, y.net_profit, end_profit
    FROM streaks s JOIN years y ON y.company_id = s.company_id AND y.year = s.start_year - 1
    WHERE y.net_profit > 0 AND y.net_profit < s.start_profit)
SELECT company_id, ticker, sector_name, start_year, end_year, end_year - start_year AS streak_years,
    start_profit, end_profit
FROM {join_company_dimension("streaks")} WHERE end_year - start_year >= 3
QUALIFY start_year = min(start_year) OVER (PARTITION BY company_id)"""

SECTOR_REVENUE_LEADERS = f"""
SELECT sector_name, rank() OVER (PARTITION BY sector_name ORDER BY sales DESC)::INT AS sector_rank,
    company_id, ticker, year, sales, 100 * sales / sum(sales) OVER (PARTITION BY sector_name) AS share_pct
FROM {join_company_dimension(select_latest_period("profitandloss"))} WHERE sales > 0 QUALIFY sector_rank <= 3"""

SECTOR_REVENUE_HEATMAP = f"""
WITH cells AS (
    SELECT sector_name, year, count(*) AS company_count, sum(sales) AS total_sales
    FROM {join_company_dimension(deduplicate_by_period("profitandloss"))} WHERE sales > 0 GROUP BY ALL)
SELECT c.*, 100 * c.total_sales / sum(c.total_sales) OVER (PARTITION BY c.year) AS share_pct,
    (c.total_sales / p.total_sales - 1) * 100 AS growth_pct
FROM cells c LEFT JOIN cells p ON p.sector_name IS NOT DISTINCT FROM c.sector_name AND p.year = c.year - 1"""

ANALYST_RATING_DISTRIBUTION = f"""
SELECT *, 100 * company_count / sum(company_count) OVER (PARTITION BY sector_name) AS share_pct
FROM (
    SELECT sector_name,
        if(analyst_rating IN ('STRONG BUY', 'BUY', 'HOLD', 'SELL', 'STRONG SELL'), analyst_rating, 'UNRATED') AS rating,
        count(*) AS company_count
    FROM {join_company_dimension(select_latest_period("analysis"))} GROUP BY ALL)"""

DIVIDEND_VS_EARNINGS_YIELD = f"""
SELECT company_id, ticker, sector_name, year, dividend_yield, earnings_yield,
    earnings_yield - dividend_yield AS yield_gap, earnings_yield >= dividend_yield AS covered,
    avg(dividend_yield) OVER sector AS sector_dividend_yield, avg(earnings_yield) OVER sector AS sector_earnings_yield
FROM {join_company_dimension(select_latest_period("financial_ratios"))} WHERE dividend_yield IS NOT NULL AND earnings_yield IS NOT NULL
WINDOW sector AS (PARTITION BY sector_name)"""

TRAILING_YEAR_RANGE = f"""
SELECT l.company_id, l.price_date AS as_of_date, {subtract_one_year("l.price_date")} AS window_start, l.close_price,
    max(d.high_price) AS high_52w, min(d.low_price) AS low_52w, count(*) AS trading_days
FROM {select_latest_period("stock_prices", "price_date")} l
JOIN {_DEDUPLICATED_PRICES} d ON d.company_id = l.company_id AND d.price_date >= {subtract_one_year("l.price_date")}
GROUP BY ALL"""

PRICE_TRENDS = f"""
SELECT company_id, price_date, close_price, (close_price / lag(close_price) OVER history - 1) * 100 AS return_pct,
    if(row_number() OVER history >= 50, avg(close_price) OVER (history ROWS 49 PRECEDING), NULL) AS avg_close_50,
    if(row_number() OVER history >= 200, avg(close_price) OVER (history ROWS 199 PRECEDING), NULL) AS avg_close_200
FROM {_DEDUPLICATED_PRICES} WHERE close_price > 0
WINDOW history AS (PARTITION BY company_id ORDER BY price_date)"""

PRICE_BREAKOUTS = f"""
WITH days AS (
    SELECT *, {subtract_one_year("price_date")} AS look_back, min(price_date) OVER (PARTITION BY company_id) AS first_date
    FROM {_DEDUPLICATED_PRICES}),
bounded AS (
    SELECT d.company_id, d.price_date, d.close_price,
        max(p.high_price) FILTER (p.high_price > 0) AS prior_high,
        min(p.low_price) FILTER (p.low_price > 0) AS prior_low
    FROM days d
    JOIN days p ON p.company_id = d.company_id AND p.price_date >= d.look_back AND p.price_date < d.price_date
    WHERE d.close_price > 0 AND d.first_date <= d.look_back GROUP BY ALL)
SELECT *, if(close_price > prior_high, 'HIGH', 'LOW') AS direction
FROM bounded WHERE close_price > prior_high OR close_price < prior_low"""

COMPANY_IDENTITY_GROUPS = """
WITH RECURSIVE codes AS (
    SELECT company_id, kind, code FROM companies UNPIVOT (code FOR kind IN (ticker, isin, bse_code, nse_code))
    WHERE code <> ''),
links AS (SELECT DISTINCT a.company_id AS here, b.company_id AS there FROM codes a JOIN codes b USING (kind, code)),
reach AS (
    SELECT company_id, company_id AS reached FROM companies
    UNION
    SELECT company_id, there FROM reach JOIN links ON here = reached)
SELECT company_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY company_id"""

RECONCILED_KEY_RATIOS = f"""
WITH figures AS (
    SELECT *, equity_capital + ifnull(reserves, 0) AS worth, profit_before_tax + interest AS earnings
    FROM {deduplicate_by_period("analysis")} LEFT JOIN {deduplicate_by_period("profitandloss")} USING (company_id, year)
    LEFT JOIN {deduplicate_by_period("balancesheet")} USING (company_id, year))
SELECT company_id, year, ratio, stored, derived, CASE
    WHEN derived IS NULL THEN 'unchecked' WHEN stored IS NULL THEN 'fillable'
    WHEN abs(stored - derived) > 0.01 AND abs(stored - derived) > 0.05 * abs(derived) THEN 'differs'
    ELSE 'agrees' END AS outcome
FROM figures, LATERAL (VALUES
    ('roe', roe, if(worth > 0, net_profit / worth * 100, NULL)),
    ('roce', roce, if(worth + borrowings > 0, earnings / (worth + borrowings) * 100, NULL)),
    ('debt_to_equity', debt_to_equity, if(worth > 0, borrowings / worth, NULL)),
    ('interest_cover', interest_cover, if(interest > 0, earnings / interest, NULL)),
    ('asset_turnover', asset_turnover, if(total_assets > 0, sales / total_assets, NULL))) r(ratio, stored, derived)"""

STOCK_RISK_PROFILES = f"""
WITH prices AS (
    SELECT company_id, adjusted_close AS price, dense_rank() OVER (ORDER BY price_date) AS day,
        max(adjusted_close) OVER (PARTITION BY company_id ORDER BY price_date) AS peak
    FROM {_DEDUPLICATED_PRICES} WHERE adjusted_close > 0),
returns AS (
    SELECT p.*, p.price / before.price - 1 AS own, avg(p.price / before.price - 1) OVER (PARTITION BY p.day) AS market
    FROM prices p LEFT JOIN prices before ON before.company_id = p.company_id AND before.day = p.day - 1)
SELECT company_id, count(own) AS return_days, stddev_samp(own) * sqrt(252) * 100 AS volatility_pct,
    covar_samp(own, market) / nullif(var_samp(market) FILTER (own IS NOT NULL), 0) AS beta,
    max((1 - price / peak) * 100) AS max_drawdown_pct
FROM returns GROUP BY company_id"""


def _versions(spec: TableSpec) -> str:
    tracked_columns = [column.name for column in spec.fields[2:]]
    change_exprs = ", ".join(
        f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
        for name in tracked_columns
    )
    window_clause = (
        "WINDOW w AS (PARTITION BY company_id, year ORDER BY created_at, id)"
    )
    return f"""
    SELECT '{spec.name}' AS table_name, company_id, year, (row_number() OVER w)::INT AS version_no, id,
        created_at AS valid_from, lead(created_at) OVER w AS valid_to, if(is_first, '', changes) AS changed_columns
    FROM (
        SELECT *, row_number() OVER w = 1 AS is_first, concat_ws(',', {change_exprs}) AS changes
        FROM (SELECT DISTINCT * FROM {spec.name} WHERE company_id IS NOT NULL AND year IS NOT NULL) {window_clause})
    WHERE is_first OR changes <> '' {window_clause}"""


RESTATEMENT_HISTORY = union_all(map(_versions, ANNUAL_SPECS))

SECTOR_PRICE_INDEX = f"""
WITH prices AS (FROM {deduplicate_by_period("stock_prices", "price_date")} WHERE adjusted_close > 0),
members AS (
    SELECT company_id, sector_id, market_cap, min(price_date) AS first_day, max(price_date) AS last_day,
        arg_max(adjusted_close, price_date) AS final_price
    FROM prices JOIN companies USING (company_id) SEMI JOIN sectors USING (sector_id)
    WHERE market_cap > 0 GROUP BY ALL),
valued AS (
    SELECT sector_id, m.price_date, m.price_date = p.price_date AS traded,
        market_cap * adjusted_close / final_price AS value,
        lag(value) OVER (PARTITION BY m.company_id ORDER BY m.price_date) AS value_before
    FROM (FROM members JOIN (SELECT DISTINCT price_date FROM prices) ON price_date BETWEEN first_day AND last_day) m
    ASOF JOIN prices p ON m.company_id = p.company_id AND m.price_date >= p.price_date)
SELECT sector_id, price_date, count(*) AS members, count(*) FILTER (traded) AS traded, sum(value) AS market_value,
    100 * product(ifnull(sum(value) FILTER (value_before IS NOT NULL) / sum(value_before), 1))
        OVER (PARTITION BY sector_id ORDER BY price_date) AS index_level
FROM valued GROUP BY sector_id, price_date"""
