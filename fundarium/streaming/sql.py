"""DuckDB reference queries for the expected final output of the streaming jobs."""

from fundarium.plans.quality.sql import INCONSISTENT_OHLC_CONDITION
from fundarium.plans.sql import deduplicate_by_period

MONTHLY_BARS = f"""
SELECT company_id, date_trunc('month', price_date)::DATE AS month_start,
    first(open_price ORDER BY price_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY price_date) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS trading_days
FROM {deduplicate_by_period("stock_prices", "price_date")} GROUP BY ALL"""

DAILY_PRICE_QUALITY = f"""
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS price_rows,
    count(*) FILTER ({INCONSISTENT_OHLC_CONDITION}) AS order_failures,
    count(*) FILTER (close_price IS NULL) AS null_closes, count(*) FILTER (price_date IS NULL) AS null_dates,
    count(*) FILTER (company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)) AS orphan_rows,
    count(*) FILTER ((created_at AT TIME ZONE 'UTC')::DATE - price_date > 7) AS late_rows
FROM stock_prices GROUP BY 1"""
