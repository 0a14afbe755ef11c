"""Daily price analytics.

Windows run only over deduplicated prices, so each company has at most one row per calendar day
regardless of how many it has in the source table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.functions.dates import year_earlier
from fundarium.operators.dedup import deduplicate_by_period, drop_null_keys
from fundarium.operators.partitioning import repartition_by_key
from fundarium.operators.series import compute_trailing_year_ranges
from fundarium.schema import COMPANY_DATE_KEY
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables

_TRADING_DAYS_PER_YEAR = 252


def trailing_year_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's latest close and its 52-week high and low as of that date."""
    return compute_trailing_year_ranges(open_tables(spark, source)["stock_prices"])


def price_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily returns and the 50-day and 200-day moving average close (null until there is enough history)."""
    prices = open_tables(spark, source)["stock_prices"]
    date_window = Window.partitionBy("company_id").orderBy("price_date")

    # A sliding frame recomputes its whole sum for every row. Building long sums from shorter ones
    # takes 19 terms per day instead of 250, and avoids subtraction, which would lose precision.
    def sum_lags(column: str, stride: int, num_terms: int) -> Column:
        return sum(
            (F.lag(column, stride * i).over(date_window) for i in range(1, num_terms)),
            F.col(column),
        )

    daily_prices = (
        deduplicate_by_period(prices, "price_date", "close_price")
        .filter("close_price > 0")
        .withColumn("sum_10", sum_lags("close_price", stride=1, num_terms=10))
        .withColumn("sum_50", sum_lags("sum_10", stride=10, num_terms=5))
    )
    return daily_prices.select(
        *COMPANY_DATE_KEY,
        "close_price",
        (
            (F.col("close_price") / F.lag("close_price").over(date_window) - 1) * 100
        ).alias("return_pct"),
        (F.col("sum_50") / 50).alias("avg_close_50"),
        (sum_lags("sum_50", stride=50, num_terms=4) / 200).alias("avg_close_200"),
    )


def price_52_week_breakouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a stock closed above its prior 52-week high or below its prior 52-week low.

    A day is eligible only once the company has a full year of history.
    """
    prices = open_tables(spark, source)["stock_prices"]
    deduplicated = deduplicate_by_period(
        prices, "price_date", "high_price", "low_price", "close_price"
    )
    # All windows below reuse this shuffle, so size its partitions for two rows per day.
    daily_prices = repartition_by_key(
        deduplicated, ["company_id"], 2 * prices.count()
    ).select(
        *COMPANY_DATE_KEY,
        "close_price",
        F.when(F.col("high_price") > 0, F.col("high_price")).alias("high"),
        F.when(F.col("low_price") > 0, F.col("low_price")).alias("low"),
        F.min("price_date").over(Window.partitionBy("company_id")).alias("first_date"),
    )

    # The lookback period is the end of the previous calendar year plus the start of the current one.
    # Each row is emitted twice: in its own year and, as history, in the next. A forward and a
    # backward running min/max then replace a 250-day sliding frame.
    exploded = daily_prices.withColumn("is_history", F.explode(F.lit([False, True])))
    is_history = F.col("is_history")
    exploded = exploded.withColumns(
        {
            "entry_year": F.year("price_date") + is_history.cast("int"),
            "month_day": F.month("price_date") * 100 + F.dayofmonth("price_date"),
        }
    )
    year_window = Window.partitionBy("company_id", "entry_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    current_year_window = year_window.orderBy("month_day")
    prior_year_window = year_window.orderBy(F.desc("month_day"), F.desc("is_history"))

    def aggregate_lookback(agg_func, price_col: str) -> tuple[Column, Column]:
        return (
            agg_func(F.when(~is_history, F.col(price_col))).over(current_year_window),
            agg_func(F.when(is_history, F.col(price_col))).over(prior_year_window),
        )

    with_bounds = exploded.withColumns(
        {
            "prior_high": F.greatest(*aggregate_lookback(F.max, "high")),
            "prior_low": F.least(*aggregate_lookback(F.min, "low")),
        }
    )
    close = F.col("close_price")
    eligible = with_bounds.filter(
        ~is_history & (close > 0) & (F.col("first_date") <= year_earlier("price_date"))
    )
    direction = F.when(close > F.col("prior_high"), "HIGH").when(
        close < F.col("prior_low"), "LOW"
    )
    labeled = eligible.select(
        *COMPANY_DATE_KEY,
        "close_price",
        "prior_high",
        "prior_low",
        direction.alias("direction"),
    )
    return labeled.filter("direction IS NOT NULL")


def stock_risk_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each stock's annualized volatility, beta and maximum drawdown from its positive adjusted closes.

    A market day is any date on which at least one stock has a price. A stock has a return only when it
    has prices on two consecutive market days. The market return is the mean of that day's stock returns.
    """
    prices = deduplicate_by_period(
        open_tables(spark, source)["stock_prices"], "price_date", "adjusted_close"
    )
    price = F.col("adjusted_close")
    date_window = Window.partitionBy("company_id").orderBy("price_date")
    returns = prices.filter(price > 0).select(
        *COMPANY_DATE_KEY,
        F.lag("price_date").over(date_window).alias("since"),
        (price / F.lag(price).over(date_window) - 1).alias("change"),
        ((1 - price / F.max(price).over(date_window)) * 100).alias("drawdown_pct"),
    )
    with Scratch(spark) as scratch:
        returns = scratch.keep(returns)
        # Market days are bounded by the calendar, so they are safe to sort in one task and to broadcast.
        calendar = returns.select("price_date").distinct()
        calendar = calendar.withColumn(
            "since", F.lag("price_date").over(Window.orderBy("price_date"))
        )
        market_returns = (
            returns.join(F.broadcast(calendar), calendar.columns)
            .groupBy(calendar.columns)
            .agg(F.avg("change").alias("market"))
        )

        stock_return = F.when(F.isnotnull("market"), F.col("change"))
        by_company = returns.join(
            F.broadcast(market_returns), calendar.columns, "left"
        ).groupBy("company_id")
        profiles = by_company.agg(
            F.count(stock_return).alias("return_days"),
            (F.stddev_samp(stock_return) * _TRADING_DAYS_PER_YEAR**0.5 * 100).alias(
                "volatility_pct"
            ),
            F.try_divide(
                F.covar_samp(stock_return, "market"), F.var_samp("market")
            ).alias("beta"),
            F.max("drawdown_pct").alias("max_drawdown_pct"),
        )
        return Scratch(spark).keep(profiles)


def _merged_estimate(sketch_col: str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate the distinct count.

    The estimate from a sketch that has never been merged depends on insertion order. Taking the
    union of the sketch with itself makes the result order-independent.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_price_coverage(
    spark: SparkSession, source: Source, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct companies and company-days with prices per month, per year and overall.

    A single scan builds monthly HyperLogLog sketches, which are merged for the longer periods. The
    default ``sketch_bits`` gives a standard error of 0.8%.
    """
    prices = drop_null_keys(
        open_tables(spark, source)["stock_prices"], COMPANY_DATE_KEY
    )
    monthly = prices.groupBy(
        F.year("price_date").alias("year"), F.month("price_date").alias("month")
    ).agg(
        F.count("*").alias("price_rows"),
        F.hll_sketch_agg("company_id", sketch_bits).alias("companies"),
        F.hll_sketch_agg(F.xxhash64(*COMPANY_DATE_KEY), sketch_bits).alias(
            "company_days"
        ),
    )
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("ALL"),
    )
    by_period = monthly.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(
        F.sum("price_rows").alias("price_rows"),
        _merged_estimate("companies").alias("approx_companies"),
        _merged_estimate("company_days").alias("approx_company_days"),
    )
