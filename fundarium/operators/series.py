"""Per-company aggregations of annual and daily time series, shared by several jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.functions.dates import year_earlier
from fundarium.operators.dedup import deduplicate_by_period


def compute_growth_spans(
    annual_rows: DataFrame, measure: str, min_years: int = 3
) -> DataFrame:
    """Return each company's first and last year with a positive ``measure``, and the values in those years.

    Companies with fewer than ``min_years`` positive years are excluded.
    """
    positive_rows = deduplicate_by_period(annual_rows, "year", measure).filter(
        F.col(measure) > 0
    )
    spans = positive_rows.groupBy("company_id").agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.count("*").alias("year_count"),
        F.min_by(measure, "year").alias(f"start_{measure}"),
        F.max_by(measure, "year").alias(f"end_{measure}"),
    )
    return spans.filter(F.col("year_count") >= min_years)


def cagr_pct(measure: str, period_basis: str = "reported") -> Column:
    """Return the compound annual growth rate, in percent, for a row from ``compute_growth_spans``.

    ``period_basis`` is 'reported' to count only years with data, which overstates growth across
    gaps, or 'elapsed' to count calendar years.
    """
    periods = {
        "reported": F.col("year_count") - 1,
        "elapsed": F.col("end_year").cast("bigint") - F.col("start_year"),
    }
    ratio = F.col(f"end_{measure}") / F.col(f"start_{measure}")
    return (F.pow(ratio, F.try_divide(F.lit(1.0), periods[period_basis])) - 1) * 100


def compute_recent_average(
    annual_rows: DataFrame, measure: str, output_col: str, years: int = 3
) -> DataFrame:
    """Average each company's ``measure`` over the last ``years`` years of the whole table.

    ``data_years`` is the number of those years with a non-null value.
    """
    latest_year = annual_rows.select(F.max("year")).scalar()
    recent_rows = deduplicate_by_period(
        annual_rows.filter(F.col("year") > latest_year - years), "year", measure
    )
    non_null_rows = recent_rows.filter(F.col(measure).isNotNull())
    return non_null_rows.groupBy("company_id").agg(
        F.avg(measure).alias(output_col), F.count("*").alias("data_years")
    )


def compute_trailing_year_ranges(prices: DataFrame) -> DataFrame:
    """Return each company's latest close and its 52-week high and low as of that date.

    Prices are deduplicated first, so each company's window partition has at most one row per day.
    """
    latest_date = F.max("price_date").over(Window.partitionBy("company_id"))
    daily_prices = deduplicate_by_period(
        prices, "price_date", "high_price", "low_price", "close_price"
    )
    daily_prices = daily_prices.withColumn("latest", latest_date).filter(
        F.col("price_date") >= year_earlier("latest")
    )
    return daily_prices.groupBy("company_id").agg(
        F.max("price_date").alias("as_of_date"),
        year_earlier(F.max("price_date")).alias("window_start"),
        F.max_by("close_price", "price_date").alias("close_price"),
        F.max("high_price").alias("high_52w"),
        F.min("low_price").alias("low_52w"),
        F.count("*").alias("trading_days"),
    )
