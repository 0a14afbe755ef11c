"""Daily market-cap-weighted price index for each sector, chain-linked across membership changes.

A price is valid from its date until the day before the company's next price. Instead of forward-filling
each company, price intervals with the same sector and day range are summed first, and only the sums are
exploded into days. This adds no cost for thinly traded companies and avoids subtraction, so removing a
large company does not reduce the precision of the remaining small companies' value.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.joins import join_lookup
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables


def _build_price_intervals(prices: DataFrame) -> DataFrame:
    """Aggregate price intervals by sector, market day range, and whether they are a company's first or last."""
    day_window = Window.partitionBy("company_id").orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final_price = F.last("adjusted_close").over(full_window)
    next_day = F.lead("day").over(day_window)
    intervals = prices.select(
        "sector_id",
        F.col("day").alias("first_day"),
        F.coalesce(next_day - 1, "day").alias("last_day"),
        F.lag("day").over(day_window).isNull().alias("joins"),
        next_day.isNull().alias("leaves"),
        (F.col("market_cap") * F.col("adjusted_close") / final_price).alias("value"),
    )
    by_interval = intervals.groupBy(
        "sector_id", "first_day", "last_day", "joins", "leaves"
    )
    return by_interval.agg(
        F.count("*").alias("companies"), F.sum("value").alias("value")
    )


def _aggregate_sector_days(intervals: DataFrame) -> DataFrame:
    """Explode price intervals into daily member counts and market values per sector.

    ``stayed`` is the value of the companies that were also members on the previous market day, and
    ``staying`` is the value of those that are still members on the next.
    """

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    is_traded = F.col("day") == F.col("first_day")
    exploded = intervals.withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )
    return exploded.groupBy("sector_id", "day").agg(
        F.sum("companies").alias("members"),
        F.coalesce(sum_if("companies", is_traded), F.lit(0)).alias("traded"),
        F.sum("value").alias("market_value"),
        sum_if("value", ~(is_traded & F.col("joins"))).alias("stayed"),
        sum_if("value", ~F.col("leaves")).alias("staying"),
    )


def sector_price_index(
    spark: SparkSession, source: Source, base_level: float = 100.0
) -> DataFrame:
    """Compute each sector's member count, market value and index level for every market day on which it has members.

    Prices are the positive adjusted closes after deduplication, and market days are the dates with any price.
    A company with a positive market cap and a known sector is a member from its first price to its last.
    Its daily value is its market cap scaled by the ratio of its most recent price to its final price. The
    index starts at ``base_level`` and tracks the value of companies that are members on consecutive
    market days, so it does not jump when a company joins, leaves or does not trade.
    """
    tables = open_tables(spark, source)
    prices = deduplicate_by_period(
        tables["stock_prices"], "price_date", "adjusted_close"
    ).filter("adjusted_close > 0")
    prices = Scratch(spark).keep(prices.drop("id"))
    # Market days are bounded by the calendar, which also bounds every window partition in this job.
    calendar = prices.select("price_date").distinct()
    calendar = F.broadcast(
        calendar.withColumn("day", F.row_number().over(Window.orderBy("price_date")))
    )

    members = (
        tables["companies"]
        .filter("market_cap > 0")
        .select("company_id", "sector_id", "market_cap")
        .distinct()
    )
    members = join_lookup(
        members, tables["sectors"].select("sector_id"), ["sector_id"], "left_semi"
    )
    daily = _aggregate_sector_days(
        _build_price_intervals(
            prices.join(calendar, "price_date").join(members, "company_id")
        )
    )

    day_window = Window.partitionBy("sector_id").orderBy("day")
    daily = daily.withColumn(
        "factor",
        F.coalesce(
            F.try_divide("stayed", F.lag("staying").over(day_window)), F.lit(1.0)
        ),
    )
    level = base_level * F.product("factor").over(
        day_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed = daily.withColumn("index_level", level).join(calendar, "day")
    return indexed.select(
        "sector_id", "price_date", "members", "traded", "market_value", "index_level"
    )
