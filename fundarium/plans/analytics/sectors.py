"""Comparisons between and within sectors.

Sectors can be heavily skewed, with one holding a large share of all companies. Sector totals are therefore
aggregated and joined back, and windows run over a whole sector only after it is reduced to a few rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.joins import join_lookup
from fundarium.operators.ranking import top_k_with_ties
from fundarium.plans.listed import get_latest_measures, join_company_details
from fundarium.schema import RATINGS
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables


def _share_pct(value_col: str, of_each: str) -> Column:
    return (
        100 * F.col(value_col) / F.sum(value_col).over(Window.partitionBy(of_each))
    ).alias("share_pct")


def sector_revenue_leaders(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Return each sector's top ``k`` companies by latest sales, including ties, with their share of sector sales."""
    latest_sales = get_latest_measures(
        open_tables(spark, source), "profitandloss", "sales"
    ).filter("sales > 0")
    totals = latest_sales.groupBy("sector_name").agg(
        F.sum("sales").alias("sector_sales")
    )
    leaders = top_k_with_ties(
        latest_sales, "sales", k, "sector_rank", within=["sector_name"]
    )
    share = (100 * F.col("sales") / F.col("sector_sales")).alias("share_pct")
    with_totals = join_lookup(leaders, totals, ["sector_name"])
    return with_totals.select(
        "sector_name", "sector_rank", "company_id", "ticker", "year", "sales", share
    )


def sector_revenue_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by sector and fiscal year, with each sector's share of annual sales and year-over-year growth."""
    tables = open_tables(spark, source)
    sales = join_company_details(
        deduplicate_by_period(tables["profitandloss"], "year", "sales").filter(
            "sales > 0"
        ),
        tables,
    )
    totals = sales.groupBy("sector_name", "year").agg(
        F.count("*").alias("company_count"),
        F.sum("sales").alias("total_sales"),
    )
    year_window = Window.partitionBy("sector_name").orderBy("year")
    prior_sales = F.when(
        F.lag("year").over(year_window) + 1 == F.col("year"),
        F.lag("total_sales").over(year_window),
    )
    growth = ((F.col("total_sales") / prior_sales - 1) * 100).alias("growth_pct")
    return totals.select("*", _share_pct("total_sales", of_each="year"), growth)


def analyst_rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of latest ratings per sector. Values outside the five known ratings map to 'UNRATED'."""
    latest = get_latest_measures(
        open_tables(spark, source), "analysis", "analyst_rating"
    )
    raw_rating = F.col("analyst_rating")
    rating = (
        F.when(raw_rating.isin(*RATINGS), raw_rating)
        .otherwise("UNRATED")
        .alias("rating")
    )
    counts = latest.groupBy("sector_name", rating).agg(
        F.count("*").alias("company_count")
    )
    return counts.select("*", _share_pct("company_count", of_each="sector_name"))


def dividend_vs_earnings_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each company's latest dividend yield with its earnings yield and the sector averages of both."""
    latest = get_latest_measures(
        open_tables(spark, source),
        "financial_ratios",
        "dividend_yield",
        "earnings_yield",
    )
    dividend = F.col("dividend_yield")
    earnings = F.col("earnings_yield")
    yields = latest.filter(dividend.isNotNull() & earnings.isNotNull())
    sector_means = yields.groupBy("sector_name").agg(
        F.avg(dividend).alias("sector_dividend_yield"),
        F.avg(earnings).alias("sector_earnings_yield"),
    )
    company_yields = yields.select(
        "company_id", "ticker", "sector_name", "year", dividend, earnings
    )
    compared = company_yields.withColumns(
        {"yield_gap": earnings - dividend, "covered": earnings >= dividend}
    )
    # Materialize the means so Spark knows their size and broadcasts them, avoiding a shuffle by sector.
    return join_lookup(compared, Scratch(spark).keep(sector_means), ["sector_name"])


def approx_valuation_quartiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate P/E ratio quartiles per sector and year using mergeable sketches.

    Each quartile is an actual value from the group, with a relative rank error of at most ``1 / accuracy``.
    """
    tables = open_tables(spark, source)
    pe_ratios = deduplicate_by_period(
        tables["financial_ratios"], "year", "pe_ratio"
    ).filter("pe_ratio > 0")
    quartiles = F.percentile_approx("pe_ratio", [0.25, 0.5, 0.75], accuracy)
    quartile_cols = [
        quartiles[i].alias(name)
        for i, name in enumerate(("pe_q1", "pe_median", "pe_q3"))
    ]
    by_sector_year = join_company_details(pe_ratios, tables).groupBy(
        "sector_name", "year"
    )
    return by_sector_year.agg(F.count("*").alias("company_count"), *quartile_cols)
