"""Analytics over companies' annual financial statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.functions.dates import fiscal_year_of
from fundarium.functions.numbers import round_half_away
from fundarium.operators.dedup import (
    get_last_per_key,
    get_latest_records,
    deduplicate_by_period,
)
from fundarium.operators.joins import build_company_directory
from fundarium.operators.ranking import top_k
from fundarium.operators.series import (
    cagr_pct,
    compute_growth_spans,
    compute_recent_average,
)
from fundarium.plans.listed import (
    COMPANY_COLUMNS,
    ticker_sort_order,
    get_latest_measures,
    join_company_details,
)
from fundarium.schema import COMPANY_YEAR_KEY
from fundarium.sources.warehouse import Source, open_tables

_NET_WORTH = "(equity_capital + coalesce(reserves, 0))"
_EBIT = "(profit_before_tax + interest)"
# Ratio name -> (numerator, denominator, scale), used to derive the ratio from the statements.
_KEY_RATIOS = {
    "roe": ("net_profit", _NET_WORTH, 100),
    "roce": (_EBIT, f"({_NET_WORTH} + borrowings)", 100),
    "debt_to_equity": ("borrowings", _NET_WORTH, 1),
    "interest_cover": (_EBIT, "interest", 1),
    "asset_turnover": ("sales", "total_assets", 1),
}


def latest_company_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company with its sector and latest statements, ratios and price, whose periods may differ."""
    tables = open_tables(spark, source)
    latest_dfs = [
        get_latest_records(
            tables["profitandloss"], "year", "sales", "net_profit"
        ).withColumnRenamed("year", "pl_year"),
        get_latest_records(
            tables["balancesheet"], "year", "total_assets"
        ).withColumnRenamed("year", "bs_year"),
        get_latest_records(tables["analysis"], "year", "roe").withColumnRenamed(
            "year", "analysis_year"
        ),
        get_latest_records(tables["stock_prices"], "price_date", "close_price"),
    ]
    company_dim = build_company_directory(tables["companies"], tables["sectors"])
    snapshot = company_dim.select("company_id", "ticker", "company_name", "sector_name")
    for latest_df in latest_dfs:
        snapshot = snapshot.join(latest_df, "company_id", "left")
    return snapshot


def align_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each income statement to the same year's balance sheet, cash flow, ratios and valuation.

    ``tables_matched`` counts how many of those four tables have a row for the company and year.
    """
    tables = open_tables(spark, source)
    measures_by_table = {
        "balancesheet": ("total_assets", "borrowings"),
        "cashflow": ("cash_from_operating",),
        "analysis": ("roe",),
        "financial_ratios": ("pe_ratio",),
    }
    aligned = deduplicate_by_period(
        tables["profitandloss"], "year", "sales", "net_profit"
    ).drop("id")
    for table, measures in measures_by_table.items():
        table_df = (
            deduplicate_by_period(tables[table], "year", *measures)
            .drop("id")
            .withColumn(table, F.lit(1))
        )
        aligned = aligned.join(table_df, COMPANY_YEAR_KEY, "left")
    match_count = sum(F.coalesce(table, F.lit(0)) for table in measures_by_table)
    return aligned.withColumn("tables_matched", match_count).drop(*measures_by_table)


def reconcile_key_ratios(
    spark: SparkSession,
    source: Source,
    tolerance: float = 0.01,
    relative_tolerance: float = 0.05,
) -> DataFrame:
    """Compare each ``stored`` key ratio with the value ``derived`` from the statements, per company and year.

    The outcome is 'unchecked' if an input is null or the denominator is not positive, 'fillable' if only
    the stored value is null, 'differs' if the difference exceeds both tolerances, and 'agrees' otherwise.
    """
    tables = open_tables(spark, source)
    income_statements = deduplicate_by_period(
        tables["profitandloss"],
        "year",
        "sales",
        "interest",
        "profit_before_tax",
        "net_profit",
    )
    balance_sheets = deduplicate_by_period(
        tables["balancesheet"],
        "year",
        "equity_capital",
        "reserves",
        "borrowings",
        "total_assets",
    )
    financials = deduplicate_by_period(tables["analysis"], "year", *_KEY_RATIOS)
    financials = financials.join(income_statements, COMPANY_YEAR_KEY, "left").join(
        balance_sheets, COMPANY_YEAR_KEY, "left"
    )

    stack_args = ", ".join(
        f"'{ratio}', {ratio}, CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} * {scale} END"
        for ratio, (numerator, denominator, scale) in _KEY_RATIOS.items()
    )
    ratios = financials.selectExpr(
        *COMPANY_YEAR_KEY,
        f"stack({len(_KEY_RATIOS)}, {stack_args}) AS (ratio, stored, derived)",
    )
    stored = F.col("stored")
    derived = F.col("derived")
    exceeds_tolerance = F.abs(stored - derived) > F.greatest(
        F.lit(tolerance), relative_tolerance * F.abs(derived)
    )
    outcome = (
        F.when(derived.isNull(), "unchecked")
        .when(stored.isNull(), "fillable")
        .when(exceeds_tolerance, "differs")
    )
    return ratios.withColumn("outcome", outcome.otherwise("agrees"))


def revenue_growth_spans(
    spark: SparkSession, source: Source, min_years: int = 3
) -> DataFrame:
    """Return each company's first and last year of sales, with CAGR over reported and over elapsed years."""
    spans = compute_growth_spans(
        open_tables(spark, source)["profitandloss"], "sales", min_years
    )
    cagr_columns = {
        "cagr_pct": cagr_pct("sales"),
        "elapsed_cagr_pct": cagr_pct("sales", "elapsed"),
    }
    return spans.withColumns(cagr_columns)


def recent_payout_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's mean dividend payout over the table's three most recent fiscal years."""
    return compute_recent_average(
        open_tables(spark, source)["profitandloss"],
        "dividend_payout",
        "avg_div_payout_3yr",
    )


def fiscal_year_end_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the P/E ratio at each fiscal year's last closing price and return it with the stored P/E ratio.

    Every trading day belongs to exactly one fiscal year, which turns this as-of join into an equi-join.
    """
    tables = open_tables(spark, source)
    daily_prices = deduplicate_by_period(
        tables["stock_prices"], "price_date", "close_price"
    ).filter("close_price > 0")
    daily_prices = daily_prices.withColumn("year", fiscal_year_of("price_date"))
    year_end_prices = get_last_per_key(
        daily_prices, COMPANY_YEAR_KEY, "price_date", ["close_price"]
    )
    earnings = deduplicate_by_period(tables["profitandloss"], "year", "eps")
    ratios = deduplicate_by_period(tables["financial_ratios"], "year", "pe_ratio")
    joined = earnings.join(year_end_prices, COMPANY_YEAR_KEY, "left").join(
        ratios, COMPANY_YEAR_KEY, "left"
    )
    return joined.select(
        *COMPANY_YEAR_KEY,
        "eps",
        "price_date",
        "close_price",
        F.when(F.col("eps") > 0, F.col("close_price") / F.col("eps")).alias(
            "market_pe"
        ),
        F.col("pe_ratio").alias("stored_pe"),
    )


def free_cash_flow_leaders(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` companies by free cash flow (operating plus investing) in their latest year."""
    cash_flow_columns = ("cash_from_operating", "cash_from_investing")
    latest = get_latest_measures(
        open_tables(spark, source), "cashflow", *cash_flow_columns
    )
    with_fcf = latest.withColumn(
        "free_cash_flow", round_half_away(F.expr(" + ".join(cash_flow_columns)))
    )
    top_companies = top_k(
        with_fcf.filter("free_cash_flow IS NOT NULL"),
        "free_cash_flow",
        k,
        "fcf_rank",
        ticker_sort_order(),
    )
    return top_companies.select(
        "fcf_rank", *COMPANY_COLUMNS, "year", *cash_flow_columns, "free_cash_flow"
    )


def consistent_profit_growth(
    spark: SparkSession, source: Source, min_rises: int = 3
) -> DataFrame:
    """Return companies whose net profit increased in at least their last ``min_rises`` consecutive years.

    An increase only counts if the immediately preceding year has a positive profit. The current
    streak therefore starts in the company's latest year without such an increase.
    """
    tables = open_tables(spark, source)
    company_window = Window.partitionBy("company_id").orderBy("year")
    previous_profit = F.lag("net_profit").over(company_window)
    is_consecutive = F.lag("year").over(company_window) + 1 == F.col("year")
    profit_increased = (
        is_consecutive & (previous_profit > 0) & (previous_profit < F.col("net_profit"))
    )

    annual_profits = deduplicate_by_period(
        tables["profitandloss"], "year", "net_profit"
    )
    annual_profits = annual_profits.withColumn(
        "flat_year", F.when(profit_increased, None).otherwise(F.col("year"))
    )
    streaks = annual_profits.groupBy("company_id").agg(
        F.max("flat_year").alias("start_year"),
        F.max("year").alias("end_year"),
        (F.max("year") - F.max("flat_year")).alias("streak_years"),
        F.max_by("net_profit", "flat_year").alias("start_profit"),
        F.max_by("net_profit", "year").alias("end_profit"),
    )
    growing_companies = join_company_details(
        streaks.filter(F.col("streak_years") >= min_rises), tables
    )
    return growing_companies.select(
        "company_id", "ticker", "sector_name", *streaks.columns[1:]
    )
