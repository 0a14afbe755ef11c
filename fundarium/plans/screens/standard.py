"""The ten standard screens.

Screens use each company's latest fiscal year and never fall back to an earlier one. Monetary amounts are in crore.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.functions.numbers import round_half_away, round_mean
from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.joins import join_lookup
from fundarium.operators.ranking import top_k, top_k_with_ties
from fundarium.operators.series import (
    cagr_pct,
    compute_growth_spans,
    compute_recent_average,
    compute_trailing_year_ranges,
)
from fundarium.plans.listed import (
    COMPANY_COLUMNS,
    ticker_sort_order,
    get_latest_measures,
    join_company_details,
    collect_top_companies,
)
from fundarium.schema import CASH_FLOW, COMPANY_YEAR_KEY
from fundarium.sources.warehouse import Source, open_tables

# Default top-k limits, and the debt-to-equity threshold above which a company is considered leveraged.
LEADERS, MOST_LEVERAGED = 10, 15
LEVERAGE_FLOOR = 1.0


def _round_measures(**measures: Column | str) -> list[Column]:
    return [round_half_away(measure).alias(name) for name, measure in measures.items()]


def top_revenue(
    spark: SparkSession,
    source: Source,
    k: int = LEADERS,
    crore_per_billion: float = 10_000,
) -> DataFrame:
    """Return the top ``k`` companies by sales, including ties.

    A billion rupees is 100 crore. The default divisor keeps ``sales_billion_inr`` on its historically
    published scale for backward compatibility; pass 100 for true billions.
    """
    latest_df = get_latest_measures(
        open_tables(spark, source), "profitandloss", "sales"
    ).filter("sales IS NOT NULL")
    top_df = top_k_with_ties(latest_df, "sales", k, "revenue_rank")
    sales_columns = _round_measures(
        sales_cr="sales", sales_billion_inr=F.col("sales") / crore_per_billion
    )
    return top_df.select(
        "revenue_rank", *COMPANY_COLUMNS, "year", *sales_columns
    ).orderBy("revenue_rank", *ticker_sort_order())


def top_roe(spark: SparkSession, source: Source, k: int = LEADERS) -> DataFrame:
    """Return the top ``k`` companies by return on equity."""
    latest_df = get_latest_measures(
        open_tables(spark, source), "analysis", "roe", "roce"
    ).filter("roe IS NOT NULL")
    top_df = top_k(latest_df, "roe", k, "roe_rank", ticker_sort_order())
    return top_df.select(
        "roe_rank",
        *COMPANY_COLUMNS,
        "year",
        *_round_measures(roe_pct="roe", roce_pct="roce"),
    )


def top_margin(spark: SparkSession, source: Source, k: int = LEADERS) -> DataFrame:
    """Return the top ``k`` companies by stored operating margin, considering only positive margins."""
    latest_df = get_latest_measures(
        open_tables(spark, source),
        "profitandloss",
        "opm_percent",
        "sales",
        "operating_profit",
    )
    top_df = top_k(
        latest_df.filter("opm_percent > 0"),
        "opm_percent",
        k,
        "opm_rank",
        ticker_sort_order(),
    )
    metric_columns = _round_measures(
        opm_pct="opm_percent", sales_cr="sales", op_profit_cr="operating_profit"
    )
    return top_df.select("opm_rank", *COMPANY_COLUMNS, "year", *metric_columns)


def sector_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate net profit and margin by sector, most profitable first. Companies with a null sector form one group."""
    latest_df = get_latest_measures(
        open_tables(spark, source), "profitandloss", "net_profit", "opm_percent"
    )
    reported_profit_df = latest_df.filter("net_profit IS NOT NULL")
    sector_stats_df = reported_profit_df.groupBy("sector_name").agg(
        F.count("*").alias("company_count"),
        round_mean(F.avg("net_profit")).alias("avg_net_profit_cr"),
        *_round_measures(total_net_profit_cr=F.sum("net_profit")),
        round_mean(F.avg("opm_percent")).alias("avg_opm_pct"),
        *_round_measures(
            min_net_profit_cr=F.min("net_profit"), max_net_profit_cr=F.max("net_profit")
        ),
    )
    return sector_stats_df.orderBy(F.desc("total_net_profit_cr"), "sector_name")


def revenue_growth(
    spark: SparkSession,
    source: Source,
    k: int = LEADERS,
    min_years: int = 3,
    periods: str = "reported",
) -> DataFrame:
    """Return the top ``k`` companies by sales CAGR across all their years with sales."""
    tables = open_tables(spark, source)
    spans_df = join_company_details(
        compute_growth_spans(tables["profitandloss"], "sales", min_years), tables
    )
    growth_df = spans_df.withColumn(
        "revenue_cagr_pct", round_half_away(cagr_pct("sales", periods))
    )
    top_df = top_k(growth_df, "revenue_cagr_pct", k, "cagr_rank", ticker_sort_order())
    sales_columns = _round_measures(
        sales_start_cr="start_sales", sales_end_cr="end_sales"
    )
    return top_df.select(
        "cagr_rank",
        *COMPANY_COLUMNS,
        "start_year",
        "end_year",
        *sales_columns,
        "revenue_cagr_pct",
    )


def eps_leaders(spark: SparkSession, source: Source, k: int = LEADERS) -> DataFrame:
    """Return the top ``k`` companies by earnings per share, considering only positive EPS."""
    latest_df = get_latest_measures(
        open_tables(spark, source), "profitandloss", "eps", "net_profit", "sales"
    )
    top_df = top_k(
        latest_df.filter("eps > 0"), "eps", k, "eps_rank", ticker_sort_order()
    )
    metric_columns = _round_measures(
        eps_rs="eps", net_profit_cr="net_profit", sales_cr="sales"
    )
    return top_df.select("eps_rank", *COMPANY_COLUMNS, "year", *metric_columns)


def debt_heavy(
    spark: SparkSession,
    source: Source,
    k: int = MOST_LEVERAGED,
    above: float = LEVERAGE_FLOOR,
) -> DataFrame:
    """Return the top ``k`` companies by debt-to-equity ``above`` a threshold, joined to that year's balance sheet."""
    tables = open_tables(spark, source)
    latest_df = get_latest_measures(
        tables, "analysis", "debt_to_equity", "interest_cover"
    )
    leveraged_df = latest_df.filter(F.col("debt_to_equity") > above)
    top_df, is_top_company = collect_top_companies(
        top_k(leveraged_df, "debt_to_equity", k, "leverage_rank", ticker_sort_order())
    )
    balance_sheets_df = deduplicate_by_period(
        tables["balancesheet"].filter(is_top_company),
        "year",
        "borrowings",
        "equity_capital",
        "reserves",
    )
    metric_columns = _round_measures(
        debt_to_equity="debt_to_equity",
        total_borrowings_cr="borrowings",
        net_worth_cr=F.col("equity_capital") + F.coalesce("reserves", F.lit(0.0)),
        interest_cover_x="interest_cover",
    )
    enriched_df = (
        top_df.join(F.broadcast(balance_sheets_df), COMPANY_YEAR_KEY, "left")
        .orderBy("leverage_rank", *ticker_sort_order())
        .limit(k)
    )
    return enriched_df.select(
        "leverage_rank", *COMPANY_COLUMNS, "year", *metric_columns
    )


def cash_rich(spark: SparkSession, source: Source, k: int = LEADERS) -> DataFrame:
    """Return the top ``k`` companies by operating cash flow, with that year's investments."""
    tables = open_tables(spark, source)
    latest_df = get_latest_measures(tables, "cashflow", *CASH_FLOW.measures).filter(
        "cash_from_operating IS NOT NULL"
    )
    top_df, is_top_company = collect_top_companies(
        top_k(latest_df, "cash_from_operating", k, "cf_rank", ticker_sort_order())
    )
    balance_sheets_df = deduplicate_by_period(
        tables["balancesheet"].filter(is_top_company), "year", "investments"
    )
    metric_columns = _round_measures(
        operating_cf_cr="cash_from_operating",
        investing_cf_cr="cash_from_investing",
        financing_cf_cr="cash_from_financing",
        net_cash_flow_cr="net_cash_flow",
        investments_cr="investments",
    )
    enriched_df = (
        top_df.join(F.broadcast(balance_sheets_df), COMPANY_YEAR_KEY, "left")
        .orderBy("cf_rank", *ticker_sort_order())
        .limit(k)
    )
    return enriched_df.select("cf_rank", *COMPANY_COLUMNS, "year", *metric_columns)


def range_52_weeks(
    spark: SparkSession, source: Source, k: int = 20, nearest_first: bool = False
) -> DataFrame:
    """Return the ``k`` stocks whose latest close is furthest below their 52-week high, or nearest if ``nearest_first``."""
    tables = open_tables(spark, source)
    close = F.col("close_price")
    high = F.col("high_52w")
    low = F.col("low_52w")
    valid_ranges_df = compute_trailing_year_ranges(tables["stock_prices"]).filter(
        close.isNotNull() & (high > low)
    )
    range_metrics_df = join_company_details(valid_ranges_df, tables).select(
        *COMPANY_COLUMNS,
        "as_of_date",
        *_round_measures(current_price=close, high_52w=high, low_52w=low),
        round_half_away((close - low) / (high - low) * 100, places=1).alias(
            "pct_of_52w_range"
        ),
        *_round_measures(
            pct_from_52w_high=(F.try_divide(close, high) - 1) * 100,
            pct_from_52w_low=(F.try_divide(close, low) - 1) * 100,
        ),
    )
    sort_direction = F.desc_nulls_last if nearest_first else F.asc_nulls_last
    return range_metrics_df.orderBy(
        sort_direction("pct_from_52w_high"), *ticker_sort_order()
    ).limit(k)


def _rank_by_exact_yield(top_df: DataFrame, payers_df: DataFrame, k: int) -> DataFrame:
    """Add ``div_rank`` to the top ``k + 1`` dividend payers.

    Rows are selected by rounded yield but ranked by exact yield. If rounded yields tie at the cutoff,
    payers outside the top ``k`` can therefore outrank some of those within it.
    """
    ranked_df = top_df.withColumn(
        "div_rank", F.rank().over(Window.orderBy(F.desc("dividend_yield")))
    )
    rounded_yields = [row.div_yield_pct for row in top_df.collect()]
    if (
        len(rounded_yields) <= k
        or rounded_yields[k] is None
        or rounded_yields[k] != rounded_yields[k - 1]
    ):
        return ranked_df

    is_tied_at_cutoff = F.col("div_yield_pct") == rounded_yields[k]
    cutoff_yields_df = top_df.filter(is_tied_at_cutoff).select(
        "div_yield_pct", F.col("dividend_yield").alias("listed")
    )
    higher_yields_df = payers_df.join(
        F.broadcast(cutoff_yields_df.distinct()), "div_yield_pct"
    ).filter("dividend_yield > listed")
    higher_yields_df = higher_yields_df.groupBy(
        F.col("listed").alias("dividend_yield")
    ).count()
    adjusted_rank = F.coalesce(
        F.col("count") + rounded_yields.index(rounded_yields[k]) + 1, "div_rank"
    ).cast("int")
    return join_lookup(
        ranked_df, F.broadcast(higher_yields_df), ["dividend_yield"]
    ).withColumn("div_rank", adjusted_rank)


def dividend_leaders(
    spark: SparkSession, source: Source, k: int = LEADERS
) -> DataFrame:
    """Return the top ``k`` dividend payers by yield, then payout, with their three-year average payout."""
    tables = open_tables(spark, source)
    latest_df = get_latest_measures(
        tables, "profitandloss", "dividend_payout", "eps", "net_profit"
    )
    payers_df = (
        latest_df.filter("dividend_payout > 0")
        .join(
            deduplicate_by_period(tables["financial_ratios"], "year", "dividend_yield"),
            COMPANY_YEAR_KEY,
            "left",
        )
        .withColumn("div_yield_pct", round_half_away("dividend_yield", places=4))
        .withColumn("div_payout_pct", round_half_away("dividend_payout"))
    )
    sort_order = [
        F.desc("div_yield_pct"),
        F.desc("div_payout_pct"),
        *ticker_sort_order(),
    ]
    top_df, is_top_company = collect_top_companies(
        payers_df.orderBy(sort_order).limit(k + 1)
    )
    avg_payout_df = compute_recent_average(
        tables["profitandloss"], "dividend_payout", "mean_payout"
    ).filter(is_top_company)
    ranked_df = _rank_by_exact_yield(top_df, payers_df, k).join(
        F.broadcast(avg_payout_df), "company_id", "left"
    )
    return (
        ranked_df.orderBy(sort_order)
        .limit(k)
        .select(
            "div_rank",
            *COMPANY_COLUMNS,
            "year",
            "div_payout_pct",
            round_mean("mean_payout").alias("avg_div_payout_3yr"),
            "div_yield_pct",
            *_round_measures(eps_rs="eps", net_profit_cr="net_profit"),
            "data_years",
        )
    )
