"""Quarterly backtest of the company screens on point-in-time data.

Each annual table is scanned once to compute validity intervals: the quarters in which a row was its
company's latest record. All screens share these intervals. Rankings are computed only for quarters in
which an interval starts or ends, and each task applies the top-k limit locally before the shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.functions.dates import utc_date
from fundarium.functions.numbers import round_half_away
from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.joins import union_all
from fundarium.operators.ranking import top_k_with_ties
from fundarium.operators.series import cagr_pct
from fundarium.operators.validity import (
    explode_by_step,
    compute_growth_intervals,
    is_valid_at,
    compute_latest_intervals,
    compute_canonical_intervals,
)
from fundarium.plans.listed import ticker_sort_order
from fundarium.plans.screens.standard import LEADERS, LEVERAGE_FLOOR, MOST_LEVERAGED
from fundarium.schema import COMPANY_YEAR_KEY
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, Tables, open_tables

_QUARTER_COLUMN = "quarter_start"
_WITH_TIES = "screen_top_revenue"
_LONGEST = "screen_debt_heavy"

# Screens that rank one stored metric from a company's latest year: table -> screen -> (metric, exclusive lower bound).
_LATEST_METRIC_SCREENS = {
    "profitandloss": {
        "screen_top_revenue": ("sales", None),
        "screen_top_margin": ("opm_percent", 0),
        "screen_eps_leaders": ("eps", 0),
    },
    "analysis": {
        "screen_top_roe": ("roe", None),
        "screen_debt_heavy": ("debt_to_equity", LEVERAGE_FLOOR),
    },
    "cashflow": {"screen_cash_rich": ("cash_from_operating", None)},
}


def _quarterly_returns(prices_df: DataFrame) -> DataFrame:
    """Compute the first-to-last price return per company and calendar quarter; null if the quarter has only one price."""
    daily_prices_df = deduplicate_by_period(
        prices_df, "price_date", "adjusted_close"
    ).filter("adjusted_close > 0")
    price_ratio = F.max_by("adjusted_close", "price_date") / F.min_by(
        "adjusted_close", "price_date"
    )
    by_quarter = daily_prices_df.groupBy(
        "company_id", F.trunc("price_date", "quarter").alias(_QUARTER_COLUMN)
    )
    return by_quarter.agg(
        F.when(F.count("*") > 1, (price_ratio - 1) * 100).alias("return_pct")
    )


def _quarter_index(day: date) -> int:
    """Return the sequential index of the calendar quarter containing ``day``."""
    return 4 * day.year + (day.month - 1) // 3


def _with_valid_from(df: DataFrame, quarter_indices: list[int]) -> DataFrame:
    """Set ``valid_from`` to the quarter after each row was ingested, dropping rows not yet available in the last quarter."""
    ingestion_date = utc_date("created_at")
    valid_from = F.greatest(
        4 * F.year(ingestion_date) + F.quarter(ingestion_date),
        F.lit(min(quarter_indices, default=0)),
    )
    return df.withColumn("valid_from", valid_from).filter(
        F.col("valid_from") <= max(quarter_indices, default=-1)
    )


def _get_metric_columns(table: str) -> list[str]:
    return [metric for metric, _ in _LATEST_METRIC_SCREENS[table].values()]


def _build_candidate(
    screen: str, metric: Column, headline: Column, tiebreaker: Column | None = None
) -> Column:
    """Build a candidate struct for a screen that ranks by ``metric``, then by an optional ``tiebreaker``."""
    secondary_metric = F.lit(None).cast("double") if tiebreaker is None else tiebreaker
    return F.named_struct(
        *map(
            F.lit,
            (
                "screen",
                screen,
                "figure",
                metric,
                "second",
                secondary_metric,
                "headline",
                headline,
            ),
        )
    )


def _explode_candidates(intervals_df: DataFrame, *candidates: Column) -> DataFrame:
    return intervals_df.select(
        "company_id",
        "valid_from",
        "valid_to",
        F.inline(F.array_compact(F.array(*candidates))),
    )


def _latest_metric_candidates(latest_df: DataFrame, table: str) -> DataFrame:
    def build_if_eligible(
        screen: str, metric: str, lower_bound: float | None
    ) -> Column:
        is_eligible = (
            F.isnotnull(metric) if lower_bound is None else F.col(metric) > lower_bound
        )
        return F.when(
            is_eligible,
            _build_candidate(screen, F.col(metric), round_half_away(metric)),
        )

    return _explode_candidates(
        latest_df,
        *(
            build_if_eligible(screen, *rule)
            for screen, rule in _LATEST_METRIC_SCREENS[table].items()
        ),
    )


def _dividend_candidates(
    latest_income_df: DataFrame, ratios_df: DataFrame
) -> DataFrame:
    """Split each dividend payer's interval at every new version of that year's yield. The yield is null before the first version."""
    yield_version = F.struct("valid_from", "valid_to", "dividend_yield")
    yield_history = compute_canonical_intervals(
        ratios_df, "year", "dividend_yield"
    ).groupBy(COMPANY_YEAR_KEY)
    yield_history = yield_history.agg(F.collect_list(yield_version).alias("yields"))
    payers_df = latest_income_df.filter("dividend_payout > 0").join(
        yield_history, COMPANY_YEAR_KEY, "left"
    )

    split_points = F.filter(
        "yields.valid_from",
        lambda step: is_valid_at(F.struct("valid_from", "valid_to"), step),
    )
    segment_starts = F.sort_array(
        F.array_union(F.array("valid_from"), F.coalesce(split_points, F.array()))
    )
    segments_df = payers_df.withColumn("starts", segment_starts).select(
        "*", F.posexplode("starts").alias("place", "start")
    )
    effective_version = F.get(
        F.filter("yields", lambda version: is_valid_at(version, F.col("start"))), 0
    )
    rounded_yield = round_half_away(effective_version["dividend_yield"], places=4)
    segment_end = F.coalesce(F.get("starts", F.col("place") + 1), "valid_to")
    segments_df = segments_df.withColumns(
        {"valid_from": F.col("start"), "valid_to": segment_end}
    )
    return _explode_candidates(
        segments_df,
        _build_candidate(
            "screen_dividend_leaders",
            rounded_yield,
            rounded_yield,
            round_half_away("dividend_payout"),
        ),
    )


def _entries(
    tables: Tables, quarter_indices: list[int], scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the candidates for all backtested screens, each with its validity interval in quarters."""
    for table in ("analysis", "cashflow"):
        yield _latest_metric_candidates(
            compute_latest_intervals(
                _with_valid_from(tables[table], quarter_indices),
                "year",
                *_get_metric_columns(table),
            ),
            table,
        )

    metric_columns = [*_get_metric_columns("profitandloss"), "dividend_payout"]
    income_df = scratch.keep(
        compute_canonical_intervals(
            _with_valid_from(tables["profitandloss"], quarter_indices),
            "year",
            *metric_columns,
        )
    )
    latest_income_df = scratch.keep(
        compute_latest_intervals(income_df, "year", *metric_columns)
    )
    yield _latest_metric_candidates(latest_income_df, "profitandloss")
    yield _dividend_candidates(
        latest_income_df, _with_valid_from(tables["financial_ratios"], quarter_indices)
    )

    growth_df = compute_growth_intervals(income_df, "sales").withColumn(
        "growth", round_half_away(cagr_pct("sales"))
    )
    yield _explode_candidates(
        growth_df,
        _build_candidate("screen_revenue_growth", F.col("growth"), F.col("growth")),
    )


def _select_quarterly_picks(
    candidates_df: DataFrame, quarters: list[date]
) -> DataFrame:
    """Select each screen's top companies per quarter. Consecutive quarters with unchanged candidates share one ranking."""
    boundaries_df = (
        candidates_df.select(F.explode(F.array("valid_from", "valid_to")))
        .dropna()
        .distinct()
    )
    change_points = sorted(step for (step,) in boundaries_df.collect())
    step_quarter_pairs = [
        (change_points[index - 1], start)
        for start in quarters
        if (index := bisect_right(change_points, _quarter_index(start)))
    ]
    exploded_df = explode_by_step(
        candidates_df, sorted({step for step, _ in step_quarter_pairs})
    )

    screen, position = F.col("screen"), F.col("place")
    rank_window = Window.partitionBy("screen", "step").orderBy(
        F.desc("figure"), F.desc("second"), *ticker_sort_order()
    )
    top_df = exploded_df.filter(screen != _WITH_TIES).withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_df = top_df.filter(position <= MOST_LEVERAGED).filter(
        (position <= LEADERS) | (screen == _LONGEST)
    )
    top_with_ties_df = top_k_with_ties(
        exploded_df.filter(screen == _WITH_TIES),
        "figure",
        LEADERS,
        "place",
        within=["step"],
    )

    quarter_lookup = F.array(
        *(F.struct(*map(F.lit, pair)) for pair in step_quarter_pairs)
    )
    quarter_lookup = candidates_df.sparkSession.tvf.inline(
        quarter_lookup.cast(f"array<struct<step: int, {_QUARTER_COLUMN}: date>>")
    )
    return (
        top_df.unionByName(top_with_ties_df)
        .join(quarter_lookup, "step")
        .select("screen", _QUARTER_COLUMN, "company_id", "headline")
    )


def backtest_screens(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company screen's picks at the start of every quarter with prices, and their subsequent returns.

    To avoid look-ahead bias, a screen uses only annual rows ingested before the quarter started (UTC),
    so later rows never change its picks. ``return_pct`` is the pick's return on adjusted closes within
    the quarter, and ``market_pct`` is the mean return across all listed companies.
    """
    tables = open_tables(spark, source)
    companies_df = tables["companies"].select("company_id", "ticker").distinct()
    result_scratch = Scratch(spark)
    returns_df = result_scratch.keep(_quarterly_returns(tables["stock_prices"]))
    # Safe to collect: there are at most four quarters per year of price history.
    quarters = [
        start for (start,) in returns_df.select(_QUARTER_COLUMN).distinct().collect()
    ]
    with Scratch(spark) as scratch:
        candidates_df = union_all(
            _entries(tables, list(map(_quarter_index, quarters)), scratch)
        )
        candidates_df = result_scratch.keep(
            candidates_df.join(companies_df, "company_id")
        )

    market_returns = returns_df.join(companies_df, "company_id", "left_semi").groupBy(
        _QUARTER_COLUMN
    )
    market_returns = market_returns.agg(F.avg("return_pct").alias("market_pct"))
    picks_df = _select_quarterly_picks(candidates_df, quarters)
    performance_df = picks_df.join(
        returns_df, ["company_id", _QUARTER_COLUMN], "left"
    ).join(market_returns, _QUARTER_COLUMN, "left")
    return performance_df.select(*picks_df.columns, "return_pct", "market_pct")
