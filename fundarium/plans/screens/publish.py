"""Publish the standard screens as result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import union_all
from fundarium.plans.screens import standard
from fundarium.session import parallel_map
from fundarium.sources.scratch import new_scratch_path
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Source, open_tables

# Result table -> (screen function, headline metric column).
SCREENS = {
    "screen_top_revenue": (standard.top_revenue, "sales_cr"),
    "screen_top_roe": (standard.top_roe, "roe_pct"),
    "screen_top_margin": (standard.top_margin, "opm_pct"),
    "screen_sector_profit": (standard.sector_profit, "total_net_profit_cr"),
    "screen_revenue_growth": (standard.revenue_growth, "revenue_cagr_pct"),
    "screen_eps_leaders": (standard.eps_leaders, "eps_rs"),
    "screen_debt_heavy": (standard.debt_heavy, "debt_to_equity"),
    "screen_cash_rich": (standard.cash_rich, "operating_cf_cr"),
    "screen_52_week_range": (standard.range_52_weeks, "pct_from_52w_high"),
    "screen_dividend_leaders": (standard.dividend_leaders, "div_yield_pct"),
}


def publish_screens(
    spark: SparkSession, source: Source, results_dir: str | None = None
) -> DataFrame:
    """Write each screen to its own table in ``results_dir`` and return the headline metric of every published row.

    The outputs are plain Parquet tables. Existing tables are replaced only if all ten screens succeed.
    """
    tables = open_tables(spark, source)
    result_store = TableStore(spark, results_dir or new_scratch_path(spark, "screens"))
    screen_dfs = dict(
        zip(
            SCREENS,
            parallel_map(spark, lambda name: SCREENS[name][0](spark, tables), SCREENS),
        )
    )
    result_store.recover()
    result_store.publish(
        *parallel_map(
            spark, lambda name: result_store.stage(name, screen_dfs[name]), screen_dfs
        )
    )

    published_df = union_all(
        result_store.read(name, screen_dfs[name].schema).withColumns(
            {"screen": F.lit(name), "headline": F.col(headline_column)}
        )
        for name, (_, headline_column) in SCREENS.items()
    )
    return published_df.select("screen", "company_id", "sector_name", "headline")
