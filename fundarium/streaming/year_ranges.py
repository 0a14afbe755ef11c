"""Each company's latest close and 52-week high and low, updated incrementally as prices arrive.

Highs and lows expire as the window slides forward, so daily prices are retained in a table partitioned
by month. Each micro-batch appends its deduplicated daily rows and recomputes the affected companies,
reading only the months in their windows. Reprocessing a batch produces the same ranges.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.series import compute_trailing_year_ranges
from fundarium.schema import COMPANY_DATE_KEY, STOCK_PRICES
from fundarium.sources.scratch import Scratch, new_scratch_path
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Source, create_empty_df, open_tables
from fundarium.streaming.landing import replay
from fundarium.streaming.monthly_table import (
    MonthPartitionedTable,
    collect_distinct_months,
)

YEAR_RANGES_TABLE = "year_ranges"
_PRICE_COLUMNS = ("high_price", "low_price", "close_price")
_DAY_SCHEMA = "company_id bigint, price_date date, id bigint, " + ", ".join(
    f"{name} double" for name in _PRICE_COLUMNS
)
_RANGE_SCHEMA = (
    "company_id bigint, as_of_date date, window_start date, close_price double, "
    "high_52w double, low_52w double, trading_days bigint"
)


def read_current_ranges(store: TableStore) -> DataFrame:
    """Read the 52-week ranges as of the last micro-batch."""
    return (
        store.read(YEAR_RANGES_TABLE, _RANGE_SCHEMA)
        if YEAR_RANGES_TABLE in store
        else create_empty_df(store.spark, _RANGE_SCHEMA)
    )


def _get_window_months(affected_df: DataFrame, ranges_df: DataFrame) -> list[int]:
    """Return the months in the year ending at each affected company's latest price date, whether new or stored."""
    window_ends_df = affected_df.join(ranges_df, "company_id", "left").select(
        F.greatest("newest", "as_of_date").alias("end")
    )
    offsets_df = window_ends_df.distinct().withColumn(
        "step", F.explode(F.sequence(F.lit(-12), F.lit(0)))
    )
    return collect_distinct_months(
        offsets_df.select(F.add_months("end", "step").alias("day")), "day"
    )


def keep_year_ranges(prices: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a stream writer that updates the ranges returned by ``read_current_ranges(store)`` from ``prices``."""
    daily_table = MonthPartitionedTable(store, "price_days", "price_date", _DAY_SCHEMA)

    def update_ranges(batch_df: DataFrame, batch_id: int) -> None:
        store.recover()
        with Scratch(store.spark) as scratch:
            daily_df = scratch.keep(
                deduplicate_by_period(batch_df, "price_date", *_PRICE_COLUMNS)
            )
            ranges_df = read_current_ranges(store)
            daily_table.append(daily_df)
            affected_df = daily_df.groupBy("company_id").agg(
                F.max("price_date").alias("newest")
            )
            recent_df = daily_table.read(
                _get_window_months(affected_df, ranges_df)
            ).join(affected_df, "company_id", "left_semi")
            unchanged_df = ranges_df.join(affected_df, "company_id", "left_anti")
            store.replace(
                YEAR_RANGES_TABLE,
                unchanged_df.unionByName(compute_trailing_year_ranges(recent_df)),
            )

    return prices.writeStream.foreachBatch(update_ranges)


def stream_year_ranges(
    spark: SparkSession, source: Source, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the price history through the stream and return the final 52-week ranges."""
    store = TableStore(spark, out_dir or new_scratch_path(spark, "year-ranges"))
    prices = open_tables(spark, source)[STOCK_PRICES.name].select(
        "id", *COMPANY_DATE_KEY, *_PRICE_COLUMNS
    )
    replay(
        prices,
        "id",
        partial(keep_year_ranges, store=store),
        f"{store.root}/checkpoint",
        deliveries,
    )
    return read_current_ranges(store)
