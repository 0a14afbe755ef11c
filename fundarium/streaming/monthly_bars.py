"""Monthly OHLCV bars, updated whenever late data arrives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundarium.operators.dedup import drop_null_keys
from fundarium.schema import COMPANY_DATE_KEY, STOCK_PRICES
from fundarium.sources.scratch import Scratch, new_scratch_path
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Source, open_tables
from fundarium.streaming.landing import replay
from fundarium.streaming.monthly_table import (
    MonthPartitionedTable,
    collect_distinct_months,
)

_DAILY_COLUMNS = (
    "id",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
)


def get_bars_table(store: TableStore) -> MonthPartitionedTable:
    ddl = (
        "company_id bigint, month_start date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, trading_days bigint"
    )
    return MonthPartitionedTable(store, "monthly_bars", "month_start", ddl)


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Deduplicate streaming or batch ``prices`` and aggregate them into one bar per company and month.

    Each month's state has one slot per day, which keeps the row with the lowest ID. Deduplication and
    rollup are therefore a single aggregation: it supports partial aggregation before the shuffle, needs
    no watermark, and has fixed-size state per key regardless of how many rows a day receives.
    """
    day_struct = f"struct({', '.join(_DAILY_COLUMNS)})"
    day_slots = ", ".join(
        f"min(day) FILTER (WHERE day_no = {day_no})" for day_no in range(1, 32)
    )
    daily_df = drop_null_keys(prices, COMPANY_DATE_KEY).selectExpr(
        "company_id",
        "trunc(price_date, 'month') AS month_start",
        "day(price_date) AS day_no",
        f"{day_struct} AS day",
    )
    monthly_df = daily_df.groupBy("company_id", "month_start").agg(
        F.expr(f"array_compact(array({day_slots})) AS days")
    )
    return monthly_df.selectExpr(
        "company_id",
        "month_start",
        "element_at(days, 1).open_price AS open_price",
        "array_max(days.high_price) AS high_price",
        "array_min(days.low_price) AS low_price",
        "element_at(days, -1).close_price AS close_price",
        "reduce(days.volume, bigint(NULL), (total, shares) -> coalesce(total + shares, total, shares)) AS volume",
        "bigint(size(days)) AS trading_days",
    )


def keep_monthly_bars(prices: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a stream writer that upserts bars into ``get_bars_table(store)``, rewriting only the affected months."""
    table = get_bars_table(store)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        store.recover()
        with Scratch(store.spark) as scratch:
            updates_df = scratch.keep(updates_df)
            existing_df = table.read(collect_distinct_months(updates_df, "month_start"))
            table.replace_months(
                existing_df.join(
                    updates_df, ["company_id", "month_start"], "left_anti"
                ).unionByName(updates_df)
            )

    return (
        monthly_bars(prices).writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def stream_monthly_bars(
    spark: SparkSession, source: Source, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the price history through the stream and return the final monthly bars."""
    store = TableStore(spark, out_dir or new_scratch_path(spark, "monthly-bars"))
    prices = open_tables(spark, source)[STOCK_PRICES.name].select(
        *COMPANY_DATE_KEY, *_DAILY_COLUMNS
    )
    replay(
        prices,
        "id",
        partial(keep_monthly_bars, store=store),
        f"{store.root}/checkpoint",
        deliveries,
    )
    return get_bars_table(store).read()
