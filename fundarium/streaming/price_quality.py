"""Streaming data quality metrics: daily counts of inconsistent, incomplete, orphaned and late price rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundarium.functions.dates import utc_date
from fundarium.operators.joins import flag_key_exists
from fundarium.plans.quality.row_rules import has_inconsistent_ohlc
from fundarium.schema import COMPANIES, STOCK_PRICES
from fundarium.sources.scratch import new_scratch_path
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Source, open_tables
from fundarium.streaming.landing import replay

DAILY_COUNTS_TABLE = "price_quality"
_COUNT_COLUMNS = (
    "price_rows",
    "order_failures",
    "null_closes",
    "null_dates",
    "orphan_rows",
    "late_rows",
)
_SCHEMA = "arrival_date date, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)


def _count_quality_issues(
    prices: DataFrame, companies: DataFrame, late_after_days: int
) -> DataFrame:
    """Count issues per company and arrival date. Aggregating before the company lookup avoids join key skew."""
    arrival_date = utc_date("created_at")
    conditions = {
        "price_rows": F.lit(True),
        "order_failures": has_inconsistent_ohlc(),
        "null_closes": F.isnull("close_price"),
        "null_dates": F.isnull("price_date"),
        "late_rows": F.datediff(arrival_date, "price_date") > late_after_days,
    }
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts_df = prices.groupBy("company_id", arrival_date.alias("arrival_date")).agg(
        *count_exprs
    )
    counts_df = flag_key_exists(counts_df, companies, ["company_id"], "known")
    orphan_count = F.expr("if(company_id IS NULL OR known, 0, price_rows)")
    return counts_df.withColumn("orphan_rows", orphan_count).drop("company_id", "known")


def keep_price_quality(
    prices: DataFrame, companies: DataFrame, store: TableStore, late_after_days: int = 7
) -> DataStreamWriter:
    """Build a stream writer that merges each micro-batch's counts into a table with one row per arrival date.

    Spark reprocesses uncommitted batches after a restart, so the table records its last batch ID for idempotency.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.recover()
        if store.note(DAILY_COUNTS_TABLE) == f"batch {batch_id}":
            return
        counts_df = _count_quality_issues(batch_df, companies, late_after_days)
        if DAILY_COUNTS_TABLE in store:
            counts_df = counts_df.unionByName(store.read(DAILY_COUNTS_TABLE, _SCHEMA))
        totals_df = counts_df.groupBy("arrival_date").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        store.replace(DAILY_COUNTS_TABLE, totals_df, note=f"batch {batch_id}")

    return prices.writeStream.foreachBatch(merge_batch)


def stream_price_quality(
    spark: SparkSession, source: Source, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the price history through the stream and return the final daily counts."""
    store = TableStore(spark, out_dir or new_scratch_path(spark, "price-quality"))
    tables = open_tables(spark, source)
    build_writer = partial(
        keep_price_quality, companies=tables[COMPANIES.name], store=store
    )
    prices = tables[STOCK_PRICES.name].drop("volume", "adjusted_close", "updated_at")
    replay(prices, "id", build_writer, f"{store.root}/checkpoint", deliveries)
    return store.read(DAILY_COUNTS_TABLE, _SCHEMA)
