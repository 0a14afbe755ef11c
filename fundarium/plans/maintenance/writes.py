"""Smoke test that a table location handles appends and overwrites correctly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import union_all
from fundarium.schema import STOCK_PRICES
from fundarium.sources.scratch import Scratch, new_scratch_path
from fundarium.sources.warehouse import Source, Warehouse, open_tables


def rehearse_table_writes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cut: date = date(2024, 1, 1),
) -> DataFrame:
    """Rebuild the price table in four writes and return summary statistics read back after each.

    The writes append the rows dated before ``cut``, append the rest, overwrite the table with an empty
    DataFrame (which must be a no-op), and overwrite it with its own rows that have a close price.
    """
    table_name = STOCK_PRICES.name
    prices_df = open_tables(spark, source)[table_name]
    target = Warehouse(spark, out_dir or new_scratch_path(spark, "tables"))
    is_before_cutoff = F.col("price_date") < cut
    result_scratch = Scratch(spark)

    def write_and_summarize(
        write_no: int, df: DataFrame, replace: bool = False
    ) -> DataFrame:
        inserted_count = target.save(table_name, df, replace)
        summary_df = target.or_empty(table_name).select(
            F.lit(write_no).alias("write_no"),
            F.lit(inserted_count).cast("bigint").alias("rows_inserted"),
            F.count("*").alias("table_rows"),
            F.sum("volume").alias("total_volume"),
            F.max("price_date").alias("latest_date"),
        )
        return result_scratch.keep(summary_df)

    return union_all(
        [
            write_and_summarize(1, prices_df.filter(is_before_cutoff)),
            write_and_summarize(
                2, prices_df.filter(~is_before_cutoff | F.isnull("price_date"))
            ),
            write_and_summarize(3, prices_df.limit(0), replace=True),
            write_and_summarize(
                4,
                target.or_empty(table_name).filter("close_price IS NOT NULL"),
                replace=True,
            ),
        ]
    )
