"""Global row numbers and running totals without a single-partition sort.

Rows are split into ordered blocks. Each block is numbered independently and then
offset by the total of the preceding blocks.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.schema import TIMESTAMP_COLUMNS
from fundarium.sources.scratch import Scratch

# A 64-bit position is split into 16 bits within its block and 24 bits for each of the two levels that
# aggregate block totals. This bounds the size of every window, however the positions are distributed.
_BLOCK_BITS = 16
_SPAN_BITS = 24


def _with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
    within: Sequence[str],
) -> DataFrame:
    """Add ``output_column``: the exclusive prefix sum of ``weight``. ``_block`` must be monotonic in ``order_by``."""

    def sum_preceding(
        value: Column, partition_by: Sequence[str], *sort_columns: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*within, *partition_by)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    total, offset = F.col("_total"), F.col("_offset")
    blocks = df.groupBy(*within, "_block").agg(F.sum(weight).alias("_total"))
    blocks = blocks.withColumn("_span", F.shiftright("_block", _SPAN_BITS))
    spans = blocks.groupBy(*within, "_span").agg(F.sum(total).alias("_total"))

    spans = spans.select(
        *within, "_span", sum_preceding(total, [], "_span").alias("_offset")
    )
    blocks = blocks.withColumn(
        "_inside", sum_preceding(total, ["_span"], "_block")
    ).join(spans, [*within, "_span"], "left")
    blocks = blocks.select(
        *within, "_block", (offset + F.col("_inside")).alias("_offset")
    )
    df = df.withColumn(
        output_column, sum_preceding(weight, ["_block"], *order_by)
    ).join(blocks, [*within, "_block"], "left")
    return df.withColumn(output_column, offset + F.col(output_column)).drop(
        "_block", "_offset"
    )


def number_by_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1, sorted by ``order_by``, whose first column must be a nearly unique source position."""
    blocked_df = df.withColumn("_block", F.shiftright(order_by[0], _BLOCK_BITS))
    return _with_prefix_sum(
        blocked_df, order_by, F.lit(1), output_column, within
    ).withColumn(output_column, F.col(output_column) + 1)


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Range-partition rows by ``order_by`` into one even block per shuffle partition, with its id in ``_block``.

    Range boundaries are sampled, so the result is materialized to keep the blocks stable when reused.
    """
    return scratch.keep(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )


def with_preceding_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``: the sum of ``weight`` over all preceding rows, for any ``order_by`` without ties."""
    return _with_prefix_sum(
        assign_range_blocks(df, [*within, *order_by], scratch),
        order_by,
        weight,
        output_column,
        within,
    )


def get_max_id(df: DataFrame, id_column: str, floor: int | None = None) -> Column:
    """Return a scalar subquery for the greater of the maximum id and ``floor``, or 0 if neither exists."""
    return df.select(
        F.coalesce(F.greatest(F.max(id_column), F.lit(floor)), F.lit(0))
    ).scalar()


def add_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set the created and updated timestamps to ``run_time``."""
    return df.withColumns(dict.fromkeys(TIMESTAMP_COLUMNS, F.lit(run_time)))


def assign_ids(
    df: DataFrame,
    existing_df: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    floor: int | None = None,
) -> DataFrame:
    """Assign consecutive ids in source order (``order_by``), starting above the maximum existing id and any ``floor``."""
    numbered_df = number_by_position(df, order_by, id_column)
    return numbered_df.withColumn(
        id_column, F.col(id_column) + get_max_id(existing_df, id_column, floor)
    )
