"""Build a version history (SCD Type 2) from rows that share a key.

Keys can be heavily skewed, so no window runs over all rows of a key. Instead, rows are range-partitioned
into ordered blocks. Only the last key in a block can continue into the next, so the state carried
across block boundaries is about one row per block and is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.operators.numbering import assign_range_blocks
from fundarium.sources.scratch import Scratch


def _changed_columns(previous: Column, tracked_cols: Sequence[str]) -> Column:
    changed_names = (
        F.when(~previous[name].eqNullSafe(F.col(name)), name) for name in tracked_cols
    )
    return F.when(previous.isNull(), "").otherwise(F.concat_ws(",", *changed_names))


def build_version_history(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return one row per version: each key's first row, and each row where any of ``tracked_cols`` changed.

    ``key`` must be non-null. ``order_by`` must be unique within a key and start with the arrival time.
    Each row is compared with the previous one using null-safe equality, so reverting to earlier values
    creates a new version.

    Adds ``version_no`` (starting at 1), ``valid_from``, ``valid_to`` (null for the latest version) and
    ``changed_columns`` (comma-separated, empty for the first version).
    """
    blocks = assign_range_blocks(df, [*key, *order_by], scratch)
    block_key = [*key, "_block"]
    arrival_col = order_by[0]
    block_window = Window.partitionBy(*block_key).orderBy(*order_by)
    values = F.struct(*tracked_cols)

    last_rows = blocks.groupBy("_block").agg(
        F.max(F.struct(*key, *order_by, values.alias("_carried"))).alias("end")
    )
    next_block = F.lead("_block").over(Window.orderBy("_block")).alias("_block")
    carryover = F.broadcast(
        scratch.keep(last_rows.select("end.*", next_block).drop(*order_by))
    )

    previous = F.coalesce(F.lag(values).over(block_window), "_carried")
    compared = blocks.join(carryover, block_key, "left").withColumn("_before", previous)
    compared = compared.withColumn(
        "changed_columns", _changed_columns(F.col("_before"), tracked_cols)
    )
    versions = scratch.keep(
        compared.filter("_before IS NULL OR changed_columns <> ''").drop(
            "_before", "_carried"
        )
    )

    cross_block_window = Window.partitionBy(*key).orderBy("_block")
    block_offsets = versions.join(carryover, list(key), "left_semi").groupBy(*block_key)
    block_offsets = block_offsets.agg(
        F.count("*").alias("versions"), F.min(arrival_col).alias("first")
    ).select(
        *block_key,
        (F.sum("versions").over(cross_block_window) - F.col("versions")).alias(
            "_earlier"
        ),
        F.lead("first").over(cross_block_window).alias("_next"),
    )
    return versions.join(F.broadcast(block_offsets), block_key, "left").select(
        *df.columns,
        (F.coalesce("_earlier", F.lit(0)) + F.row_number().over(block_window))
        .cast("int")
        .alias("version_no"),
        F.col(arrival_col).alias("valid_from"),
        F.coalesce(F.lead(arrival_col).over(block_window), "_next").alias("valid_to"),
        "changed_columns",
    )
