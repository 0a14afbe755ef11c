"""Repartitioning helpers that give expensive per-row operations enough parallelism."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sorting or grouping this many numeric rows takes about 100 MB of memory.
ROWS_PER_TASK = 500_000


def repartition_scan(df: DataFrame, always: bool = False) -> DataFrame:
    """Repartition a plain scan across all cores if its input splits would leave at least half of them idle.

    Large inputs already have enough splits and are not shuffled. Set ``always`` when processing a row costs
    far more than shuffling it, e.g. when each row is a whole file: one row group can hold any number of those.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    return (
        df.repartition(max(num_cores, num_splits))
        if always or 2 * num_splits <= num_cores
        else df
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the approximate ``row_count`` to limit task size.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort or group
    narrow rows. It does not coalesce partitions when their number is set explicitly.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, ceil(row_count / ROWS_PER_TASK)), *key)


def repeat_rows(rows: DataFrame, times: str, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, which must be positive.

    Large counts are split into chunks and repartitioned first, so no single task emits every copy of a row.
    """
    chunks = rows.withColumn(
        "_left", F.expr(f"explode(sequence({times}, 1, -{chunk_size}))")
    )
    shuffled = chunks.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return shuffled.withColumn(
        "_copy", F.expr(f"explode(sequence(1, least(_left, {chunk_size})))")
    ).drop("_left", "_copy")
