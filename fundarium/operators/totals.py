"""Count aggregations for summaries and reconciliations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import Frames, union_all
from fundarium.operators.partitioning import repartition_by_key
from fundarium.sources.scratch import Scratch

TOTAL = "TOTAL"


def aggregate_with_total(
    df: DataFrame, group_col: str, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the additive ``count_exprs`` by ``group_col`` and append a 'TOTAL' row.

    Unlike a rollup, this returns a total row of zeros even when the input is empty.
    """
    groups = df.groupBy(group_col).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    total = groups.select(
        F.lit(TOTAL).alias(group_col),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs),
    )
    return groups.unionByName(total)


def fill_missing_counts(names: Iterable[str], counts: DataFrame) -> DataFrame:
    """Return the ``counts`` for each of ``names``, filling in zeros for names missing from the first column."""
    key_col = counts.columns[0]
    all_names = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(key_col)
    )
    return all_names.join(counts, key_col, "left").fillna(0)


def count_rows_by_table(tables: Frames, output_col: str) -> DataFrame:
    """Return the row count per ``table_name`` in ``output_col``, with 0 for empty tables."""
    table_names = union_all(
        df.select(F.lit(name).alias("table_name")) for name, df in tables.items()
    )
    return fill_missing_counts(
        tables, table_names.groupBy("table_name").agg(F.count("*").alias(output_col))
    )


def count_rows_by_key_block(tables: Frames, key_cols: Mapping[str, str]) -> DataFrame:
    """Count rows by block of integer keys, where ``key_cols`` maps each table to its key column.

    Returns one row per ``table_name`` and ``block`` of 64 consecutive keys, with its row ``count`` and a
    bitmap, ``held``, of the keys present. Rows with a null key have a null block and set no bits.
    """
    df = union_all(
        tables[name].selectExpr(f"{key} AS key", f"'{name}' AS table_name")
        for name, key in key_cols.items()
    )
    bitmap = F.expr("bit_or(shiftleft(1L, int(key & 63))) AS held")
    return df.groupBy(F.shiftright("key", 6).alias("block"), "table_name").agg(
        F.count("*").alias("count"), bitmap
    )


def compare_block_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``count_rows_by_key_block`` results taken before and after a change.

    For each block, ``had`` and ``has`` are the row counts before and after, ``keys`` is the number of
    distinct keys after, and ``new_keys`` is the number of those keys that were not present before.
    """
    old_counts = before.withColumnsRenamed({"count": "had", "held": "held_before"})
    counts = Scratch(after.sparkSession).keep(
        union_all([old_counts, after.withColumnRenamed("count", "has")])
    )
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("had", "has"))
    old_bitmap, new_bitmap = (
        F.coalesce(F.bit_or(name), F.lit(0)) for name in ("held_before", "held")
    )
    blocks = repartition_by_key(
        counts, ["block", "table_name"], counts.count()
    ).groupBy("block", "table_name")
    added_bitmap = new_bitmap.bitwiseAND(F.bitwise_not(old_bitmap))
    return blocks.agg(
        *sums,
        F.bit_count(new_bitmap).alias("keys"),
        F.bit_count(added_bitmap).alias("new_keys"),
    )
