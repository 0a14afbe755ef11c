"""Applying updates to existing rows and diffing tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.partitioning import repartition_by_key


def apply_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    run_time: datetime,
    nulls_overwrite: bool = False,
    only_if_different: bool = False,
) -> DataFrame:
    """Apply the non-key columns of ``updates_df`` to ``target_df`` and add an ``outcome`` column.

    Both inputs must have at most one row per ``key``. A null in an update keeps the existing value unless
    ``nulls_overwrite`` is set. Matched rows are marked 'updated' and get ``run_time`` as their ``updated_at``.
    With ``only_if_different``, matched rows whose values do not change remain 'unchanged'.
    """
    value_columns = [name for name in updates_df.columns if name not in key]
    joined_df = target_df.join(
        updates_df.select(*key, F.struct(*value_columns).alias("_change")),
        list(key),
        "left",
    )
    is_matched = F.isnotnull("_change")

    def merge_value(name: str) -> Column:
        update_value = F.col("_change")[name]
        return (
            F.when(is_matched, update_value).otherwise(F.col(name))
            if nulls_overwrite
            else F.coalesce(update_value, name)
        )

    merged_values = {name: merge_value(name) for name in value_columns}
    is_updated = is_matched
    if only_if_different:
        is_updated &= F.struct(
            *(value.alias(name) for name, value in merged_values.items())
        ) != F.struct(*value_columns)
    audit_columns = {
        "updated_at": F.when(is_updated, run_time).otherwise(F.col("updated_at")),
        "outcome": F.when(is_updated, "updated").otherwise("unchanged"),
    }
    return joined_df.withColumns({**merged_values, **audit_columns}).drop("_change")


def diff_measures(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per key and ``measure`` in ``after_df`` whose ``new_value`` differs from its ``old_value``.

    Both inputs must have at most one row per ``key``. The comparison is null-safe. For keys missing
    from ``before_df``, ``old_value`` is null and ``is_new_row`` is true.
    """

    def build_diff_struct(name: str) -> Column:
        old_value = F.col("_before")[name].cast("double")
        new_value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("measure"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    joined_df = after_df.join(
        before_df.select(*key, F.struct(*measures).alias("_before")), list(key), "left"
    )
    unpivoted_df = joined_df.select(
        *key,
        F.isnull("_before").alias("is_new_row"),
        F.inline(F.array(*map(build_diff_struct, measures)))
    )
    return unpivoted_df.filter("NOT old_value <=> new_value")


def diff_rows(
    left: DataFrame, right: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return each distinct row whose count differs between two tables, with ``surplus`` as left count minus right.

    Pass an approximate combined ``row_count`` to avoid counting the inputs.
    """
    signed_df = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    # Nearly all rows on each side are distinct, so partial aggregation before the shuffle would only cause spills.
    # Spark normalizes floating-point grouping keys, so partitioning by them would trigger a second shuffle.
    partition_key = [
        name for name, dtype in left.dtypes if dtype not in ("float", "double")
    ] or left.columns
    repartitioned_df = repartition_by_key(
        signed_df, partition_key, signed_df.count() if row_count is None else row_count
    )
    return (
        repartitioned_df.groupBy(left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )
