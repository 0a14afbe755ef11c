"""Lookup join helpers, including the two lookups used by most jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.dedup import drop_null_keys

# DataFrames by table name.
Frames = Mapping[str, DataFrame]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup_df`` with one row per key.

    The join is null-safe. Spark broadcasts the lookup if it is small enough; otherwise adaptive query
    execution splits skewed partitions of ``df``. That requires both sides to come directly from a
    shuffle, which an aggregated lookup would skip in a plain equi-join. The null-safe comparison
    uses a different partitioning, so the skew join optimization still applies.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_few(stored: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few numeric columns if it has at most ``limit`` rows.

    A larger table is returned unchanged and falls back to a shuffle join.
    """
    return F.broadcast(stored) if stored.count() <= limit else stored


def flag_key_exists(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether the row's key exists in ``other_df``. Keys containing a null never match."""
    existing_keys = (
        drop_null_keys(other_df, key)
        .select(*key)
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return join_lookup(df, existing_keys, key).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def find_existing_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that exist in a large ``df``, without shuffling it if ``keys`` is small."""
    return join_lookup(
        df.select(keys.columns), keys, keys.columns, "left_semi"
    ).distinct()


def resolve_id(
    df: DataFrame, parent_df: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Add the lowest ``id_column`` among the parent rows that match on ``name_column``, or null if none match."""
    id_lookup = (
        drop_null_keys(parent_df, [name_column])
        .groupBy(name_column)
        .agg(F.min(id_column).alias(id_column))
    )
    return join_lookup(df, id_lookup, [name_column])


def build_company_directory(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return one row per company with its name, ticker and sector name (null if the sector is unknown)."""
    unique_companies = companies.select(
        "company_id", "company_name", "ticker", "sector_id"
    ).dropDuplicates(["company_id"])
    return unique_companies.join(
        sectors.select("sector_id", "sector_name"), "sector_id", "left"
    ).drop("sector_id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
