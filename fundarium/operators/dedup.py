"""Deduplication to one row per key.

These functions use aggregations rather than window functions. Partial aggregation reduces each task's
rows before the shuffle, so a skewed key covering a third of a table costs no more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """For each key, return ``order_by`` and ``columns`` from the row with the lowest ``order_by``, plus ``extra_aggs``.

    Null keys are grouped together. Rows that tie on ``order_by`` must be identical.
    """
    first_values = [F.min_by(name, order_by).alias(name) for name in columns]
    return df.groupBy(*key).agg(
        F.min(order_by).alias(order_by), *first_values, *extra_aggs
    )


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``get_first_per_key``, but select the row with the highest ``order_by``."""
    last_values = [F.max_by(name, order_by).alias(name) for name in columns]
    return df.groupBy(*key).agg(F.max(order_by).alias(order_by), *last_values)


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``key`` column. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))


def deduplicate_by_period(
    df: DataFrame, period_column: str, *columns: str
) -> DataFrame:
    """Keep the first inserted row (lowest id) for each company and period.

    Rows with a null company or period are dropped.
    """
    key = ["company_id", period_column]
    return get_first_per_key(drop_null_keys(df, key), key, "id", columns)


def get_latest_records(df: DataFrame, period_column: str, *columns: str) -> DataFrame:
    """Return the record for each company's latest period in a single shuffle, breaking ties by lowest id.

    Nulls in that record are preserved rather than filled from earlier periods.
    """
    # Bitwise NOT reverses the id order, so the maximum struct has the lowest id.
    latest_record = F.max(
        F.struct(period_column, F.bitwise_not("id").alias("seniority"), *columns)
    ).alias("latest")
    latest_df = (
        drop_null_keys(df, ["company_id", period_column])
        .groupBy("company_id")
        .agg(latest_record)
    )
    return latest_df.select(
        "company_id", *(f"latest.{name}" for name in (period_column, *columns))
    )
