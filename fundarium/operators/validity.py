"""Validity intervals for point-in-time queries.

Time is measured in integer *steps*, such as quarters. A row is valid from ``valid_from`` (inclusive)
to ``valid_to`` (exclusive), which is null until the row is superseded. Computing the intervals takes
one pass over a table, regardless of how many steps are queried afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.operators.dedup import drop_null_keys


def _get_running_best(
    df: DataFrame, key: Sequence[str], rank_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows that ranked first for their key as of some step: highest ``rank_by``, then lowest id.

    Rows are reduced to one per key and step before the shuffle, so the number of steps bounds each window partition.
    """
    row = F.struct(*rank_by, F.bitwise_not("id").alias("seniority"), "id", *columns)
    best_per_step = df.groupBy(*key, "valid_from").agg(F.max(row).alias("row"))
    arrival_window = Window.partitionBy(*key).orderBy("valid_from")
    previous_best = F.max("row").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    best_rows = best_per_step.withColumn("held", previous_best).filter(
        "held IS NULL OR row > held"
    )
    best_rows = best_rows.withColumn(
        "valid_to", F.lead("valid_from").over(arrival_window)
    )
    return best_rows.select(
        *key,
        *(f"row.{name}" for name in (*rank_by, "id", *columns)),
        "valid_from",
        "valid_to",
    )


def compute_canonical_intervals(
    df: DataFrame, period_col: str, *columns: str
) -> DataFrame:
    """Compute the interval in which each row was the canonical (lowest id) row for its company and period.

    The input's ``valid_from`` is the step at which each row arrived.
    """
    key = ["company_id", period_col]
    return _get_running_best(drop_null_keys(df, key), key, [], columns)


def compute_latest_intervals(
    df: DataFrame, period_col: str, *columns: str
) -> DataFrame:
    """Compute the interval in which each row was the canonical row for its company's latest period.

    A company's intervals never overlap.
    """
    return _get_running_best(
        drop_null_keys(df, ["company_id", period_col]),
        ["company_id"],
        [period_col],
        columns,
    )


def is_valid_at(interval: Column, step: Column) -> Column:
    """Return whether ``step`` falls within the validity interval of a struct column."""
    return (interval["valid_from"] <= step) & F.coalesce(
        step < interval["valid_to"], F.lit(True)
    )


def compute_growth_intervals(
    canonical_intervals: DataFrame, measure: str, min_years: int = 3
) -> DataFrame:
    """Return every row that ``compute_growth_spans`` would have produced at some step, with its validity interval.

    The input comes from ``compute_canonical_intervals``. A company's span can only change at a step
    where one of its annual rows becomes valid or expires.
    """
    year_struct = F.struct(
        "year", F.col(measure).alias("value"), "valid_from", "valid_to"
    )
    histories = canonical_intervals.filter(F.col(measure) > 0).groupBy("company_id")
    histories = histories.agg(F.sort_array(F.collect_list(year_struct)).alias("years"))
    changes = F.sort_array(
        F.array_compact(F.array_union("years.valid_from", "years.valid_to"))
    )
    snapshots = histories.withColumn("changes", changes).select(
        "*", F.posexplode("changes").alias("place", "valid_from")
    )
    snapshots = snapshots.withColumn(
        "years",
        F.filter("years", lambda entry: is_valid_at(entry, F.col("valid_from"))),
    )
    first, last = (F.try_element_at("years", F.lit(index)) for index in (1, -1))
    return snapshots.filter(F.size("years") >= min_years).select(
        "company_id",
        first["year"].alias("start_year"),
        last["year"].alias("end_year"),
        F.size("years").alias("year_count"),
        first["value"].alias(f"start_{measure}"),
        last["value"].alias(f"end_{measure}"),
        "valid_from",
        F.get("changes", F.col("place") + 1).alias("valid_to"),
    )


def explode_by_step(df: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Emit each row once for each of ``steps`` at which it is valid, replacing its interval with a ``step`` column."""
    interval = F.struct("valid_from", "valid_to")
    valid_steps = F.filter(
        F.lit(list(steps)).cast("array<int>"), lambda step: is_valid_at(interval, step)
    )
    return df.withColumn("step", F.explode(valid_steps)).drop("valid_from", "valid_to")
