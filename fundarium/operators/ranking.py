"""Ranked top-k queries. Each task sorts at most its own rows plus k rows from every other task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.operators.joins import join_lookup


def top_k(
    df: DataFrame,
    measure: str,
    k: int,
    rank_col: str,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Return at most ``k`` rows with the highest ``measure``, breaking ties by ``tiebreakers``.

    ``rank_col`` is 1 plus the number of rows with a higher measure. All such rows are in the top k,
    so ranking can be applied after the limit.
    """
    top_rows = df.orderBy(F.desc(measure), *tiebreakers).limit(k)
    return top_rows.withColumn(
        rank_col, F.rank().over(Window.orderBy(F.desc(measure)))
    ).orderBy(rank_col, *tiebreakers)


def top_k_with_ties(
    df: DataFrame, measure: str, k: int, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return every row whose rank by ``measure`` is at most ``k``, overall or ``within`` each group.

    The top k values are ranked first and then joined back, so tied rows stay distributed across
    the cluster regardless of how many there are.
    """
    join_key = [*within, measure]
    if within:
        # Spark pushes the row_number limit down to each task before the shuffle.
        rank_window = Window.partitionBy(*within).orderBy(F.desc(measure))
        top_rows = df.select(
            *join_key, F.row_number().over(rank_window).alias(rank_col)
        ).filter(F.col(rank_col) <= k)
        return join_lookup(
            df,
            top_rows.groupBy(*join_key).agg(F.min(rank_col).alias(rank_col)),
            join_key,
            "inner",
        )
    top_values = top_k(df.select(measure), measure, k, rank_col).distinct()
    return join_lookup(df, F.broadcast(top_values), join_key, "inner")
