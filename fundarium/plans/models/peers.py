"""K-means clustering of companies into peer groups by profitability, leverage, liquidity and asset turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.dedup import get_latest_records, drop_null_keys
from fundarium.operators.joins import join_lookup
from fundarium.operators.numbering import with_preceding_sum
from fundarium.schema import COMPANY_YEAR_KEY
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables

SCORE_COLUMNS = {
    "roe": "roe_score",
    "debt_to_equity": "debt_score",
    "current_ratio": "liquidity_score",
    "asset_turnover": "turnover_score",
}
_SEED = 7


def compute_rank_scores(companies: DataFrame, scratch: Scratch) -> DataFrame:
    """Score each ratio as the fraction of companies with a strictly lower value, which is robust to outliers."""
    ratios_df = companies.unpivot(
        COMPANY_YEAR_KEY, list(SCORE_COLUMNS), "ratio", "value"
    )
    value_counts_df = ratios_df.groupBy("ratio", "value").count()
    ranked_df = with_preceding_sum(
        value_counts_df, ["value"], F.col("count"), "lower", scratch, within=["ratio"]
    ).drop("count")
    rank_aggs = [
        F.max(F.when(F.col("ratio") == ratio, F.col("lower"))).alias(score)
        for ratio, score in SCORE_COLUMNS.items()
    ]
    company_count = companies.select(F.count("*")).scalar()
    company_ranks_df = (
        join_lookup(ratios_df, ranked_df, ["ratio", "value"])
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(*rank_aggs)
    )
    return company_ranks_df.withColumns(
        {score: F.col(score) / company_count for score in SCORE_COLUMNS.values()}
    )


def _fit_centroids(
    scores_df: DataFrame, num_groups: int, num_partitions: int
) -> list[list[float]]:
    """Fit k-means on the exact scores of all companies and return the sorted centroids.

    K-means initialization depends on the partitioning and row order of its input. Both are fixed
    here, so the centroids do not depend on how the source table is partitioned.
    """
    if scores_df.isEmpty():
        return []
    repartitioned_df = scores_df.repartition(
        num_partitions, "company_id"
    ).sortWithinPartitions("company_id")
    features_df = repartitioned_df.select(
        array_to_vector(F.array(*SCORE_COLUMNS.values())).alias("features")
    )
    model = KMeans(k=num_groups, seed=_SEED, tol=5e-3, solver="row").fit(features_df)
    # Round off floating-point noise, which depends on the order in which the tasks' partial sums are merged.
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({score} - {x!r}D, 2)"
            for score, x in zip(SCORE_COLUMNS.values(), centroid, strict=True)
        )
        for centroid in centroids
    )
    squared_distances = F.expr(f"array({', '.join(distance_exprs) or 0})")
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def company_peer_groups(
    spark: SparkSession, source: Source, num_groups: int = 8, num_partitions: int = 16
) -> DataFrame:
    """Cluster the companies that have all four ratios in their latest year into ``num_groups`` peer groups.

    The result is deterministic for the same input and ``num_partitions``.
    """
    latest_df = get_latest_records(
        open_tables(spark, source)["analysis"], "year", *SCORE_COLUMNS
    )
    with Scratch(spark) as scratch:
        scores_df = Scratch(spark).keep(
            compute_rank_scores(
                scratch.keep(drop_null_keys(latest_df, list(SCORE_COLUMNS))), scratch
            )
        )
    return scores_df.withColumn(
        "peer_group",
        _nearest_centroid(_fit_centroids(scores_df, num_groups, num_partitions)),
    )
