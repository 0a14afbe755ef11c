"""Tests for reconciling tables by key. All IDs are synthetic."""

import random

from pyspark.sql import functions as F

from fundarium.operators import partitioning
from fundarium.operators.totals import compare_block_counts, count_rows_by_key_block
from tests.support import values


def count_price_keys(df):
    return count_rows_by_key_block({"prices": df}, {"prices": "id"})


def sum_counts(counts_df):
    return values(
        counts_df.agg(*(F.sum(name) for name in ("had", "has", "keys", "new_keys")))
    )


def test_consecutive_ids_are_aggregated_into_one_row_per_block(spark):
    before_df = count_price_keys(spark.range(6400))
    after_df = count_price_keys(spark.range(10, 6500))
    assert before_df.count() == 100
    assert sum_counts(compare_block_counts(before_df, after_df)) == [
        (6400, 6490, 6490, 100)
    ]


def test_counts_are_exact_for_arbitrary_ids_with_duplicates_and_nulls(spark):
    rng = random.Random(1)
    ids = [*range(-130, 130), *(rng.randrange(-(2**63), 2**63) for _ in range(100))]
    old_ids = [None, -(2**63), *rng.choices(ids, k=300)]
    new_ids = [None, None, 2**63 - 1, *rng.choices(ids, k=400)]
    before_df, after_df = (
        count_price_keys(spark.createDataFrame([(key,) for key in keys], "id bigint"))
        for keys in (old_ids, new_ids)
    )
    distinct_ids = set(new_ids) - {None}
    assert sum_counts(compare_block_counts(before_df, after_df)) == [
        (
            len(old_ids),
            len(new_ids),
            len(distinct_ids),
            len(distinct_ids - set(old_ids)),
        )
    ]


def test_sparse_ids_are_compared_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    sparse_df = count_price_keys(
        spark.range(400 * spark.sparkContext.defaultParallelism).select(
            F.xxhash64("id").alias("id")
        )
    )
    partition_sizes_df = (
        compare_block_counts(sparse_df, sparse_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 200
