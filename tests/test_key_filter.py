"""Tests that corrections do not shuffle unaffected history. All companies and figures are synthetic."""

import pytest
from pyspark.sql import functions as F

from fundarium.operators import partitioning
from fundarium.operators.joins import join_lookup, broadcast_if_few
from fundarium.operators.key_filter import KeyFilter
from fundarium.operators.merge import diff_rows
from fundarium.plans.maintenance.change_records import undo_merge
from fundarium.plans.maintenance.merges import PERIOD_CLOSE, upsert
from fundarium.schema import CASH_FLOW, TIMESTAMP_COLUMNS
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Warehouse
from tests.support import STORED_AT, settings, values


@pytest.fixture
def too_many_keys(spark, monkeypatch):
    """Simulate key sets that are too large to broadcast."""
    monkeypatch.setattr(broadcast_if_few, "__defaults__", (0,))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_shuffle_write_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_large_key_filter_matches_join_with_nulls_duplicates_and_wider_types(
    spark, too_many_keys
):
    columns = "nullif(id % 900, 7) AS company_id", "int(nullif(id % 4, 3)) AS year"
    df = spark.range(2000).selectExpr(*columns)
    keys_df = spark.range(0, 1200, 7).selectExpr(
        "nullif(id, 7) AS company_id", "nullif(id % 4, 3) AS year"
    )
    with Scratch(spark) as scratch:
        key_filter = KeyFilter(keys_df, df.schema, scratch)
        matched = values(key_filter.matching(df))
        assert (
            matched == values(join_lookup(df, keys_df, keys_df.columns, "left_semi"))
            and (None, None) in matched
        )
        assert values(key_filter.others(df)) == values(
            join_lookup(df, keys_df, keys_df.columns, "left_anti")
        )
        flagged_df = join_lookup(
            df, keys_df.withColumn("goes", F.lit(True)), keys_df.columns
        )
        assert values(key_filter.flagged(df, "goes")) == values(flagged_df)


def test_upsert_and_undo_together_shuffle_less_than_full_table(
    spark, tmp_path, too_many_keys
):
    measures = {name: F.rand(seed) for seed, name in enumerate(CASH_FLOW.measures)}
    history_df = spark.range(100_000).selectExpr(
        "id", "id AS company_id", "2024 AS year"
    )
    history_df = history_df.withColumns(
        measures | dict.fromkeys(TIMESTAMP_COLUMNS, F.lit(STORED_AT))
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("cashflow", history_df)
    changes_df = history_df.filter("id % 100 = 0").selectExpr(
        "id AS row_id", "company_id", "year", "5D AS net_cash_flow"
    )

    baseline_bytes = get_shuffle_write_bytes(spark)
    warehouse["cashflow"].repartition("company_id").write.format("noop").mode(
        "append"
    ).save()
    full_table_bytes = get_shuffle_write_bytes(spark) - baseline_bytes
    upsert(warehouse, CASH_FLOW, changes_df, PERIOD_CLOSE)
    assert values(
        undo_merge(warehouse, warehouse.read("cashflow_changes").first().merge_id)
    ) == [("cashflow", 1000, 1000)]
    assert (
        get_shuffle_write_bytes(spark) - baseline_bytes - full_table_bytes
        < full_table_bytes
    )
    assert diff_rows(warehouse["cashflow"], history_df).isEmpty()


def test_diff_rows_uses_one_shuffle_and_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(50 * num_partitions).selectExpr("id", "id / 4 AS price")
    diff_df = diff_rows(df, df.withColumn("price", F.expr("if(id = 0, -0D, price)")))
    assert (
        diff_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert diff_df.rdd.getNumPartitions() == num_partitions and diff_df.isEmpty()
