"""Tests for the physical plan properties that let the jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from fundarium.operators import partitioning
from fundarium.operators.joins import flag_key_exists, resolve_id
from fundarium.plans.analytics import prices, sectors
from fundarium.plans.cleaning import cells, files
from fundarium.plans.loading.verdicts import judge, row_outcome
from fundarium.plans.maintenance import integrity
from fundarium.plans.quality.checks import find_failures
from fundarium.plans.quality.row_rules import ROW_RULES
from fundarium.plans.screens import backtest, standard
from fundarium.plans.screens.publish import SCREENS
from fundarium.schema import CASH_FLOW, STOCK_PRICES
from fundarium.sources.scratch import Scratch
from tests.support import get_executed_plan, settings, values

# Simulate a cluster whose lookup tables are too large to broadcast, with size thresholds scaled down for test data.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def one_hot_company(spark):
    """Return a skewed DataFrame in which a third of the rows belong to company 0."""
    company_id_expr = "if(id % 3 = 0, 0, id)"
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id AS row_id", f"{company_id_expr} AS company_id", "2024 AS year"
    )


def test_lookup_uses_skew_join_for_hot_key(spark, one_hot_company):
    df = one_hot_company.selectExpr("row_id", "string(company_id) AS ticker")
    companies_df = spark.range(1000).selectExpr(
        "id AS company_id", "nullif(string(id), '7') AS ticker"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert "skew=true" in get_executed_plan(
            resolve_id(df, companies_df, "ticker", "company_id")
        )
        assert "skew=true" in get_executed_plan(
            flag_key_exists(one_hot_company, companies_df, ["company_id"], "known")
        )


def test_deduplication_uses_skew_join_for_hot_key(spark, one_hot_company):
    candidates_df = one_hot_company.withColumn("reason", F.lit(None).cast("string"))
    validated_df = judge(candidates_df, candidates_df.where("row_id = 1"), CASH_FLOW)
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(validated_df)
    assert "skew=true" in plan and "Window" not in plan
    assert values(validated_df.groupBy(row_outcome()).count()) == [
        ("duplicate", 29_999),
        ("failed", 1),
        ("inserted", 60_000),
    ]


def test_validating_recent_prices_skips_older_history(spark, tmp_path):
    history_df = spark.range(1000, numPartitions=10).selectExpr(
        "1L AS company_id", "date_from_unix_date(id) AS price_date"
    )
    history_df.write.parquet(str(tmp_path / "history"))
    candidates_df = history_df.where(
        "price_date = date_from_unix_date(999)"
    ).selectExpr(
        "*",
        "1L AS row_id",
        "string(NULL) AS reason",
        *(f"1 AS {name}" for name in STOCK_PRICES.measures),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validated_df = judge(
            candidates_df, spark.read.parquet(str(tmp_path / "history")), STOCK_PRICES
        )
        assert [row.reason for row in validated_df.collect()] == [
            "already_stored: company_date"
        ]
    leaves = validated_df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    assert scan.metrics().apply("numOutputRows").value() == 100


@pytest.mark.parametrize(
    "job",
    [
        *(screen for screen, _ in SCREENS.values()),
        cells.unpivot_statements,
        cells.company_names,
        files.read_csv_files,
        find_failures,
        integrity.enforce_keys,
        integrity.assign_ids_and_stamps,
        prices.price_52_week_breakouts,
    ],
    ids=lambda job: job.__name__,
)
def test_no_python_workers_and_no_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(job(spark, sample_dir)),
    )


def test_screen_prunes_columns_and_ranks_only_top_n(spark, sample_dir):
    plan = get_physical_plan(standard.top_roe(spark, sample_dir))
    assert (
        "ReadSchema: struct<id:bigint,company_id:bigint,year:int,roe:double,roce:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(company_id), IsNotNull(year)]" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange SinglePartition" not in plan


def test_sector_leaders_apply_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(sectors.sector_revenue_leaders(spark, sample_dir)),
    )


def test_table_row_rules_share_one_scan_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        find_failures(spark, sample_dir, ROW_RULES["profitandloss"])
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_full_rule_suite_scans_prices_and_income_statements_three_times(
    spark, sample_dir
):
    plan = get_physical_plan(find_failures(spark, sample_dir))
    assert (
        plan.count("stock_prices.parquet"),
        plan.count("profitandloss.parquet"),
    ) == (3, 3)


def test_trailing_year_range_uses_one_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(prices.trailing_year_range(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_breakout_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 800)
    # Synthetic prices rise daily for 400 days; only the last 35 days have a full year of history.
    price_exprs = (
        f"double(1 + id % 400) AS {name}_price" for name in ("high", "low", "close")
    )
    columns = (
        "id",
        "id DIV 400 AS company_id",
        "date_from_unix_date(id % 400) AS price_date",
        *price_exprs,
    )
    for num_companies in (
        factor * spark.sparkContext.defaultParallelism for factor in (2, 4)
    ):
        prices_df = spark.range(400 * num_companies).selectExpr(*columns)
        breakouts_df = prices.price_52_week_breakouts(
            spark, {"stock_prices": prices_df}
        )
        assert get_physical_plan(breakouts_df).count("Exchange") == 2
        assert (breakouts_df.rdd.getNumPartitions(), breakouts_df.count()) == (
            num_companies,
            35 * num_companies,
        )


def test_backtest_scans_each_fact_table_once_and_applies_group_limits_before_shuffle(
    spark, sample_dir, monkeypatch
):
    def capture_plan_and_write(scratch, df, by=None):
        plans.append(get_physical_plan(df))
        return original_write(scratch, df, by)

    original_write, plans = Scratch.write, []
    monkeypatch.setattr(Scratch, "write", capture_plan_and_write)
    plans.append(get_physical_plan(backtest.backtest_screens(spark, sample_dir)))
    scanned_tables = re.findall(
        rf"{re.escape(sample_dir)}/(\w+)\.parquet", "".join(plans)
    )
    expected_tables = [
        "analysis",
        "cashflow",
        "financial_ratios",
        "profitandloss",
        "stock_prices",
    ]
    assert (
        sorted(name for name in scanned_tables if name != "companies")
        == expected_tables
    )
    assert len(re.findall(r"WindowGroupLimit .*Partial", plans[-1])) == 2


def test_fiscal_years_are_parsed_per_layout_not_per_row(spark, sample_dir):
    plan = get_physical_plan(cells.unpivot_statements(spark, sample_dir))
    assert "FY" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "screen", [standard.debt_heavy, standard.cash_rich, standard.dividend_leaders]
)
def test_top_n_company_filter_is_pushed_down_to_detail_scans(spark, sample_dir, screen):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(screen(spark, sample_dir))
    assert "In(company_id, [" in plan and "SortMergeJoin" not in plan
