"""End-to-end refresh pipeline: load, validate, report and publish."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import union_all
from fundarium.plans.loading.audit import summarize_audit
from fundarium.plans.loading.jobs import create_load
from fundarium.plans.loading.load import Load
from fundarium.plans.quality.report import validate, validate_all
from fundarium.plans.quality.suite import DEFAULT_THRESHOLDS, Thresholds
from fundarium.plans.screens.publish import publish_screens
from fundarium.schema import TABLES
from fundarium.sources.deliveries import DeliverySource, from_sheet_rows

AUDIT_SUMMARY = "load_summary"


class RefreshResult(NamedTuple):
    """Outputs of a refresh: the load audit, data quality failures and published headline metrics."""

    audit: DataFrame
    failures: DataFrame
    headlines: DataFrame


def refresh(
    load: Load,
    source: DeliverySource,
    results_dir: str,
    tables: Collection[str] = tuple(TABLES),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> RefreshResult:
    """Run a load, then validate the written tables and publish the screens from them.

    The failure report, its summary and the audit summary are written alongside the load audit.
    Data quality failures never abort the run.
    """
    spark = load.spark
    audit_df = load.run(source, tables)
    load.audit.replace(AUDIT_SUMMARY, summarize_audit(audit_df))
    failures_df = validate_all(spark, load.warehouse, load.audit.root, thresholds)
    return RefreshResult(
        audit_df, failures_df, publish_screens(spark, load.warehouse, results_dir)
    )


def load_validate_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh a working copy of ``data_dir`` and return failure counts per rule and table, before and after the load."""
    load = create_load(spark, data_dir, out_dir)
    warehouse_root = load.warehouse.root
    before_df = validate(spark, load.warehouse, f"{warehouse_root}/before").read()
    after_df = refresh(
        load, from_sheet_rows(spark, data_dir), f"{warehouse_root}/screens"
    ).failures
    failures_df = union_all(
        [
            before_df.withColumn("is_after", F.lit(False)),
            after_df.withColumn("is_after", F.lit(True)),
        ]
    )
    count_aggs = F.expr("count_if(NOT is_after) AS failures_before"), F.expr(
        "count_if(is_after) AS failures_after"
    )
    return failures_df.groupBy("rule_id", "table_name").agg(*count_aggs)
