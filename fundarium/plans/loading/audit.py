"""Load auditing: build one audit entry per source file and summarize those entries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import union_all
from fundarium.operators.reshape import parse_header_years
from fundarium.operators.totals import aggregate_with_total
from fundarium.plans.loading.verdicts import OUTCOMES, row_outcome
from fundarium.schema import STATEMENTS, TableSpec
from fundarium.sources.deliveries import FILE_COLUMNS, Delivery
from fundarium.sources.store import TableStore

AUDIT_TABLE = "load_audit"
AUDIT_LOG = "load_audit.csv"
AUDIT_SCHEMA = (
    "table_name string, source_file string, rows_attempted bigint, rows_inserted bigint, rows_updated bigint, "
    "rows_failed bigint, rows_duplicate bigint, load_timestamp timestamp, status string, error_message string, "
    "file_id bigint, load_id string"
)


def _summarize_statement_files(sheet_rows: DataFrame) -> DataFrame:
    """Summarize every statement file, even one with no records. Its rows count as failed if it has no year header."""
    layouts = sheet_rows.groupBy(*FILE_COLUMNS, "headers").count()
    has_year = F.bool_or(F.exists(parse_header_years(), F.isnotnull))
    return layouts.groupBy(*FILE_COLUMNS).agg(
        F.lit("failed").alias("outcome"),
        F.when(has_year, 0).otherwise(F.sum("count")).alias("rows"),
        F.when(~has_year, "No year columns").alias("file_error"),
    )


def build_audit_entries(
    validated_rows: DataFrame,
    delivery: Delivery,
    spec: TableSpec,
    load_id: str,
    load_time: datetime,
) -> DataFrame:
    """Build one audit entry per file in a table's delivery, with row counts by validation outcome."""
    count_dfs = [
        validated_rows.withColumns({"outcome": row_outcome(), "rows": F.lit(1)})
    ]
    if spec in STATEMENTS and "headers" in delivery.rows.columns:
        count_dfs.append(_summarize_statement_files(delivery.rows))
    if delivery.files is not None:
        count_dfs.append(
            delivery.files.select(*FILE_COLUMNS, F.col("error").alias("file_error"))
        )
    return _entries(union_all(count_dfs), spec, load_id, load_time)


def build_unreadable_source_entry(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    error: str,
    load_id: str,
    load_time: datetime,
) -> DataFrame:
    """Build the audit entry for a table whose source could not be read at all."""
    outcome_counts = spark.range(1).select(
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(source).alias("source_file"),
        F.lit("failed").alias("outcome"),
        F.lit(0).alias("rows"),
        F.lit(error).alias("file_error"),
    )
    return _entries(outcome_counts, spec, load_id, load_time)


def _entries(
    outcome_counts: DataFrame, spec: TableSpec, load_id: str, load_time: datetime
) -> DataFrame:
    """Aggregate counts per file. Status is FAILED on a file-level error, PARTIAL if any row failed, else SUCCESS."""
    count_aggs = [
        F.expr(f"sum(if(outcome = '{outcome}', rows, 0)) AS rows_{outcome}")
        for outcome in OUTCOMES
    ]
    error = (
        F.max("file_error")
        if "file_error" in outcome_counts.columns
        else F.lit(None).cast("string")
    )
    file_stats = outcome_counts.groupBy(*FILE_COLUMNS).agg(
        *count_aggs, error.alias("error")
    )
    status = (
        F.when(F.isnotnull("error"), "FAILED")
        .when(F.col("rows_failed") > 0, "PARTIAL")
        .otherwise("SUCCESS")
    )
    return file_stats.select(
        F.lit(spec.name).alias("table_name"),
        "source_file",
        F.expr("rows_inserted + rows_failed + rows_duplicate AS rows_attempted"),
        "rows_inserted",
        F.expr("0L AS rows_updated"),
        "rows_failed",
        "rows_duplicate",
        F.lit(load_time).alias("load_timestamp"),
        status.alias("status"),
        F.expr("coalesce(error, '') AS error_message"),
        "file_id",
        F.lit(load_id).alias("load_id"),
    )


def read_audit_log(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Read the latest load's audit entries from the CSV log. Raises an error if the log is missing."""
    return TableStore(spark, audit_dir).read(AUDIT_LOG, AUDIT_SCHEMA).fillna("")


def summarize_audit(entries: DataFrame) -> DataFrame:
    """Count files, inserted and failed rows, and loads by status, per table and in total."""
    status_aggs = {
        f"{status.lower()}_loads": F.count_if(F.col("status") == status)
        for status in ("SUCCESS", "PARTIAL", "FAILED")
    }
    count_aggs = {
        "files": F.count("*"),
        "rows_inserted": F.sum("rows_inserted"),
        "rows_failed": F.sum("rows_failed"),
    }
    return aggregate_with_total(entries, "table_name", {**count_aggs, **status_aggs})
