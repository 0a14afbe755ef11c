"""Find stored rows that violate row or key constraints, and assign ids to new rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.constraints import (
    ValidationResult,
    split_by_keys,
    split_by_row_rules,
)
from fundarium.operators.dedup import get_first_per_key
from fundarium.operators.joins import union_all
from fundarium.operators.numbering import get_max_id, number_by_position, add_timestamps
from fundarium.plans.maintenance.merges import PERIOD_CLOSE
from fundarium.schema import (
    CHILD_TABLES,
    COMPANIES,
    COMPANY_DATE_KEY,
    STATEMENTS,
    STOCK_PRICES,
    TABLES,
)
from fundarium.sources.warehouse import Source, Tables, open_tables

_CHECKED_TABLES = (COMPANIES, *CHILD_TABLES)


def split_tables_by_row_rules(tables: Tables) -> dict[str, ValidationResult]:
    """Split each table into accepted and rejected rows by required columns, ranges, allowed values and price order."""
    return {
        spec.name: split_by_row_rules(tables[spec.name], spec)
        for spec in _CHECKED_TABLES
    }


def split_tables_by_keys(tables: Tables) -> dict[str, ValidationResult]:
    """Split each table into accepted and rejected rows by its primary, unique and foreign keys."""
    return {
        spec.name: split_by_keys(tables[spec.name], spec, tables[spec.parent.name])
        for spec in _CHECKED_TABLES
    }


def _collect_violations(results: Mapping[str, ValidationResult]) -> DataFrame:
    rejected_df = union_all(
        result.rejected.selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].id_column} AS row_key",
            "broken_rules",
        )
        for name, result in results.items()
    )
    return rejected_df.select(
        "table_name", "row_key", F.explode_outer("broken_rules").alias("rule_name")
    )


def enforce_row_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stored row and violated row rule. Exact duplicates are reported once."""
    return _collect_violations(
        split_tables_by_row_rules(open_tables(spark, source))
    ).distinct()


def enforce_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stored row and violated primary, unique or foreign key. Exact duplicates are reported once."""
    return _collect_violations(split_tables_by_keys(open_tables(spark, source)))


def first_price_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the price history to the first row per company and day, with the number of rows dropped."""
    prices_df = open_tables(spark, source)[STOCK_PRICES.name]
    deduplicated_df = get_first_per_key(
        prices_df,
        COMPANY_DATE_KEY,
        "id",
        STOCK_PRICES.measures,
        (F.count("*") - 1).alias("rows_dropped"),
    )
    return deduplicated_df.select(
        "id", *COMPANY_DATE_KEY, *STOCK_PRICES.measures, "rows_dropped"
    )


def assign_ids_and_stamps(
    spark: SparkSession, source: Source, run_time: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Return the id and timestamps each row of the price and flat sheets would get if all were inserted.

    Ids continue from the max id in the row's target table, without gaps and in source order.
    """
    tables = open_tables(spark, source)
    table_names = [spec.name for spec in CHILD_TABLES if spec not in STATEMENTS]
    table_col = F.col("table_name")
    sheet_rows_df = (
        tables["sheet_rows"]
        .filter(table_col.isin(table_names))
        .select("row_id", table_col)
    )
    numbered_df = number_by_position(
        sheet_rows_df, ["row_id"], "place", within=["table_name"]
    )
    max_id = F.coalesce(
        *(
            F.when(table_col == name, get_max_id(tables[name], "id"))
            for name in table_names
        )
    )
    return add_timestamps(
        numbered_df.select("row_id", table_col, (max_id + F.col("place")).alias("id")),
        run_time,
    )
