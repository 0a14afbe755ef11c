"""Convert sheet rows to load candidates: typed rows with a foreign key to their parent table.

A candidate keeps its ``row_id`` and source file. Its ``reason`` is set if it lacks a required value or
parent, which excludes it from deduplication. All other checks depend on other rows and run later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import flag_key_exists, resolve_id
from fundarium.operators.reshape import (
    extract_cleaned_fields,
    pivot_measures,
    statement_cells,
)
from fundarium.schema import (
    COMPANIES,
    SECTORS,
    SHEET_FIELDS,
    STATEMENTS,
    STOCK_PRICES,
    TableSpec,
)
from fundarium.sources.deliveries import FILE_COLUMNS
from fundarium.sources.scratch import Scratch

_MISSING_COMPANY_REASONS = {"ticker": "no_ticker", "company_id": "unknown_ticker"}
_MISSING_PRICE_REASONS = {"price_date": "no_date", "close_price": "no_close"}


def build_candidates(
    spec: TableSpec,
    sheet_rows: DataFrame,
    parent_df: DataFrame | None,
    scratch: Scratch,
) -> DataFrame:
    """Build load candidates from one table's sheet rows, resolving foreign keys against its parent table."""
    if spec in STATEMENTS:
        return resolve_parents(
            spec, _build_statement_records(spec, sheet_rows, scratch), parent_df
        )
    rows = extract_cleaned_fields(
        sheet_rows.select("row_id", *FILE_COLUMNS, "headers", "cells"),
        SHEET_FIELDS[spec.name],
    )
    return resolve_parents(spec, rows, parent_df)


def resolve_parents(
    spec: TableSpec, rows: DataFrame, parent_df: DataFrame | None
) -> DataFrame:
    """Resolve foreign keys and set ``reason`` on cleaned rows, overwriting values set by an earlier load."""
    if spec is SECTORS:
        return _flag_missing_required(rows, sector_id="no_id", sector_name="no_name")
    if spec is COMPANIES:
        rows = resolve_id(rows.drop("sector_id"), parent_df, "sector_name", "sector_id")
        return _flag_missing_required(rows, ticker="no_ticker", company_name="no_name")
    if spec in (*STATEMENTS, STOCK_PRICES):
        rows = resolve_id(rows.drop("company_id"), parent_df, "ticker", "company_id")
        return _flag_missing_required(
            rows,
            **_MISSING_COMPANY_REASONS,
            **(_MISSING_PRICE_REASONS if spec is STOCK_PRICES else {})
        )

    reason = F.when(F.isnull("company_id"), "no_company").when(
        ~F.col("_known"), "unknown_company"
    )
    return (
        flag_key_exists(rows, parent_df, ["company_id"], "_known")
        .withColumn("reason", reason)
        .drop("_known")
    )


def _build_statement_records(
    spec: TableSpec, sheet_rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pivot to one record per file, ticker and year. For duplicate measures, keep the leftmost, then topmost cell."""
    cells = statement_cells(sheet_rows, scratch, [spec])
    return pivot_measures(
        cells,
        spec,
        ["ticker", "year", *FILE_COLUMNS],
        precedence=F.struct("column_no", "row_id"),
    )


def _flag_missing_required(rows: DataFrame, **reason_if_null: str) -> DataFrame:
    """Set each row's ``reason`` to the rejection reason of its first null required column."""
    reasons = (
        F.when(F.isnull(column), reason) for column, reason in reason_if_null.items()
    )
    return rows.withColumn("reason", F.coalesce(*reasons))
