"""Reshape sheet rows into table rows by extracting fields by header and unpivoting wide statements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.functions.dates import clean_fiscal_year
from fundarium.functions.numbers import clean_currency, clean_percentage
from fundarium.functions.sheets import (
    get_cell_by_header,
    find_column_matching,
    names_ticker,
)
from fundarium.functions.text import clean_ticker
from fundarium.schema import STATEMENTS, Field, TableSpec
from fundarium.sources.scratch import Scratch

# Header of the column that identifies each row's measure.
METRIC_HEADER = "Metric"
# Measure to assume, per table, when a sheet has no metric column.
DEFAULT_MEASURES = {"profitandloss": "sales"}


def extract_raw_fields(sheet_rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace ``headers`` and ``cells`` with one string column per field, regardless of sheet layout."""
    return sheet_rows.withColumns({field.name: field.raw() for field in fields}).drop(
        "headers", "cells"
    )


def extract_cleaned_fields(sheet_rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract fields with ``extract_raw_fields``, then clean each one and cast it to its type."""
    return extract_raw_fields(sheet_rows, fields).withColumns(
        {field.name: field.clean(F.col(field.name)) for field in fields}
    )


def parse_header_years() -> Column:
    """Parse each header of a sheet row as a fiscal year, returning null for non-year headers."""
    return F.transform("headers", clean_fiscal_year)


def _resolve_measure(spec: TableSpec) -> Column:
    """Return the measure name for rows of this statement, or null for other rows and unknown labels."""
    map_entries = ", ".join(
        f"'{header}', '{name}'"
        for name in spec.measures
        for header in spec[name].headers
    )
    mapped_name = F.try_element_at(
        F.expr(f"map({map_entries})"), get_cell_by_header(METRIC_HEADER)
    )
    measure = F.when(F.array_contains("headers", METRIC_HEADER), mapped_name).otherwise(
        DEFAULT_MEASURES.get(spec.name)
    )
    return F.when(F.col("table_name") == spec.name, measure)


def statement_cells(
    sheet_rows: DataFrame,
    scratch: Scratch,
    statements: Sequence[TableSpec] = STATEMENTS,
) -> DataFrame:
    """Unpivot statements to one row per statement row and year header.

    Adds ``column_no``, ``ticker``, ``measure``, ``year`` and ``amount``. The headers of each distinct
    layout are parsed once and materialized in ``scratch``. This gives Spark size statistics, so it
    broadcasts the layouts unless there are too many.
    """
    passthrough_cols = sheet_rows.drop("headers", "cells").columns
    df = sheet_rows.filter(F.col("table_name").isin([spec.name for spec in statements]))
    layouts = df.select("headers").distinct().withColumn("years", parse_header_years())
    ticker_column = find_column_matching(
        lambda header, index: F.col("years")[index].isNull() & names_ticker(header)
    )
    df = df.join(
        scratch.keep(layouts.withColumn("ticker_column", ticker_column)), "headers"
    )
    measure = F.coalesce(*map(_resolve_measure, statements))
    df = df.withColumns({"ticker": F.get("cells", "ticker_column"), "measure": measure})
    df = df.withColumn("ticker", clean_ticker(F.col("ticker"))).filter(
        "measure IS NOT NULL"
    )
    cells = df.select("*", F.posexplode_outer("years").alias("place", "year")).filter(
        "year IS NOT NULL"
    )
    column_no = (F.col("place") + 1).alias("column_no")
    raw_amount = F.get("cells", "place").alias("amount")
    cells = cells.select(
        *passthrough_cols, column_no, "ticker", "measure", "year", raw_amount
    )

    pct_measures = [
        field.name
        for spec in statements
        for field in spec.fields
        if field.cleaner is clean_percentage
    ]
    amount = clean_currency(F.col("amount"))
    if pct_measures:
        amount = F.when(
            F.col("measure").isin(pct_measures), clean_percentage(F.col("amount"))
        ).otherwise(amount)
    return cells.withColumn("amount", amount)


def pivot_measures(
    cells: DataFrame, spec: TableSpec, key: Sequence[str], precedence: Column
) -> DataFrame:
    """Pivot cells to one row per ``key``, with its minimum ``row_id`` and one column per measure in ``spec``.

    If several cells supply a measure, the one with the lowest ``precedence`` is used, even if its amount is null.
    """
    measures = [
        F.min_by("amount", F.when(F.col("measure") == name, precedence)).alias(name)
        for name in spec.measures
    ]
    return cells.groupBy(*key).agg(F.min("row_id").alias("row_id"), *measures)
