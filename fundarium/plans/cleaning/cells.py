"""Jobs that apply each cleaning function to the raw cells it handles.

These jobs preview, cell by cell, how a load would clean its input. Only the distinct header listing
needs an aggregation, and all of them run entirely in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.functions.dates import clean_fiscal_year
from fundarium.functions.numbers import clean_currency, clean_percentage
from fundarium.functions.sheets import (
    get_cell_by_header,
    get_cell_matching,
    find_column_by_name,
    names_ticker,
)
from fundarium.functions.text import clean_missing, clean_ticker, clean_url
from fundarium.operators.partitioning import repartition_scan
from fundarium.operators.reshape import (
    METRIC_HEADER,
    extract_cleaned_fields,
    statement_cells,
)
from fundarium.schema import COMPANIES, FILINGS, PROS_AND_CONS, STOCK_PRICES, TableSpec
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables


def _read_sheet_rows(
    spark: SparkSession, source: Source, *specs: TableSpec
) -> DataFrame:
    rows = repartition_scan(open_tables(spark, source)["sheet_rows"])
    return (
        rows.filter(F.col("table_name").isin([spec.name for spec in specs]))
        if specs
        else rows
    )


def _explode_cells(rows: DataFrame, *extra_columns: str) -> DataFrame:
    cells = rows.select(
        "row_id", *extra_columns, F.posexplode("cells").alias("place", "raw_cell")
    )
    return cells.select(
        "row_id", *extra_columns, (F.col("place") + 1).alias("column_no"), "raw_cell"
    )


def _explode_metric_cells(rows: DataFrame, condition: Column) -> DataFrame:
    """Explode the cells to the right of the metric label, for statement rows matching ``condition``."""
    metric_rows = rows.filter(condition).withColumn(
        "label_no", find_column_by_name(METRIC_HEADER) + 1
    )
    return (
        _explode_cells(metric_rows, "label_no")
        .filter("column_no > label_no")
        .drop("label_no")
    )


def stripped_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Trim leading and trailing whitespace from every raw cell, converting blank cells to null."""
    cells = _explode_cells(_read_sheet_rows(spark, source))
    return cells.select(
        "row_id", "column_no", clean_missing(F.col("raw_cell")).alias("cleaned")
    )


def header_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct headers of each file, with the fiscal year parsed from each, if any."""
    layouts = (
        open_tables(spark, source)["sheet_rows"]
        .select("source_file", "headers")
        .distinct()
    )
    headers = layouts.select(
        "source_file", F.explode("headers").alias("header")
    ).filter("header IS NOT NULL")
    return headers.distinct().withColumn("year", clean_fiscal_year(F.col("header")))


def tickers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and normalized ticker of every row whose sheet has a ticker column."""
    rows = _read_sheet_rows(spark, source).filter(F.exists("headers", names_ticker))
    raw_tickers = rows.select(
        "row_id", get_cell_matching(names_ticker).alias("raw_ticker")
    )
    return raw_tickers.withColumn("ticker", clean_ticker(F.col("raw_ticker")))


def company_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and cleaned company name of every row in the company sheets."""
    name_field = COMPANIES["company_name"]
    raw_names = _read_sheet_rows(spark, source, COMPANIES).select(
        "row_id", name_field.raw().alias("raw_name")
    )
    return raw_names.withColumn(name_field.name, name_field.clean(F.col("raw_name")))


def percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the cells of statement rows whose label ends in '%' as percentages."""
    cells = _explode_metric_cells(
        _read_sheet_rows(spark, source), get_cell_by_header(METRIC_HEADER).endswith("%")
    )
    return cells.withColumn("pct", clean_percentage(F.col("raw_cell")))


def amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the cells of statement rows whose label does not end in '%' as currency amounts."""
    cells = _explode_metric_cells(
        _read_sheet_rows(spark, source),
        ~get_cell_by_header(METRIC_HEADER).endswith("%"),
    )
    return cells.withColumn("amount", clean_currency(F.col("raw_cell")))


def note_texts(
    spark: SparkSession, source: Source, preview_length: int = 200
) -> DataFrame:
    """Return the full cleaned text of every note, with a truncated preview for listings."""
    notes = extract_cleaned_fields(
        _read_sheet_rows(spark, source, PROS_AND_CONS), [PROS_AND_CONS["description"]]
    )
    text = F.col("description")
    return notes.select(
        "row_id",
        text.alias("cleaned"),
        F.substring(text, 1, preview_length).alias("shortened"),
    )


def web_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and normalized URL of every company website and filing."""
    url_column = F.when(
        F.col("table_name") == COMPANIES.name, COMPANIES["website"].raw()
    ).otherwise(FILINGS["url"].raw())
    raw_urls = _read_sheet_rows(spark, source, COMPANIES, FILINGS).select(
        "row_id", url_column.alias("raw_url")
    )
    return raw_urls.withColumn("url", clean_url(F.col("raw_url")))


def price_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw date string and parsed trading date of every price row."""
    date_field = STOCK_PRICES["price_date"]
    raw_dates = _read_sheet_rows(spark, source, STOCK_PRICES).select(
        "row_id", date_field.raw().alias("raw_date")
    )
    return raw_dates.withColumn(date_field.name, date_field.clean(F.col("raw_date")))


def price_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Strictly parse the five prices and the volume of every price row as numbers."""
    fields = [STOCK_PRICES[name] for name in STOCK_PRICES.measures]
    return extract_cleaned_fields(
        _read_sheet_rows(spark, source, STOCK_PRICES), fields
    ).select("row_id", *STOCK_PRICES.measures)


def unpivot_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the three wide statements to long format, with one cleaned cell per measure and fiscal year."""
    cells = statement_cells(_read_sheet_rows(spark, source), Scratch(spark))
    return cells.select(
        "row_id",
        "column_no",
        "table_name",
        "source_file",
        "ticker",
        "measure",
        "year",
        "amount",
    )
