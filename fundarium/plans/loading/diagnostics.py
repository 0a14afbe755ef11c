"""Pre-load diagnostics for deliveries: report which rows and headers would fail or be ignored, and why."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.functions.dates import clean_fiscal_year
from fundarium.functions.sheets import get_cell_matching, names_ticker
from fundarium.functions.text import clean_ticker
from fundarium.operators.joins import join_lookup
from fundarium.operators.reshape import METRIC_HEADER
from fundarium.plans.loading.candidates import build_candidates
from fundarium.plans.loading.verdicts import judge, reason_code
from fundarium.schema import (
    COMPANIES,
    COMPANY_DATE_KEY,
    SHEET_FIELDS,
    STATEMENTS,
    STOCK_PRICES,
)
from fundarium.sources.deliveries import filter_rows_for_table
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables


def _is_statement() -> Column:
    return F.col("table_name").isin([spec.name for spec in STATEMENTS])


def explain_price_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the price load and return each delivered row's company and outcome, including any rejection reason."""
    tables = open_tables(spark, source)
    price_rows = filter_rows_for_table(tables["sheet_rows"], STOCK_PRICES.name)
    with Scratch(spark) as scratch:
        candidates = scratch.keep(
            build_candidates(STOCK_PRICES, price_rows, tables[COMPANIES.name], scratch)
        )
        validated = judge(
            candidates, tables[STOCK_PRICES.name], STOCK_PRICES
        ).withColumn("outcome", reason_code())
        return Scratch(spark).keep(
            validated.select(
                "row_id", "source_file", "ticker", *COMPANY_DATE_KEY, "outcome"
            )
        )


def unknown_tickers(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickers in price and statement sheets that match no stored company, with their row counts.

    ``announced`` is true if the ticker appears in a delivered company sheet, so a full load may still resolve it.
    """
    tables = open_tables(spark, source)
    table_name = F.col("table_name")
    rows = tables["sheet_rows"].filter(
        _is_statement() | table_name.isin(STOCK_PRICES.name, COMPANIES.name)
    )
    raw_ticker = F.when(_is_statement(), get_cell_matching(names_ticker)).otherwise(
        COMPANIES["ticker"].raw()
    )
    is_reference = table_name != COMPANIES.name
    occurrences = rows.select(
        raw_ticker.alias("raw"),
        F.when(is_reference, F.col("source_file")).alias("used_in"),
        F.when(is_reference, F.col("received_at")).alias("used_at"),
    )
    ticker_stats = occurrences.groupBy(clean_ticker(F.col("raw")).alias("ticker")).agg(
        F.count("used_in").alias("sheet_rows"),
        F.count_distinct("used_in").alias("files"),
        F.min("used_at").alias("first_received_at"),
        F.bool_or(F.isnull("used_in")).alias("announced"),
    )
    known_tickers = tables[COMPANIES.name].select("ticker").distinct()
    return join_lookup(
        ticker_stats.filter("ticker IS NOT NULL AND sheet_rows > 0"),
        known_tickers,
        ["ticker"],
        "left_anti",
    )


def _normalize_header(header: Column) -> Column:
    return F.regexp_replace(F.lower(header), "[^a-z]", "")


def _resolve_header_field(
    header: Column, normalize: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Map a header to a field of the row's table or a fiscal year, comparing labels after applying ``normalize``."""
    mappings_sql = ", ".join(
        f"struct('{table}' AS table_name, '{label}' AS header, '{field.name}' AS field)"
        for table, fields in SHEET_FIELDS.items()
        for field in fields
        for label in field.headers
    )
    matches = F.filter(
        F.expr(f"array({mappings_sql})"),
        lambda mapping: (mapping.table_name == F.col("table_name"))
        & (normalize(mapping.header) == normalize(header)),
    )
    statement_field = F.coalesce(
        clean_fiscal_year(header).cast("string"),
        F.when(names_ticker(header), "ticker").when(
            normalize(header) == normalize(F.lit(METRIC_HEADER)), METRIC_HEADER
        ),
    )
    return F.when(_is_statement(), statement_field).otherwise(F.get(matches.field, 0))


def unrecognized_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headers that each table's loader ignores, with the number of affected files and rows.

    ``problem`` is 'shadowed' if an earlier header maps to the same field or fiscal year, which is
    then given in ``resembles``. Otherwise it is 'unknown', and ``resembles`` is the field that the
    header would match if case, spaces and punctuation were ignored.
    """
    layouts = (
        open_tables(spark, source)["sheet_rows"]
        .groupBy("table_name", "source_file", "headers")
        .count()
    )
    layouts = layouts.withColumn(
        "fields", F.transform("headers", lambda header: _resolve_header_field(header))
    )

    def classify_header(header: Column, index: Column) -> Column:
        field = F.col("fields")[index]
        problem = F.when(field.isNull(), "unknown").when(
            F.array_position("fields", field) <= index, "shadowed"
        )
        return F.struct(header.alias("header"), problem.alias("problem"))

    classified = layouts.select(
        "*", F.inline(F.array_distinct(F.transform("headers", classify_header)))
    )
    ignored = classified.filter("header IS NOT NULL AND problem IS NOT NULL").groupBy(
        "table_name", "header", "problem"
    )
    header_counts = ignored.agg(
        F.count_distinct("source_file").alias("files"),
        F.sum("count").alias("sheet_rows"),
    )
    return header_counts.withColumn(
        "resembles", _resolve_header_field(F.col("header"), _normalize_header)
    )
