"""Shared helpers for screens and analytics: measures of listed companies, enriched with name and sector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.dedup import get_latest_records
from fundarium.operators.joins import build_company_directory
from fundarium.sources.warehouse import Tables

COMPANY_COLUMNS = ("company_id", "company_name", "ticker", "sector_name")


def join_company_details(df: DataFrame, tables: Tables) -> DataFrame:
    """Join name, ticker and sector onto rows already aggregated per company, dropping unknown companies."""
    return df.join(
        build_company_directory(tables["companies"], tables["sectors"]), "company_id"
    )


def get_latest_measures(tables: Tables, table_name: str, *columns: str) -> DataFrame:
    """Return each listed company with ``columns`` from its latest year in an annual table."""
    return join_company_details(
        get_latest_records(tables[table_name], "year", *columns), tables
    )


def collect_top_companies(top_companies: DataFrame) -> tuple[DataFrame, Column]:
    """Collect a top-k result to the driver and return it as a new DataFrame, with a filter on its company IDs.

    The filter is pushed down to the Parquet scan, so these companies can be looked up without full-table joins.
    """
    arrow_table = top_companies.toArrow()
    return top_companies.sparkSession.createDataFrame(arrow_table), F.col(
        "company_id"
    ).isin(arrow_table["company_id"].to_pylist())


def ticker_sort_order() -> list[Column]:
    """Return the tie-breaking sort order that makes results deterministic."""
    return [F.asc_nulls_last("ticker"), F.asc("company_id")]
