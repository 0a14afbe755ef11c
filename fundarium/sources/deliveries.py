"""Deliveries: batches of raw sheet rows to load, read from an input table or from files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import union_all
from fundarium.operators.numbering import number_by_position
from fundarium.operators.reshape import METRIC_HEADER
from fundarium.schema import PRICE_SHEET_FIELDS, STOCK_PRICES
from fundarium.sources.csv_text import parse_csv_blocks
from fundarium.sources.files import (
    FILE_KEY,
    FileSource,
    PathFileSource,
    TableFileSource,
)
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import FILE_TABLES, Source, open_tables

# Columns that identify a source file. Pre-parsed rows have a null file id.
FILE_COLUMNS = ["file_id", "source_file"]


@dataclass(frozen=True)
class Delivery:
    """The sheet ``rows`` for one table, sequenced by ``row_id``, and their source ``files`` if known.

    ``files`` includes files with no data rows, and has an ``error`` for each unreadable file.
    """

    rows: DataFrame
    files: DataFrame | None = None


# Opens the deliveries for the given table names. Data it materializes in scratch lasts for the duration of the load.
DeliverySource = Callable[[Sequence[str], Scratch], dict[str, Delivery]]


def _targets_tables(*tables: str) -> Column:
    return F.col("table_name").isin(*tables)


def filter_rows_for_table(sheet_rows_df: DataFrame, table: str) -> DataFrame:
    """Filter a ``sheet_rows`` table to one target table and add a null ``file_id``."""
    return sheet_rows_df.filter(_targets_tables(table)).withColumn(
        "file_id", F.lit(None).cast("bigint")
    )


def from_sheet_rows(spark: SparkSession, source: Source) -> DeliverySource:
    """Create a delivery source that reads the ``sheet_rows`` table of ``source``."""

    def open_deliveries(tables: Sequence[str], scratch: Scratch) -> dict[str, Delivery]:
        sheet_rows_df = open_tables(spark, source)["sheet_rows"]
        dfs_by_table = dict.fromkeys(tables, sheet_rows_df)
        # Prices are most of the data, so read them in place. Partition the rest once to avoid a full scan per table.
        if (
            len(
                non_price_tables := [
                    table for table in tables if table != STOCK_PRICES.name
                ]
            )
            > 2
        ):
            dfs_by_table |= dict.fromkeys(
                non_price_tables,
                scratch.keep(
                    sheet_rows_df.filter(_targets_tables(*non_price_tables)),
                    by="table_name",
                ),
            )
        return {
            table: Delivery(filter_rows_for_table(df, table))
            for table, df in dfs_by_table.items()
        }

    return open_deliveries


def read_source_files(spark: SparkSession, source: Source) -> DataFrame:
    """Union the tables of ``source`` that store input files as rows. File ids are unique per target table."""
    tables, (required, *optional) = open_tables(spark, source), FILE_TABLES
    return union_all(
        [tables[required], *(tables[name] for name in optional if name in tables)]
    )


def from_source_files(
    spark: SparkSession, source: Source, sheet: int | str = 0, header_row: int = 1
) -> DeliverySource:
    """Create a delivery source that reads ``source_files`` and, if present, ``flat_workbooks`` from ``source``."""

    def open_deliveries(tables: Sequence[str], scratch: Scratch) -> dict[str, Delivery]:
        file_source = TableFileSource(
            read_source_files(spark, source).filter(_targets_tables(*tables))
        )
        return _decode_deliveries(file_source, tables, scratch, sheet, header_row)

    return open_deliveries


def from_paths(
    spark: SparkSession,
    paths: Mapping[str, str],
    sheet: int | str = 0,
    header_row: int = 1,
) -> DeliverySource:
    """Create a delivery source that reads CSV files and workbooks from a file, directory or glob per table."""

    def open_deliveries(tables: Sequence[str], scratch: Scratch) -> dict[str, Delivery]:
        file_source = PathFileSource(
            spark, {table: str(paths[table]) for table in tables}, scratch
        )
        return _decode_deliveries(file_source, tables, scratch, sheet, header_row)

    return open_deliveries


def with_header_aliases(
    source: DeliverySource, aliases: Mapping[str, str]
) -> DeliverySource:
    """Wrap ``source`` to rename vendor-specific headers according to ``aliases``."""
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    headers = F.transform(
        "headers",
        lambda header: F.coalesce(F.try_element_at(alias_map, header), header),
    )
    return _with_columns(source, {"headers": headers})


def with_default_measure(source: DeliverySource, measure: str) -> DeliverySource:
    """Wrap ``source`` so that statement sheets without a metric column default to ``measure``."""
    has_metric_header = F.array_contains("headers", METRIC_HEADER)
    defaults = {"headers": METRIC_HEADER, "cells": measure}
    columns = {
        name: F.when(has_metric_header, F.col(name)).otherwise(
            F.array_prepend(name, defaults[name])
        )
        for name in defaults
    }
    return _with_columns(source, columns)


def _with_columns(source: DeliverySource, columns: dict[str, Column]) -> DeliverySource:
    def open_deliveries(tables: Sequence[str], scratch: Scratch) -> dict[str, Delivery]:
        deliveries = source(tables, scratch)
        return {
            table: replace(delivery, rows=delivery.rows.withColumns(columns))
            for table, delivery in deliveries.items()
        }

    return open_deliveries


def _decode_deliveries(
    file_source: FileSource,
    tables: Sequence[str],
    scratch: Scratch,
    sheet: int | str,
    header_row: int,
) -> dict[str, Delivery]:
    """Decode each file once and drop blank rows. ``row_id`` is ordered by ``file_id``, then row number."""
    listing_df = scratch.keep(
        number_by_position(
            file_source.listing, ["file_id"], "file_no", within=["table_name"]
        )
    )
    # Each workbook is decoded by a single task, so rebalance its rows to avoid skew.
    decoded_df = parse_csv_blocks(file_source.csv_blocks()).unionByName(
        file_source.workbook_rows(sheet, header_row).hint("rebalance")
    )
    any_price_field = F.coalesce(*(field.raw() for field in PRICE_SHEET_FIELDS))
    any_value = F.when(_targets_tables(STOCK_PRICES.name), any_price_field).otherwise(
        F.array_max("cells")
    )
    decoded_df = decoded_df.withColumn("is_blank", any_value.isNull()).join(
        listing_df, FILE_KEY
    )
    decoded_df = scratch.keep(decoded_df, by="table_name" if len(tables) > 1 else None)

    row_id = (F.shiftleft("file_no", 31) + F.col("row_no")).alias("row_id")
    source_file = F.col("file_name").alias("source_file")

    def build_delivery(table: str) -> Delivery:
        rows_df = decoded_df.filter(_targets_tables(table))
        errors_df = rows_df.filter("error IS NOT NULL").select("file_id", "error")
        return Delivery(
            rows_df.filter("NOT is_blank").select(
                row_id, "file_id", source_file, "table_name", "headers", "cells"
            ),
            listing_df.filter(_targets_tables(table))
            .select("file_id", source_file)
            .join(errors_df, "file_id", "left"),
        )

    return {table: build_delivery(table) for table in tables}
