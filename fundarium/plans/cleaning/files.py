"""Jobs that read source files as raw strings, before any cleaning.

Both jobs read the ``source_files`` table of ``source``, falling back to the files in that directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.functions.sheets import NULL_TOKENS, find_column_by_name
from fundarium.schema import PRICE_SHEET_FIELDS
from fundarium.sources.csv_text import parse_csv_blocks
from fundarium.sources.files import FileSource, PathFileSource, TableFileSource
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, Warehouse, open_tables


def _file_status() -> Column:
    return F.expr("if(error IS NULL, 'OK', 'FAILED') AS status")


def _get_source_files(spark: SparkSession, source: Source) -> FileSource:
    tables = open_tables(spark, source)
    if isinstance(tables, Warehouse) and "source_files" not in tables:
        return PathFileSource(spark, {"any table": tables.root}, Scratch(spark))
    return TableFileSource(tables["source_files"])


def read_workbooks(
    spark: SparkSession, source: Source, sheet: int | str = 0, header_row: int = 1
) -> DataFrame:
    """Read every non-empty cell below the header row of each workbook's ``sheet``, with its position and header.

    An unreadable workbook produces a single row with status 'FAILED'.
    """
    rows = _get_source_files(spark, source).workbook_rows(sheet, header_row)
    cells = rows.select("*", F.posexplode_outer("cells").alias("place", "cell_text"))
    return cells.filter("cell_text IS NOT NULL OR error IS NOT NULL").select(
        "file_id",
        "row_no",
        F.expr("coalesce(place + 1, 0) AS column_no"),
        F.get("headers", "place").alias("header"),
        "cell_text",
        _file_status(),
    )


def read_csv_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read the eight price fields of every CSV record, resolving columns from each file's own header.

    A file with no records produces a single row with status 'FAILED'.
    """
    column_indexes = {
        field.name: find_column_by_name(*field.headers) for field in PRICE_SHEET_FIELDS
    }
    rows = parse_csv_blocks(
        _get_source_files(spark, source).csv_blocks().withColumns(column_indexes),
        null_tokens=(),
    )
    records = rows.withColumns({name: F.get("cells", name) for name in column_indexes})
    value_columns = (
        F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name)).alias(name)
        for name in column_indexes
    )
    return records.select("file_id", "row_no", *value_columns, _file_status())
