"""Sources for CSV files and workbooks, stored either as table rows or on a file system.

Both sources expose a ``listing`` of table_name, file_id and file_name. They return CSV files as
``csv_text`` blocks, and workbooks as rows with ``row_no``, ``headers`` and ``cells``. An unreadable
file produces a single block, or a single row 0, with an ``error``, and does not affect other files.
"""

import errno
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundarium.functions.sheets import replace_null_tokens
from fundarium.operators.joins import union_all
from fundarium.operators.numbering import with_preceding_sum
from fundarium.operators.partitioning import repartition_scan
from fundarium.sources import xlsx
from fundarium.sources.csv_text import (
    NO_RECORDS_ERROR,
    build_blocks_from_contents,
    build_blocks_from_lines,
)
from fundarium.sources.filesystem import FileSystem
from fundarium.sources.scratch import Scratch

cloudpickle.register_pickle_by_value(xlsx)

FILE_KEY = ["table_name", "file_id"]

_PATH_KEY = ["table_name", "path"]
_ROW_SCHEMA = "row_no int, headers array<string>, cells array<string>, error string"
_CSV_NAMES = "*.[cC][sS][vV]"
_WORKBOOK_NAMES = "*.[xX][lL][sS][xX]"
_HIDDEN_FILE_ERROR = "Unreadable file: Spark does not open a file or folder whose name starts with '_' or '.'"


class MissingSourceError(FileNotFoundError):
    """Raised when a table's input path matches no file or directory."""

    def __init__(self, table: str, path: str):
        super().__init__(errno.ENOENT, "No such file or folder", path)
        self.table = table


def _is_csv(col_name: str) -> Column:
    """Check whether a file name has a CSV extension. All other files are treated as workbooks."""
    return F.col(col_name).rlike(r"(?i)\.csv\z")


def _decode_workbooks(files: DataFrame, sheet: int | str, header_row: int) -> DataFrame:
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(_ROW_SCHEMA)]
    )
    rows_df = files.mapInArrow(
        partial(xlsx.decode_workbooks, sheet=sheet, header_row=header_row), schema
    )
    return rows_df.withColumns(
        {name: replace_null_tokens(name) for name in ("headers", "cells")}
    )


class TableFileSource:
    """Reads files stored as table rows with a binary ``content`` column."""

    def __init__(self, files: DataFrame):
        self._files = files
        self.listing = files.select(*FILE_KEY, "file_name")

    def csv_blocks(self) -> DataFrame:
        return build_blocks_from_contents(
            self._files.filter(_is_csv("file_name")).select(*FILE_KEY, "content")
        )

    def workbook_rows(self, sheet: int | str, header_row: int) -> DataFrame:
        """Read the rows below ``header_row`` from each workbook. ``sheet`` is a name or a zero-based index."""
        workbooks_df = self._files.filter(~_is_csv("file_name")).select(
            *FILE_KEY, "content"
        )
        return _decode_workbooks(
            repartition_scan(workbooks_df, always=True), sheet, header_row
        )


class PathFileSource:
    """Reads files from one path per table: a file, directory or glob pattern. File ids are assigned in path order.

    Files are decoded in the tasks that scan them, and their ids are joined afterwards.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], scratch: Scratch):
        for table, path in paths.items():
            if not FileSystem(spark, path).count(path):
                raise MissingSourceError(table, path)
        self._spark = spark
        self._paths = paths
        self._scratch = scratch
        self._contents = union_all(self._scans("binaryFile"))

        paths_df = union_all(
            [
                self._contents.select(*_PATH_KEY, F.lit(True).alias("scanned")),
                *self._named_files(),
            ]
        )
        files_df = paths_df.groupBy(_PATH_KEY).agg(
            *(F.bool_or(flag).alias(flag) for flag in ("scanned", "hidden"))
        )
        files_df = with_preceding_sum(
            files_df, ["path", "table_name"], F.lit(1), "file_id", scratch
        )
        file_cols = {
            "file_id": F.col("file_id") + 1,
            "file_name": F.substring_index("path", "/", -1),
        }
        self._files = scratch.keep(files_df.withColumns(file_cols))
        self.listing = self._files.select(*FILE_KEY, "file_name")

    def _scans(self, file_format: str, **options: str) -> Iterator[DataFrame]:
        for table, path in self._paths.items():
            scan_df = self._spark.read.load(
                path, file_format, recursiveFileLookup=True, **options
            )
            yield scan_df.select("*", "_metadata", F.lit(table).alias("table_name"))

    def _named_files(self) -> Iterator[DataFrame]:
        """List all CSV files and workbooks. Spark scans skip empty and hidden files, which must still be audited."""
        for table, path in self._paths.items():
            fs, depth = FileSystem(self._spark, path), 0
            paths_df = fs.path_table(path).filter(
                F.col("path").rlike(r"(?i)\.(csv|xlsx)\z")
            )
            while fs.count(path):
                is_hidden = F.substring_index("path", "/", -max(depth, 1)).rlike(
                    "(^|/)[_.]"
                )
                yield paths_df.select(
                    F.lit(table).alias("table_name"), "path", is_hidden.alias("hidden")
                )
                paths_df = fs.path_table(f"{path}/{{{_CSV_NAMES},{_WORKBOOK_NAMES}}}")
                path, depth = f"{path}/*", depth + 1

    def _with_ids(
        self, decoded_df: DataFrame, unread_df: DataFrame, error: str
    ) -> DataFrame:
        errors_df = unread_df.select(
            *FILE_KEY,
            F.when(F.col("hidden"), _HIDDEN_FILE_ERROR).otherwise(error).alias("error"),
        )
        return union_all(
            [
                decoded_df.join(
                    self._files.select(*_PATH_KEY, "file_id"), _PATH_KEY
                ).drop("path"),
                errors_df,
            ]
        )

    def csv_blocks(self) -> DataFrame:
        split_offset = F.col("_metadata.file_block_start").alias("split")
        position = F.struct(split_offset, F.monotonically_increasing_id().alias("line"))
        lines_df = union_all(
            self._scans("text", lineSep="\n", pathGlobFilter=_CSV_NAMES)
        ).select(
            "table_name",
            F.col("_metadata.file_path").alias("path"),
            position.alias("place"),
            F.make_valid_utf8("value").alias("text"),
        )
        blocks_df = build_blocks_from_lines(lines_df, _PATH_KEY, self._scratch)
        blocks_df = blocks_df.withColumn(
            "path", F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        )
        read_paths_df = blocks_df.filter("first_no = 1").select(_PATH_KEY)
        unread_df = self._files.filter(_is_csv("path")).join(
            read_paths_df, _PATH_KEY, "left_anti"
        )
        return self._with_ids(blocks_df, unread_df, NO_RECORDS_ERROR)

    def workbook_rows(self, sheet: int | str, header_row: int) -> DataFrame:
        """Read the rows below ``header_row`` from each workbook. ``sheet`` is a name or a zero-based index."""
        workbooks_df = self._contents.filter(~_is_csv("_metadata.file_name")).select(
            *_PATH_KEY, "content"
        )
        unread_df = self._files.filter(~_is_csv("path") & F.col("scanned").isNull())
        rows_df = self._with_ids(
            _decode_workbooks(workbooks_df, sheet, header_row),
            unread_df,
            "Unreadable workbook: empty",
        )
        return rows_df.fillna({"row_no": 0})


FileSource = TableFileSource | PathFileSource
