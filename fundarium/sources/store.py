"""A directory of plain Parquet and CSV tables, updated by staging data and committing it with renames.

A table is stored as ``<name>.parquet`` or ``<name>.csv``. New rows are written to ``_staging`` and then
renamed to become the table or one of its partitions, a subdirectory such as ``load=7``. A load is committed
by that single rename, which moves no existing data. Single-file and unpartitioned tables cannot hold
subdirectories, so their loads are stored alongside them in ``<name>.added.parquet``.

A transaction that needs several renames first backs up the data it replaces to ``_pending``. The final rename
commits it by moving that backup to ``_replaced``. Until then, readers see the backed-up version, and an error
or the next write rolls the transaction back. Only one process may write to a directory at a time.
"""

import errno
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundarium.sources.filesystem import FileSystem

# These options preserve any string in a CSV round trip, including line breaks and leading or trailing whitespace.
_CSV_OPTIONS = {
    "format": "csv",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Holds the rows of a load-partitioned table after a rewrite. Load IDs are URL-encoded, so none can collide with it.
_INITIAL_PARTITION = "load=@initial"
# Used in _pending and _replaced: the name of a full-table backup, and the suffix marking a target that did not exist.
_WHOLE, _NOTHING = "all", "@nothing"


class StagedBatch(NamedTuple):
    """Rows staged in ``folder``, to be published as ``table`` or as its partition ``part``."""

    table: str
    folder: str
    part: str | None = None


def get_load_partition(load_id: str) -> str:
    """Return the name of the partition that holds a load's rows."""
    return f"load={quote(load_id, safe='')}"


def _get_format_options(table: str) -> dict[str, str]:
    return _CSV_OPTIONS if table.endswith(".csv") else {"format": "parquet"}


def _get_table_folder(table: str) -> str:
    return table if table.endswith(".csv") else f"{table}.parquet"


def _get_appended_table_name(table: str) -> str:
    return (
        f"{table.removesuffix('.csv')}.added.csv"
        if table.endswith(".csv")
        else f"{table}.added"
    )


def _get_basename(path: str) -> str:
    return path.rpartition("/")[2].removesuffix(_NOTHING)


class TableStore:
    """A store for the tables under ``root``. Names ending in '.csv' are CSV with a header; all others are Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, str(root))
        self.root = self.files.absolute(str(root))

    def path(self, table: str, partition: str | None = None) -> str:
        return "/".join(filter(None, (self.root, _get_table_folder(table), partition)))

    def _versions(self, folder: str, table: str) -> str:
        """Return a table's backup path within ``folder``, a subdirectory of _pending or _replaced."""
        return f"{self.root}/{folder}/{quote(table, safe='')}"

    def _published(self, table: str, partition: str | None = None) -> list[str]:
        """Return the paths of a table or partition as of the last committed transaction."""
        backups = {
            _get_basename(path): path
            for path in self.files.paths(f"{self._versions('_pending/*', table)}/*")
        }
        table_path = backups.pop(_WHOLE, self.path(table))
        if partition:
            paths = [backups.get(partition, f"{table_path}/{partition}")]
        elif backups:
            paths = (
                {
                    _get_basename(path): path
                    for path in self.files.paths(f"{table_path}/*=*")
                }
                | backups
            ).values()
        else:
            paths = [table_path]
        return [
            path
            for path in paths
            if not path.endswith(_NOTHING) and self.files.exists(path)
        ]

    def locations(self, table: str) -> list[str]:
        """Return the files or directories that make up a table, or an empty list if it does not exist."""
        return self._published(table) + self._published(_get_appended_table_name(table))

    def __contains__(self, table: str) -> bool:
        return bool(self.locations(table))

    def _consists_of_loads(self, table: str) -> bool:
        paths = self._published(table)
        return any(
            _get_basename(path).startswith("load=")
            or self.files.count(f"{path}/load=*")
            for path in paths
        )

    def _holder(self, table: str, partition: str | None) -> str:
        """Return the name of the table that stores a partition. For a load, this may be the ``.added`` table."""
        is_load = partition and partition.startswith("load=")
        return (
            _get_appended_table_name(table)
            if is_load and not self._consists_of_loads(table) and table in self
            else table
        )

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table without its partition column. Raise ``FileNotFoundError`` if it does not exist."""
        if not (locations := self.locations(table)):
            raise FileNotFoundError(
                errno.ENOENT, "No such table or report", self.path(table)
            )
        return self._load(table, locations, schema)

    def read_parts(
        self, table: str, partitions: Iterable[str | None], schema: StructType | str
    ) -> DataFrame:
        """Read the given ``partitions`` without listing others, skipping missing ones. None means the whole table."""
        paths = [
            path
            for partition in partitions
            for path in self._published(self._holder(table, partition), partition)
        ]
        return self._load(table, paths, schema)

    def _load(
        self, table: str, paths: list[str], schema: StructType | str | None
    ) -> DataFrame:
        return self.spark.read.load(
            paths,
            schema=schema,
            recursiveFileLookup=True,
            mode="FAILFAST",
            **_get_format_options(table),
        )

    def note(self, table: str, partition: str | None = None) -> str | None:
        """Return the metadata note that the table or partition was staged with, if any."""
        note_paths = (
            f"{path}/_NOTE"
            for path in self._published(self._holder(table, partition), partition)
        )
        return next(
            (
                self.files.read_text(path)
                for path in note_paths
                if self.files.exists(path)
            ),
            None,
        )

    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether a load was ever committed to the table, even if the table has since been rewritten."""
        partition = get_load_partition(load_id)
        return any(
            self._published(name, partition)
            or self.files.count(
                f"{self._versions('_replaced/*', name)}/{_WHOLE}/{partition}"
            )
            for name in (table, _get_appended_table_name(table))
        )

    def loads(self, table: str) -> dict[str, str]:
        """Return the names of a table's load partitions in this store, keyed by path."""
        folders = self.files.paths(self.path(self._holder(table, "load="), "load=*"))
        return {folder: _get_basename(folder) for folder in folders}

    def state_of(self, table: str) -> str:
        """Return a fingerprint that changes whenever a load is added, or the table or one of its loads is replaced."""
        names = table, _get_appended_table_name(table)
        load_counts = [self.files.count(self.path(name, "load=*")) for name in names]
        replace_count = sum(
            self.files.count(self._versions("_replaced/*", name)) for name in names
        )
        return f"{load_counts} loads, replaced {replace_count} times"

    def _unused_path(self) -> str:
        return f"{self.root}/_staging/{uuid4().hex}"

    def stage(
        self,
        table: str,
        rows: DataFrame,
        partition: str | None = None,
        by: str | None = None,
        note: str | None = None,
    ) -> StagedBatch:
        """Write rows to the staging area, where readers cannot see them, optionally partitioned by the column ``by``.

        A load-partitioned table keeps that layout after a rewrite, so that it can accept further loads.
        """
        folder = self._unused_path()
        as_load = not (partition or by) and self._consists_of_loads(table)
        rows.write.save(
            f"{folder}/{_INITIAL_PARTITION}" if as_load else folder,
            partitionBy=by,
            **_get_format_options(table),
        )
        if note:
            self.files.create_text(f"{folder}/_NOTE", note)
        return StagedBatch(self._holder(table, partition), folder, partition)

    def publish(self, *batches: StagedBatch) -> None:
        """Commit all ``batches`` atomically. On failure, every table is left unchanged."""
        for table in {
            name
            for batch in batches
            for name in (batch.table, _get_appended_table_name(batch.table))
        }:
            self.recover(table)
        moves = {(batch.table, batch.part): batch.folder for batch in batches}
        stale_tables = (
            _get_appended_table_name(batch.table) for batch in batches if not batch.part
        )
        moves |= {
            (table, None): None
            for table in stale_tables
            if self.files.exists(self.path(table))
        }
        if len(moves) > 1 or not all(self._is_free(*target) for target in moves):
            self._exchange(moves)
        else:
            for target, folder in moves.items():
                self.files.move(folder, self.path(*target))

    def _is_free(self, table: str, partition: str | None) -> bool:
        """Return whether the table or partition can be created with a single rename."""
        return not self.files.exists(self.path(table, partition)) and (
            not partition or self.files.exists(self.path(table))
        )

    def _exchange(self, moves: dict[tuple[str, str | None], str | None]) -> None:
        """Replace each table or partition with its staged folder, or remove it if None, in one transaction."""
        transaction_id = uuid4().hex
        try:
            for (table, partition), folder in moves.items():
                target, backup_dir = self.path(table, partition), self._versions(
                    f"_pending/{transaction_id}", table
                )
                backup_path = f"{backup_dir}/{partition if partition and self.files.exists(self.path(table)) else _WHOLE}"
                if self.files.exists(target):
                    self.files.move(target, backup_path)
                else:
                    self.files.create_text(backup_path + _NOTHING, "")
                if folder:
                    self.files.move(folder, target)
            self.files.move(
                f"{self.root}/_pending/{transaction_id}",
                f"{self.root}/_replaced/{transaction_id}",
            )
        finally:
            for pending_dir in self.files.paths(
                f"{self.root}/_pending/{transaction_id}"
            ):
                self._undo(pending_dir)

    def recover(self, table: str | None = None) -> None:
        """Roll back transactions that were interrupted between renames, for one ``table`` or for all tables."""
        for pending_dir in self.files.paths(f"{self.root}/_pending/*"):
            if table is None or self.files.exists(
                self._versions(f"_pending/{_get_basename(pending_dir)}", table)
            ):
                self._undo(pending_dir)

    def _undo(self, pending_dir: str) -> None:
        for backup_path in self.files.paths(f"{pending_dir}/*/*"):
            table = unquote(backup_path.split("/")[-2])
            partition = _get_basename(backup_path)
            target = self.path(table, None if partition == _WHOLE else partition)
            if self.files.exists(target):
                self.files.move(target, self._unused_path())
            if not backup_path.endswith(_NOTHING):
                self.files.move(backup_path, target)
        self.files.move(pending_dir, self._unused_path())

    def replace(
        self,
        table: str,
        rows: DataFrame,
        by: str | None = None,
        note: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, even if the DataFrame is empty."""
        self.publish(self.stage(table, rows, by=by, note=note))

    def append(self, table: str, rows: DataFrame, by: str | None = None) -> None:
        """Append to a report or log using Spark's append mode. This is not atomic: readers may see a partial write."""
        self.recover(table)
        rows.write.save(
            self.path(table),
            mode="append",
            partitionBy=by,
            **_get_format_options(table),
        )

    def save(self, table: str, rows: DataFrame, replace: bool = False) -> int:
        """Append rows as one load, or overwrite the table, and return the row count. Empty input changes nothing."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        batch = self.stage(
            table, observed_df, None if replace else get_load_partition(uuid4().hex)
        )
        if row_count := observation.get["rows"]:
            self.publish(batch)
        else:
            self.files.remove_own(batch.folder)
        return row_count
