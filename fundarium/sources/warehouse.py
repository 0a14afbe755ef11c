"""Access to warehouse tables and raw deliveries by name, using their declared schemas."""

import json
import os
from collections.abc import Iterable, Mapping
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundarium.schema import TABLES, TableSpec
from fundarium.session import parallel_map
from fundarium.sources.scratch import new_scratch_path
from fundarium.sources.store import StagedBatch, TableStore, get_load_partition

# Tables that store delivered files as binary content. The second, for the flat tables' workbooks, is optional.
FILE_TABLES = ("source_files", "flat_workbooks")

_BASE_LINK = "_BASE"

SCHEMAS = {
    **{name: spec.ddl for name, spec in TABLES.items()},
    "sheet_rows": (
        "row_id bigint, source_file string, table_name string, received_at timestamp, "
        "headers array<string>, cells array<string>"
    ),
    **dict.fromkeys(
        FILE_TABLES,
        "file_id bigint, file_name string, table_name string, received_at timestamp, content binary",
    ),
}


class ChangeRejectedError(ValueError):
    """Raised when a change would lose or conflict with existing rows. No part of the change is applied."""


def _id_floor_path(table: str) -> str:
    return f"id_floors/{table}"


class Warehouse(TableStore):
    """A table store with declared schemas: ``warehouse["companies"]`` reads the current version of that table.

    A *working copy* references a base warehouse, which it never modifies. Until the copy overwrites a table,
    reads return the base table plus the loads in the copy's own ``<table>.added.parquet``.
    """

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table, SCHEMAS[table])

    @cached_property
    def base(self) -> "Warehouse | None":
        link_path = f"{self.root}/{_BASE_LINK}"
        return (
            Warehouse(self.spark, self.files.read_text(link_path))
            if self.files.exists(link_path)
            else None
        )

    def locations(self, table: str) -> list[str]:
        base_paths = (
            self.base.locations(table)
            if self.base and not self._published(table)
            else []
        )
        return base_paths + super().locations(table)

    def or_empty(self, table: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
        return (
            self[table]
            if table in self
            else create_empty_df(self.spark, SCHEMAS[table])
        )

    def missing_columns(self, table: str) -> list[str]:
        """Return the declared columns that are missing from the stored schema of the table or any of its loads."""
        folders = [
            path
            for location in self.locations(table)
            for path in self.files.paths(f"{location}/load=*") or [location]
        ]
        stored_columns = parallel_map(
            self.spark,
            lambda folder: self._load(table, [folder], None).columns,
            folders,
        )
        return [
            column
            for column in TABLES[table].types
            if any(column not in columns for columns in stored_columns)
        ]

    def create_tables(self) -> None:
        """Create any of the ten declared tables that do not exist yet, each as a single empty load."""

        def stage_empty_table(name: str) -> StagedBatch:
            return self.stage_table(TABLES[name], self.or_empty(name), uuid4().hex)

        self.recover()
        self.publish(
            *parallel_map(
                self.spark,
                stage_empty_table,
                [name for name in TABLES if name not in self],
            )
        )

    def stage_table(
        self,
        spec: TableSpec,
        df: DataFrame,
        load_id: str | None = None,
        note: str | None = None,
    ) -> StagedBatch:
        """Stage rows as the whole table, or as one load if ``load_id`` is given."""
        return self.stage_part(
            spec, df, None if load_id is None else get_load_partition(load_id), note
        )

    def stage_part(
        self,
        spec: TableSpec,
        df: DataFrame,
        partition: str | None,
        note: str | None = None,
    ) -> StagedBatch:
        """Stage rows conformed to the declared schema as one ``partition``, or as the whole table if it is None.

        Each file is sorted by company, so that Parquet statistics enable data skipping without an index.
        """
        return self.stage(
            spec.name,
            spec.conform(df).sortWithinPartitions(*spec.clustering),
            partition,
            note=note,
        )

    def stage_rewrite(
        self, spec: TableSpec, df: DataFrame, predecessor: "Tables | None" = None
    ) -> StagedBatch:
        """Stage a full overwrite of a table, recording its ID high-water mark in the metadata note.

        If the rows come from another set of tables, pass it as ``predecessor`` to include its IDs in the mark.
        """
        high_water_marks = [
            get_id_high_water_mark(tables, spec)
            for tables in (self, predecessor)
            if tables is not None
        ]
        return self.stage_table(
            spec, df, note=json.dumps({"id_floor": _max_non_null(*high_water_marks)})
        )

    def id_floor(self, table: str) -> int | None:
        """Return the ID high-water mark recorded when the table was last rewritten or had its floor raised."""
        if notes := [
            note for name in (table, _id_floor_path(table)) if (note := self.note(name))
        ]:
            return _max_non_null(*(json.loads(note)["id_floor"] for note in notes))
        return self.base.id_floor(table) if self.base else None

    def raise_id_floors(self, specs: Iterable[TableSpec]) -> None:
        """Persist each table's ID high-water mark separately, so its latest rows can be deleted without a rewrite."""

        def stage_id_floor(spec: TableSpec) -> StagedBatch:
            floor = get_id_high_water_mark(self, spec)
            floor_df = self.spark.range(1, numPartitions=1).select(
                F.lit(floor).cast("bigint").alias("id_floor")
            )
            return self.stage(
                _id_floor_path(spec.name),
                floor_df,
                note=json.dumps({"id_floor": floor}),
            )

        self.publish(*parallel_map(self.spark, stage_id_floor, specs))

    def replace_tables(
        self, tables: Mapping[str, DataFrame], predecessor: "Tables | None" = None
    ) -> None:
        """Stage all the given tables, declared or not, then overwrite them in one transaction."""

        def stage_replacement(name: str) -> StagedBatch:
            if name in TABLES:
                return self.stage_rewrite(TABLES[name], tables[name], predecessor)
            return self.stage(name, tables[name])

        self.publish(*parallel_map(self.spark, stage_replacement, tables))

    def rows_of_load(self, table: str, load_id: str) -> DataFrame:
        return self.read_parts(table, [get_load_partition(load_id)], SCHEMAS[table])


Tables = Warehouse | Mapping[str, DataFrame]
Source = str | os.PathLike | Tables


def _max_non_null(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def get_id_high_water_mark(tables: Tables, spec: TableSpec) -> int | None:
    """Return a table's maximum ID. For a warehouse table, this includes IDs that have since been deleted."""
    if spec.name not in tables:
        return None
    floor = tables.id_floor(spec.name) if isinstance(tables, Warehouse) else None
    return _max_non_null(floor, tables[spec.name].agg(F.max(spec.id_column)).first()[0])


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's input tables: open a path as a warehouse, and return any other source unchanged."""
    return Warehouse(spark, source) if isinstance(source, str | os.PathLike) else source


def create_working_copy(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Create a shallow clone of a warehouse, so that a job can write without modifying its input.

    The clone lives in ``out_dir``, or in a new shared scratch directory for a dry run. No data is copied, and an
    existing clone is reused. If ``out_dir`` is the same as ``tables_dir``, the tables are modified in place.
    """
    base = TableStore(spark, tables_dir)
    copy = TableStore(spark, out_dir or new_scratch_path(spark, "tables"))
    link_path = f"{copy.root}/{_BASE_LINK}"
    if copy.root != base.root and not copy.files.exists(link_path):
        copy.files.create_text(link_path, base.root)
    copy.recover()
    return Warehouse(spark, copy.root)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(ddl)
    ]
    return spark.range(1).select(columns).limit(0)
