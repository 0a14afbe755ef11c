"""Roll back a load, either because its entire delivery was wrong or because it was interrupted and abandoned.

Each load writes to its own partition in each table. Its rows can therefore be removed using renames,
atomically across all tables, without copying, moving or hiding any other rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import join_lookup, union_all
from fundarium.operators.totals import count_rows_by_table
from fundarium.plans.loading.jobs import create_load
from fundarium.plans.loading.load import RETRACTED_LOADS, Load, quarantine_of
from fundarium.schema import TABLES, TableSpec
from fundarium.session import run_concurrently, parallel_map
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.store import StagedBatch, TableStore, get_load_partition
from fundarium.sources.warehouse import ChangeRejectedError, Warehouse, create_empty_df


def _format_table_names(tables: DataFrame) -> str:
    return ", ".join(
        sorted(name for (name,) in tables.select("table_name").distinct().collect())
    )


def _check_parts_intact(
    load: Load, specs: Sequence[TableSpec], partition_counts: DataFrame
) -> None:
    """Raise if the load is a replay or its partition row counts differ from its ledgers.

    A partition with fewer rows than its ledger accepted has lost them to a merge or rewrite.
    """
    accepted_by_table = {spec.name: load.inserted(spec) for spec in specs}
    if any("source_row_id" in rows.columns for rows in accepted_by_table.values()):
        raise ChangeRejectedError(
            f"Load {load.load_id} is a replay, whose rows are no longer in any quarantine"
        )
    if rewritten_tables := _format_table_names(
        count_rows_by_table(accepted_by_table, "rows_retracted").exceptAll(
            partition_counts
        )
    ):
        raise ChangeRejectedError(
            f"Load {load.load_id} cannot be retracted: its rows were rewritten since in {rewritten_tables}"
        )


def _check_not_referenced(load: Load, specs: Sequence[TableSpec]) -> None:
    """Raise if child rows from outside this load reference its rows.

    Rows older than their parent are ignored: they were orphans before the load and may be orphaned again.
    """
    warehouse = load.warehouse

    def find_referencing_rows(spec: TableSpec) -> DataFrame:
        foreign_key = spec.parent.id_column
        parents = warehouse.rows_of_load(spec.parent.name, load.load_id).selectExpr(
            foreign_key, "created_at AS since"
        )
        child_rows = join_lookup(
            warehouse.or_empty(spec.name), parents, [foreign_key], "inner"
        ).filter("created_at >= since")
        other_load_rows = child_rows.join(
            warehouse.rows_of_load(spec.name, load.load_id), spec.id_column, "left_anti"
        )
        return other_load_rows.select(F.lit(spec.name).alias("table_name"))

    referencing_dfs = [
        find_referencing_rows(spec) for spec in TABLES.values() if spec.parent in specs
    ]
    if referencing_dfs and (
        referencing_tables := _format_table_names(union_all(referencing_dfs))
    ):
        raise ChangeRejectedError(
            f"Load {load.load_id} cannot be retracted: later rows of {referencing_tables} refer to its rows"
        )


def _truncate_load_parts(load: Load) -> None:
    """Truncate each of the load's partitions and record how many rows it held."""
    spark = load.spark
    warehouse = load.warehouse
    load_id = load.load_id
    specs = [
        spec
        for spec in TABLES.values()
        if warehouse.has_load(spec.name, load_id) or load.has_finished(spec)
    ]
    if not specs:
        raise ChangeRejectedError(f"No load {load_id} has added to these tables")
    if not all(map(load.has_ledger, specs)):
        raise ChangeRejectedError(
            f"The ledgers of load {load_id} are not in {load.audit.root}"
        )
    partition_counts = count_rows_by_table(
        {spec.name: warehouse.rows_of_load(spec.name, load_id) for spec in specs},
        "rows_retracted",
    )
    run_concurrently(
        spark,
        lambda: _check_parts_intact(load, specs, partition_counts),
        lambda: _check_not_referenced(load, specs),
    )

    warehouse.raise_id_floors(specs)
    retraction_batch = warehouse.stage(
        RETRACTED_LOADS,
        partition_counts.withColumn("load_id", F.lit(load_id)),
        get_load_partition(load_id),
    )
    empty_batches = parallel_map(
        spark,
        lambda spec: warehouse.stage_table(
            spec, create_empty_df(spark, spec.ddl), load_id
        ),
        specs,
    )
    warehouse.publish(*empty_batches, retraction_batch)


def _clear_quarantines(audit: TableStore, load_id: str) -> None:
    """Delete the load's quarantined rows, whether they are in its own partition or were moved by a replay."""

    def stage_deletion(table_name: str) -> list[StagedBatch]:
        quarantined = audit.read(table_name)
        partition = get_load_partition(load_id)
        if quarantined.filter(F.col("load_id") == load_id).isEmpty():
            return []
        if partition in audit.loads(table_name).values():
            return [audit.stage(table_name, quarantined.limit(0), partition)]
        return [
            audit.stage(table_name, quarantined.filter(F.col("load_id") != load_id))
        ]

    quarantine_tables = [
        name for name in map(quarantine_of, TABLES.values()) if name in audit
    ]
    audit.publish(
        *(
            batch
            for batches in parallel_map(audit.spark, stage_deletion, quarantine_tables)
            for batch in batches
        )
    )


def retract_load(warehouse: Warehouse, audit: TableStore, load_id: str) -> DataFrame:
    """Remove all rows inserted by a finished or interrupted load, and return ``rows_retracted`` per table.

    Its keys can be reused by a corrected delivery under a new load id. The tables' id floors (high-water
    marks) are raised to cover its ids. Its failed rows are removed from quarantine so they cannot be
    replayed; its ledgers and audit entries are kept as an audit trail. An interrupted retraction can be rerun.

    The retraction is rejected without changes if a merge or rewrite has moved any of the load's rows,
    if later rows reference its sectors or companies, or if the load was a replay.
    """
    load = Load(warehouse, audit, load_id)
    if not warehouse.has_load(RETRACTED_LOADS, load_id):
        _truncate_load_parts(load)
    _clear_quarantines(audit, load_id)
    return warehouse.read_parts(
        RETRACTED_LOADS,
        [get_load_partition(load_id)],
        "table_name string, rows_retracted bigint",
    )


def rehearse_retraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and retract a full load as a recovery drill, and return retracted and remaining row counts per table."""
    load = create_load(spark, data_dir, out_dir)
    load.run(from_sheet_rows(spark, data_dir))
    retracted_counts = retract_load(load.warehouse, load.audit, load.load_id)
    return retracted_counts.join(
        count_rows_by_table(
            {name: load.warehouse[name] for name in TABLES}, "rows_after"
        ),
        "table_name",
    )
