"""Change logs of the rows each merge removed and added, used to audit and roll back merges.

A table's change log, ``<table>_changes``, stores full rows marked 'removed' or 'added', in one partition
per merge. It is published together with the merge, and its size scales with the changes, not with the table.
"""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.joins import union_all
from fundarium.operators.key_filter import KeyFilter
from fundarium.operators.merge import diff_measures, diff_rows
from fundarium.plans.maintenance.rewrites import stage_row_replacement
from fundarium.schema import COMPANIES, TABLES, TableSpec
from fundarium.session import parallel_map
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch, get_load_partition
from fundarium.sources.warehouse import ChangeRejectedError, Warehouse, create_empty_df

_MEASURE_CHANGES_SCHEMA = (
    "table_name string, company_id bigint, period string, is_new_row boolean, "
    "measure string, old_value double, new_value double"
)


def change_log_table_name(spec: TableSpec) -> str:
    """Return the name of the change log table for a stored table."""
    return f"{spec.name}_changes"


def merge_key(spec: TableSpec) -> list[str]:
    """Return the key columns a merge uses to match the rows it replaces."""
    return [spec.id_column] if spec is COMPANIES else spec.natural_key


def get_changed_tables(warehouse: Warehouse, merge_id: str) -> list[TableSpec]:
    return [
        spec
        for spec in TABLES.values()
        if warehouse.has_load(change_log_table_name(spec), merge_id)
    ]


def stage_change_log(
    warehouse: Warehouse,
    spec: TableSpec,
    merge_id: str,
    removed_df: DataFrame,
    added_df: DataFrame,
) -> StagedBatch:
    """Stage one merge's partition of a table's change log."""
    dfs_by_change = {"removed": removed_df, "added": added_df}
    changes_df = union_all(
        spec.conform(df).withColumn("change", F.lit(change))
        for change, df in dfs_by_change.items()
    )
    return warehouse.stage(
        change_log_table_name(spec),
        changes_df.withColumn("merge_id", F.lit(merge_id)),
        get_load_partition(merge_id),
    )


def _read_change_log(warehouse: Warehouse, spec: TableSpec, merge_id: str) -> DataFrame:
    return warehouse.read_parts(
        change_log_table_name(spec),
        [get_load_partition(merge_id)],
        f"{spec.ddl}, change string",
    )


def _read_removed_and_added(
    warehouse: Warehouse, spec: TableSpec, merge_id: str
) -> list[DataFrame]:
    changes_df = _read_change_log(warehouse, spec, merge_id)
    return [
        changes_df.filter(F.col("change") == change).drop("change")
        for change in ("removed", "added")
    ]


def get_changed_measures(warehouse: Warehouse, merge_id: str) -> DataFrame:
    """Return each measure a merge changed, per company and period, with its ``old_value`` and ``new_value``.

    The old value comes from the replaced rows after deduplication, and is null for inserted rows. Measures
    redelivered with the same value are omitted. The result is empty if the merge changed nothing.
    """

    def diff_table_measures(spec: TableSpec) -> DataFrame:
        (removed_df, added_df), (_, period) = (
            _read_removed_and_added(warehouse, spec, merge_id),
            spec.natural_key,
        )
        previous_df = deduplicate_by_period(removed_df, period, *spec.measures)
        labels = {
            "table_name": F.lit(spec.name),
            "period": F.col(period).cast("string"),
        }
        return (
            diff_measures(previous_df, added_df, spec.natural_key, spec.measures)
            .withColumns(labels)
            .drop(period)
        )

    specs = [
        spec
        for spec in get_changed_tables(warehouse, merge_id)
        if spec is not COMPANIES
    ]
    return union_all(
        [
            create_empty_df(warehouse.spark, _MEASURE_CHANGES_SCHEMA),
            *map(diff_table_measures, specs),
        ]
    )


def _check_unchanged_since_merge(
    warehouse: Warehouse,
    spec: TableSpec,
    merge_id: str,
    keys_df: DataFrame,
    scratch: Scratch,
) -> None:
    _, added_df = _read_removed_and_added(warehouse, spec, merge_id)
    current_df = KeyFilter(keys_df, added_df.schema, scratch).matching(
        warehouse[spec.name]
    )
    if (
        changed_key := diff_rows(current_df, added_df, 2 * keys_df.count())
        .select(keys_df.columns)
        .orderBy(keys_df.columns)
        .first()
    ):
        raise ChangeRejectedError(
            f"Merge {merge_id} cannot be undone: {spec.name} has changed since at {changed_key.asDict()}"
        )


def undo_merge(warehouse: Warehouse, merge_id: str) -> DataFrame:
    """Atomically roll back a merge: restore the rows it replaced or dropped, and delete the rows it wrote.

    Rows are restored with their original ids and timestamps, including duplicates and rows with null keys.
    Only load partitions containing affected rows are rewritten, and ids assigned by the merge stay below the
    table's id floor. Later changes to other keys are preserved. If any row with one of the merge's keys has
    changed since, nothing is rolled back: undo the later merge first. The rollback is logged like a merge,
    as ``<merge_id>-undone``, and a second call writes nothing.

    Returns ``rows_withdrawn`` and ``rows_restored`` for each changed table.
    """
    spark = warehouse.spark
    undo_id = f"{merge_id}-undone"
    warehouse.recover()
    if not (specs := get_changed_tables(warehouse, merge_id)):
        raise ChangeRejectedError(f"No merge {merge_id} has changed these tables")

    def get_verified_keys(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        keys_df = scratch.keep(
            _read_change_log(warehouse, spec, merge_id)
            .select(merge_key(spec))
            .distinct()
        )
        _check_unchanged_since_merge(warehouse, spec, merge_id, keys_df, scratch)
        return spec, keys_df

    def stage_rollback(spec: TableSpec, keys_df: DataFrame) -> list[StagedBatch]:
        removed_df, added_df = _read_removed_and_added(warehouse, spec, merge_id)
        return [
            *stage_row_replacement(warehouse, spec, keys_df, removed_df),
            stage_change_log(warehouse, spec, undo_id, added_df, removed_df),
        ]

    if not get_changed_tables(warehouse, undo_id):
        with Scratch(spark) as scratch:
            verified_keys = parallel_map(spark, get_verified_keys, specs)
            warehouse.raise_id_floors(specs)
            warehouse.publish(
                *chain(
                    *parallel_map(
                        spark,
                        lambda spec_and_keys: stage_rollback(*spec_and_keys),
                        verified_keys,
                    )
                )
            )
    return union_all(
        _read_change_log(warehouse, spec, undo_id).selectExpr(
            f"'{spec.name}' AS table_name",
            "count_if(change = 'removed') AS rows_withdrawn",
            "count_if(change = 'added') AS rows_restored",
        )
        for spec in specs
    )
