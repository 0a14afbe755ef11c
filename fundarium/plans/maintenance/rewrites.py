"""Replace rows in a table by rewriting only the loads that contain them.

Corrections mostly affect recent deliveries. Historical loads, which make up nearly all of a table,
are scanned on their key columns but are not copied or moved.
"""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.key_filter import KeyFilter
from fundarium.schema import TableSpec
from fundarium.session import parallel_map
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch
from fundarium.sources.warehouse import Warehouse


def find_loads_to_rewrite(
    warehouse: Warehouse, spec: TableSpec, key_filter: KeyFilter, new_rows: DataFrame
) -> list[str] | None:
    """Return the loads containing rows that match ``key_filter``, or None if a full table rewrite is required.

    A full rewrite is required if a matching row is outside the warehouse's own loads, or if the highest
    id would be deleted. That id must then be recorded with the table so that it is not reused.
    """
    columns = (
        *key_filter.columns,
        f"{spec.id_column} AS row_key",
        "_metadata.file_path AS file",
    )
    flagged_df = key_filter.flagged(warehouse[spec.name].selectExpr(*columns), "goes")
    file_max_ids = flagged_df.groupBy("file", "goes").agg(
        F.max("row_key").alias("row_key")
    )
    grouped_by_folder = file_max_ids.groupBy(
        F.regexp_replace("file", "/[^/]*$", "").alias("folder"), "goes"
    )
    folder_max_ids = grouped_by_folder.agg(F.max("row_key").alias("highest")).collect()

    loads_by_path = warehouse.loads(spec.name)
    affected_loads = [
        loads_by_path.get(warehouse.files.absolute(unquote(row.folder)))
        for row in folder_max_ids
        if row.goes
    ]
    if None in affected_loads:
        return None
    if deleted_max_ids := [
        row.highest for row in folder_max_ids if row.goes and row.highest is not None
    ]:
        (max_new_id,) = new_rows.agg(F.max(spec.id_column)).first()
        retained_max_ids = [
            max_new_id,
            warehouse.id_floor(spec.name),
            *(row.highest for row in folder_max_ids if not row.goes),
        ]
        if all(
            max_id is None or max_id < max(deleted_max_ids)
            for max_id in retained_max_ids
        ):
            return None
    return affected_loads


def stage_row_replacement(
    warehouse: Warehouse, spec: TableSpec, outdated_keys: DataFrame, new_rows: DataFrame
) -> list[StagedBatch]:
    """Stage the batches that delete rows matching ``outdated_keys`` (null-safe) and insert ``new_rows``.

    Both inputs must be materialized, and each key must consist of a few numeric or date columns. The batches
    must be published together. Returns no batches if nothing changes, and a single new load if there are only inserts.
    """

    def stage_load(part: str) -> StagedBatch:
        return warehouse.stage_part(
            spec,
            key_filter.others(warehouse.read_parts(spec.name, [part], spec.ddl)),
            part,
        )

    new_rows = spec.conform(new_rows)
    with Scratch(warehouse.spark) as scratch:
        key_filter = KeyFilter(outdated_keys, new_rows.schema, scratch)
        affected_loads = (
            []
            if outdated_keys.isEmpty()
            else find_loads_to_rewrite(warehouse, spec, key_filter, new_rows)
        )
        if affected_loads is None:
            return [
                warehouse.stage_rewrite(
                    spec, key_filter.others(warehouse[spec.name]).unionByName(new_rows)
                )
            ]
        insert_batches = (
            []
            if new_rows.isEmpty()
            else [warehouse.stage_table(spec, new_rows, uuid4().hex)]
        )
        return (
            parallel_map(warehouse.spark, stage_load, affected_loads) + insert_batches
        )
