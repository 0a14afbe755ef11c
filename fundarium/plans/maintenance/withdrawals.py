"""Delete withdrawn companies between loads without reusing the deleted rows' ids.

Exports, quarantine tables and rejected rows still reference a company after it is deleted. A withdrawal
therefore records each table's id high-water mark, and a load can be configured to assign ids above it.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.cascade import delete_companies, get_existing_company_ids
from fundarium.operators.joins import union_all
from fundarium.operators.key_filter import KeyFilter
from fundarium.operators.totals import fill_missing_counts
from fundarium.plans.loading.jobs import create_load
from fundarium.plans.loading.load import Load
from fundarium.plans.maintenance.rewrites import find_loads_to_rewrite
from fundarium.schema import CHILD_TABLES, COMPANIES, TableSpec
from fundarium.session import parallel_map
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch
from fundarium.sources.warehouse import (
    Tables,
    Warehouse,
    create_empty_df,
    create_working_copy,
)

_SURROGATE_KEY_TABLES = {spec.name: spec for spec in (COMPANIES, *CHILD_TABLES)}

# (table name, load), where a load of None means the whole table.
_PartKey = tuple[str, str | None]

# Default withdrawal time: the start of the last month of the January to June 2025 delivery period.
LAST_MONTH = datetime(2025, 6, 1, tzinfo=UTC)


def _aggregate_ids_by_table(tables: Tables, *aggregations: Column) -> DataFrame:
    """Compute ``aggregations`` over the ``id`` column of each non-empty table with a surrogate key."""
    id_dfs = (
        tables[name].select(
            F.lit(name).alias("table_name"), F.col(spec.id_column).alias("id")
        )
        for name, spec in _SURROGATE_KEY_TABLES.items()
    )
    return union_all(id_dfs).groupBy("table_name").agg(*aggregations)


def _find_affected_parts(
    warehouse: Warehouse, spec: TableSpec, companies: KeyFilter
) -> dict[_PartKey, DataFrame]:
    """Return the loads containing rows for ``companies``, or the whole table if it needs a full rewrite."""
    loads = find_loads_to_rewrite(
        warehouse, spec, companies, create_empty_df(warehouse.spark, spec.ddl)
    )
    if loads is None:
        return {(spec.name, None): warehouse[spec.name]}
    return {
        (spec.name, part): warehouse.read_parts(spec.name, [part], spec.ddl)
        for part in loads
    }


def _stage_withdrawal(
    warehouse: Warehouse, company_ids: DataFrame
) -> list[StagedBatch]:
    """Stage a rewrite of every affected load or table with the companies' rows removed."""

    def stage_remaining_rows(part_key: _PartKey) -> StagedBatch:
        name, part = part_key
        spec = _SURROGATE_KEY_TABLES[name]
        df = remaining_by_part[part_key]
        return (
            warehouse.stage_part(spec, df, part)
            if part
            else warehouse.stage_rewrite(spec, df)
        )

    spark = warehouse.spark
    with Scratch(spark) as scratch:
        existing_ids = scratch.keep(get_existing_company_ids(warehouse, company_ids))
        company_filter = KeyFilter(existing_ids, existing_ids.schema, scratch)
        affected_parts = parallel_map(
            spark,
            lambda spec: _find_affected_parts(warehouse, spec, company_filter),
            _SURROGATE_KEY_TABLES.values(),
        )
        remaining_by_part = delete_companies(
            warehouse,
            existing_ids,
            {
                part_key: df
                for table_parts in affected_parts
                for part_key, df in table_parts.items()
            },
        )
        return parallel_map(spark, stage_remaining_rows, remaining_by_part)


def withdraw_companies(warehouse: Warehouse, company_ids: DataFrame) -> DataFrame:
    """Delete companies and their child rows, and return ``rows_removed`` for each of the nine tables.

    Their tickers and codes can be reused afterwards, but their ids stay reserved for loads that disable id reuse.
    If their rows are confined to some of a table's loads, only those loads are rewritten.
    """
    result_scratch = Scratch(warehouse.spark)
    row_count = F.count("*")
    warehouse.recover()
    counts_before = result_scratch.keep(
        _aggregate_ids_by_table(warehouse, row_count.alias("had"))
    )
    warehouse.raise_id_floors(_SURROGATE_KEY_TABLES.values())
    warehouse.publish(*_stage_withdrawal(warehouse, company_ids))
    counts = fill_missing_counts(
        _SURROGATE_KEY_TABLES,
        counts_before.join(
            _aggregate_ids_by_table(warehouse, row_count.alias("has")),
            "table_name",
            "left",
        ),
    )
    return result_scratch.keep(
        counts.selectExpr("table_name", "had - has AS rows_removed")
    )


def load_around_a_withdrawal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    withdrawn_at: datetime = LAST_MONTH,
) -> DataFrame:
    """Load the sheets received before ``withdrawn_at``, withdraw the companies they added, then load the rest.

    The three runs share no state other than the written tables. Returns, for companies and each
    child table, the number of rows inserted by each load and removed by the withdrawal, the final
    row count, and the first and last id assigned by the second load.
    """
    root = create_working_copy(spark, data_dir, out_dir).root
    sheet_rows = Warehouse(spark, data_dir)["sheet_rows"]

    def run_load(received_filter: Column) -> Load:
        load = create_load(spark, data_dir, root, never_reuse_ids=True)
        load.run(
            from_sheet_rows(spark, {"sheet_rows": sheet_rows.filter(received_filter)})
        )
        return load

    def get_loaded_rows(load: Load) -> Tables:
        return {
            name: load.warehouse.rows_of_load(name, load.load_id)
            for name in _SURROGATE_KEY_TABLES
        }

    first_load_tables = get_loaded_rows(run_load(F.col("received_at") < withdrawn_at))
    inserted_counts = Scratch(spark).keep(
        _aggregate_ids_by_table(first_load_tables, F.count("*").alias("rows_first"))
    )
    removed_counts = withdraw_companies(
        Warehouse(spark, root), first_load_tables[COMPANIES.name]
    )
    second_load_tables = get_loaded_rows(run_load(F.col("received_at") >= withdrawn_at))

    id_aggregations = (
        F.count("*").alias("rows_later"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    final_counts = _aggregate_ids_by_table(
        Warehouse(spark, root), F.count("*").alias("rows_after")
    )
    count_columns = ("rows_first", "rows_removed", "rows_later", "rows_after")
    stats = union_all(
        [
            inserted_counts,
            removed_counts,
            _aggregate_ids_by_table(second_load_tables, *id_aggregations),
            final_counts,
        ]
    ).groupBy("table_name")
    stats = stats.agg(
        *(F.max(name).alias(name) for name in (*count_columns, "first_id", "last_id"))
    )
    return stats.fillna(0, count_columns)
