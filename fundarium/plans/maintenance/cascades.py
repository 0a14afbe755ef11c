"""Cascading deletes and rekeys of companies and sectors. No table changes until all ten are staged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.cascade import delete_companies, delete_sectors, rekey
from fundarium.operators.joins import union_all
from fundarium.operators.numbering import with_preceding_sum
from fundarium.operators.totals import (
    compare_block_counts,
    fill_missing_counts,
    count_rows_by_key_block,
)
from fundarium.schema import CHILD_TABLES, COMPANIES, SECTORS, TABLES, TableSpec
from fundarium.session import parallel_map
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Warehouse, create_working_copy

REFUSED_SECTORS = "refused_sectors"
REKEYED_REFERENCES = "rekeyed_references"


def remove(
    warehouse: Warehouse, company_ids: DataFrame, sector_ids: DataFrame
) -> DataFrame:
    """Delete the given companies and their child rows, then the given sectors.

    Returns the sectors that could not be deleted because a company still references them.
    """
    remaining_tables = delete_companies(warehouse, company_ids)
    sectors_df, referenced_sectors_df = delete_sectors(
        warehouse[SECTORS.name], remaining_tables[COMPANIES.name], sector_ids
    )
    warehouse.replace_tables(
        {
            **remaining_tables,
            SECTORS.name: sectors_df,
            REFUSED_SECTORS: referenced_sectors_df,
        }
    )
    return warehouse.read(REFUSED_SECTORS, SECTORS.ddl)


def renumber(
    warehouse: Warehouse, sector_id_mapping: DataFrame, company_id_mapping: DataFrame
) -> None:
    """Update sector and company ids in all tables, given one ``old_id`` to ``new_id`` mapping row per id."""
    warehouse.replace_tables(rekey(warehouse, sector_id_mapping, company_id_mapping))


def find_dormant_companies(profit_and_loss: DataFrame, silent_years: int) -> DataFrame:
    """Return ids of companies whose last income statement is at least ``silent_years`` older than the table's latest."""
    last_years = profit_and_loss.groupBy("company_id").agg(
        F.max("year").alias("last_year")
    )
    latest_year = profit_and_loss.select(F.max("year")).scalar()
    return last_years.filter(F.col("last_year") <= latest_year - silent_years).select(
        "company_id"
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silent_years: int = 3,
) -> DataFrame:
    """Delete dormant companies and unreferenced sectors, and return each table's row counts before and after."""
    warehouse = create_working_copy(spark, data_dir, out_dir)
    key_columns = {
        **dict.fromkeys(TABLES, COMPANIES.id_column),
        SECTORS.name: SECTORS.id_column,
    }
    counts_before = Scratch(spark).keep(count_rows_by_key_block(warehouse, key_columns))
    with Scratch(spark) as scratch:
        dormant_ids = scratch.keep(
            find_dormant_companies(warehouse["profitandloss"], silent_years)
        )
        remove(warehouse, dormant_ids, warehouse[SECTORS.name])

    block_counts = compare_block_counts(
        counts_before, count_rows_by_key_block(warehouse, key_columns)
    )
    table_counts = block_counts.groupBy("table_name").agg(
        F.expr("sum(had) AS rows_before"),
        F.expr("sum(had - has) AS rows_removed"),
        F.expr("sum(has) AS rows_after"),
        F.expr("sum(keys) AS keys_after"),
    )
    return fill_missing_counts(TABLES, table_counts)


def _build_id_mapping(
    warehouse: Warehouse, spec: TableSpec, scratch: Scratch
) -> DataFrame:
    """Build an ``old_id`` to ``new_id`` mapping that numbers a parent table from 1 in natural key order."""
    keys_df = warehouse[spec.name].select(spec.id_column, *spec.natural_key).distinct()
    sort_order = [*map(F.asc_nulls_last, spec.natural_key), spec.id_column]
    indexed_df = with_preceding_sum(keys_df, sort_order, F.lit(1), "earlier", scratch)
    return scratch.keep(
        indexed_df.selectExpr(f"{spec.id_column} AS old_id", "earlier + 1 AS new_id")
    )


def _select_references(rekeyed_df: DataFrame, spec: TableSpec) -> DataFrame:
    foreign_key = spec.parent.id_column
    return rekeyed_df.selectExpr(
        f"'{spec.name}' AS table_name",
        f"{spec.id_column} AS row_key",
        f"{foreign_key} AS parent_id",
        f"{foreign_key}_replaced AS had_parent",
    )


def cascade_rekey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber sectors by name and companies by ticker from 1, and return every row's resulting foreign key."""
    warehouse = create_working_copy(spark, data_dir, out_dir)
    with Scratch(spark) as scratch:
        id_mappings = parallel_map(
            spark,
            lambda spec: _build_id_mapping(warehouse, spec, scratch),
            (SECTORS, COMPANIES),
        )
        tables = rekey(warehouse, *id_mappings)
        references = union_all(
            _select_references(tables[spec.name], spec)
            for spec in (COMPANIES, *CHILD_TABLES)
        ).distinct()
        warehouse.replace_tables({**tables, REKEYED_REFERENCES: references})
    return warehouse.read(REKEYED_REFERENCES, references.schema)
