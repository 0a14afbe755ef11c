"""Cascading deletes and key updates from parent tables to the rows that reference them.

Each function takes the tables by name and returns the ones it modifies.
"""

from collections.abc import Hashable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.dedup import drop_null_keys
from fundarium.operators.joins import join_lookup, find_existing_keys
from fundarium.schema import CHILD_TABLES, COMPANIES, SECTORS, TABLES
from fundarium.sources.warehouse import Tables


def get_existing_company_ids(tables: Tables, company_ids: DataFrame) -> DataFrame:
    """Return the distinct ``company_ids`` that exist in the companies table."""
    return find_existing_keys(
        tables[COMPANIES.name], company_ids.select("company_id").distinct()
    )


def delete_companies(
    tables: Tables,
    company_ids: DataFrame,
    table_subsets: Mapping[Hashable, DataFrame] | None = None,
) -> dict[Hashable, DataFrame]:
    """Delete companies and their child rows. Unknown ids are ignored, so orphaned rows are kept.

    If ``table_subsets`` is given, delete from those DataFrames instead and return them under the same keys.
    """
    if table_subsets is None:
        table_subsets = {
            spec.name: tables[spec.name] for spec in (COMPANIES, *CHILD_TABLES)
        }
    ids_to_delete = get_existing_company_ids(tables, company_ids)
    return {
        name: join_lookup(df, ids_to_delete, ["company_id"], "left_anti")
        for name, df in table_subsets.items()
    }


def delete_sectors(
    sectors: DataFrame, companies: DataFrame, sector_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the given sectors unless a company references them. Return the remaining sectors and rejected deletes."""
    requested_df = sectors.join(
        sector_ids.select("sector_id").distinct(), "sector_id", "left_semi"
    )
    referenced_ids = companies.select("sector_id").distinct()
    deletable_df = requested_df.join(referenced_ids, "sector_id", "left_anti")
    return sectors.join(deletable_df, "sector_id", "left_anti"), requested_df.join(
        referenced_ids, "sector_id", "left_semi"
    )


def replace_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Remap ``column`` from ``old_id`` to ``new_id`` in one pass, flagging remapped rows in ``<column>_replaced``."""
    lookup_df = drop_null_keys(id_mapping, ["old_id"]).select(
        F.col("old_id").alias(column), "new_id"
    )
    column_updates = {
        column: F.coalesce("new_id", column),
        f"{column}_replaced": F.isnotnull("new_id"),
    }
    return (
        join_lookup(df, lookup_df, [column]).withColumns(column_updates).drop("new_id")
    )


def rekey(
    tables: Tables, sector_id_mapping: DataFrame, company_id_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Remap sector and company ids in every table that contains them. Unmapped values and nulls are unchanged."""
    id_mappings = {
        SECTORS.id_column: sector_id_mapping,
        COMPANIES.id_column: company_id_mapping,
    }
    updated_tables = {}
    for name, spec in TABLES.items():
        updated_tables[name] = tables[name]
        for column, id_mapping in id_mappings.items():
            if column in spec.types:
                updated_tables[name] = replace_ids(
                    updated_tables[name], column, id_mapping
                )
    return updated_tables
