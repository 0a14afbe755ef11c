"""Merge duplicate company records into a single surviving company."""

from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.dedup import drop_null_keys
from fundarium.operators.joins import join_lookup, union_all
from fundarium.plans.analytics.identity import find_duplicate_companies
from fundarium.schema import CHILD_TABLES, COMPANIES, TableSpec
from fundarium.session import parallel_map
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch, get_load_partition
from fundarium.sources.warehouse import Warehouse, create_working_copy

MERGED_ROWS = "merged_rows"
REMOVED_COMPANIES = "removed_companies"

_MERGED_ROWS_SCHEMA = "table_name string, row_key bigint, old_company_id bigint, new_company_id bigint, outcome string"


def discarded_table_name(spec: TableSpec) -> str:
    """Return the name of the table that archives the rows company merges have discarded from a stored table."""
    return REMOVED_COMPANIES if spec is COMPANIES else f"{spec.name}_set_aside"


def _with_merge_outcomes(
    df: DataFrame, spec: TableSpec, members_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the rows of non-surviving companies in ``members_df``, with ``survivor`` and ``outcome`` columns."""
    df = join_lookup(df, members_df, ["company_id"], "inner")
    outcome = F.lit("removed" if spec is COMPANIES else "moved")
    if spec.unique and "company_id" in spec.natural_key:
        df = scratch.keep(df)
        merged_key = ["survivor", spec.natural_key[1]]
        company_periods = (
            drop_null_keys(df, merged_key).select("company_id", *merged_key).distinct()
        )
        min_company_ids = company_periods.groupBy(merged_key).agg(
            F.min("company_id").alias("holder")
        )
        conflicts_df = join_lookup(company_periods, min_company_ids, merged_key).filter(
            "company_id > holder"
        )
        df = join_lookup(
            df,
            conflicts_df.select(*spec.natural_key, F.lit("set_aside").alias("clash")),
            spec.natural_key,
        )
        outcome = F.coalesce("clash", outcome)
    return scratch.keep(
        df.filter("company_id <> survivor").withColumn("outcome", outcome)
    )


def _select_changes(outcomes_df: DataFrame, spec: TableSpec) -> DataFrame:
    return outcomes_df.selectExpr(
        f"'{spec.name}' AS table_name",
        f"{spec.id_column} AS row_key",
        "company_id AS old_company_id",
        "survivor AS new_company_id",
        "outcome",
    )


def _apply_company_merge(
    warehouse: Warehouse, duplicates_df: DataFrame, partition: str, scratch: Scratch
) -> None:
    """Atomically rewrite the tables with rows of duplicate companies and add ``partition`` to each audit table."""
    members_df = scratch.keep(
        duplicates_df.union(duplicates_df.select("survivor", "survivor").distinct())
    )

    def stage_table(spec: TableSpec) -> tuple[list[StagedBatch], DataFrame]:
        existing_df = warehouse[spec.name]
        outcomes_df = _with_merge_outcomes(existing_df, spec, members_df, scratch)
        batches = [
            warehouse.stage(
                discarded_table_name(spec),
                spec.conform(outcomes_df.filter("outcome <> 'moved'")),
                partition,
            )
        ]
        if not outcomes_df.isEmpty():
            moved_df = spec.conform(
                outcomes_df.filter("outcome = 'moved'").withColumn(
                    "company_id", F.col("survivor")
                )
            )
            unchanged_df = join_lookup(
                existing_df, duplicates_df, ["company_id"], "left_anti"
            )
            batches.append(
                warehouse.stage_rewrite(spec, unchanged_df.unionByName(moved_df))
            )
        return batches, _select_changes(outcomes_df, spec)

    batches, changes = zip(
        *parallel_map(warehouse.spark, stage_table, (COMPANIES, *CHILD_TABLES)),
        strict=True,
    )
    warehouse.publish(
        *chain(*batches),
        warehouse.stage(MERGED_ROWS, union_all(changes).distinct(), partition),
    )


def merge_duplicate_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each group from ``company_identity_groups`` into one company and return every affected row's outcome.

    The company with the lowest id survives unchanged, and the other members are 'removed'. Their child rows
    are 'moved' to the survivor. If several members have rows for the same year or day in a table, only those
    of the lowest company id are kept and the rest are 'set_aside'. The merged tables are written to a working
    copy in ``out_dir``, where removed companies, discarded rows and outcomes accumulate across merges.
    If there are no duplicates, as on a rerun, nothing is written and the result is empty.
    """
    warehouse = create_working_copy(spark, data_dir, out_dir)
    partition = get_load_partition(uuid4().hex)
    with Scratch(spark) as scratch:
        duplicates_df = find_duplicate_companies(
            warehouse[COMPANIES.name], scratch
        ).toDF("company_id", "survivor")
        if not duplicates_df.isEmpty():
            _apply_company_merge(warehouse, duplicates_df, partition, scratch)
    return warehouse.read_parts(MERGED_ROWS, [partition], _MERGED_ROWS_SCHEMA)
