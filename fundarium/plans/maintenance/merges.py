"""Merge delivered corrections into the stored tables.

``data_dir`` is never modified. The updated table is written to ``out_dir``, or to a new shared folder
for a dry run, and replaces the old one only after the write completes. If the corrected rows are
confined to some of a table's loads, only those loads are rewritten, and a no-op merge writes nothing.
Every row that a merge replaces or deletes is recorded in the table's change log.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.constraints import split_by_row_rules
from fundarium.operators.dedup import get_last_per_key, deduplicate_by_period
from fundarium.operators.joins import join_lookup, resolve_id, union_all
from fundarium.operators.key_filter import KeyFilter
from fundarium.operators.merge import apply_updates, diff_rows
from fundarium.operators.numbering import assign_ids, add_timestamps
from fundarium.operators.reshape import (
    extract_cleaned_fields,
    pivot_measures,
    statement_cells,
)
from fundarium.operators.totals import fill_missing_counts, count_rows_by_table
from fundarium.plans.loading.candidates import build_candidates
from fundarium.plans.maintenance import change_records
from fundarium.plans.maintenance.rewrites import stage_row_replacement
from fundarium.schema import (
    COMPANIES,
    COMPANY_DATE_KEY,
    PROFIT_AND_LOSS,
    TIMESTAMP_COLUMNS,
    STATEMENTS,
    STOCK_PRICES,
    TableSpec,
)
from fundarium.session import run_concurrently, parallel_map
from fundarium.sources.deliveries import (
    Delivery,
    DeliverySource,
    filter_rows_for_table,
    from_sheet_rows,
)
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch
from fundarium.sources.warehouse import (
    ChangeRejectedError,
    Warehouse,
    create_empty_df,
    create_working_copy,
)

# Changes are timestamped with the end of their delivery period rather than the current time, so
# reruns produce the same table. The default is the end of the January to June 2025 period.
PERIOD_CLOSE = datetime(2025, 7, 1, tzinfo=UTC)

# Tables for which vendors resend sheets with corrected values.
CORRECTABLE_TABLES = {spec.name: spec for spec in (*STATEMENTS, STOCK_PRICES)}


class UnreadableDeliveryError(ChangeRejectedError):
    """A corrections file could not be decoded, so none of the delivery was merged."""


class _StagedMerge(NamedTuple):
    """A table's unpublished ``batches``, plus the key and ``outcome`` of every row targeted by a change."""

    spec: TableSpec
    batches: list[StagedBatch]
    outcomes: DataFrame


def _read_delivered_rows(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return filter_rows_for_table(Warehouse(spark, data_dir)["sheet_rows"], spec.name)


def _value_columns(spec: TableSpec) -> list[str]:
    return [field.name for field in spec.fields if field.name not in spec.natural_key]


def _find_duplicate_or_null_keys(stored_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null. Only the key columns are shuffled."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key)
    return (
        stored_df.groupBy(key)
        .count()
        .filter(f"count > 1 OR {has_null_key}")
        .select(key)
    )


def _stage_differences(
    warehouse: Warehouse,
    spec: TableSpec,
    before_df: DataFrame,
    after_df: DataFrame,
    merge_id: str,
    scratch: Scratch,
) -> list[StagedBatch]:
    """Stage the replacement of ``before_df`` (all stored rows for some keys) with ``after_df`` (at most one per key).

    Keys that have a single stored row with identical values and timestamps are left in place.
    """
    key = change_records.merge_key(spec)
    columns = list(spec.types)
    conformed_df = spec.conform(after_df)
    changed_keys = join_lookup(before_df, conformed_df, columns, "left_anti").select(
        key
    )
    outdated_keys = scratch.keep(
        changed_keys.union(_find_duplicate_or_null_keys(before_df, key)).distinct()
    )
    unchanged_keys = join_lookup(before_df.select(key), outdated_keys, key, "left_anti")
    removed_df = join_lookup(before_df, outdated_keys, key, "left_semi")
    added_df = scratch.keep(conformed_df.join(unchanged_keys, key, "left_anti"))
    batches = stage_row_replacement(warehouse, spec, outdated_keys, added_df)
    return (
        [
            *batches,
            change_records.stage_change_log(
                warehouse, spec, merge_id, removed_df, added_df
            ),
        ]
        if batches
        else []
    )


def _get_affected_rows(
    stored_df: DataFrame, changes_df: DataFrame, key: list[str], scratch: Scratch
) -> DataFrame:
    """Return the stored rows that a merge may replace or delete."""
    affected_keys = scratch.keep(
        changes_df.select(key).union(_find_duplicate_or_null_keys(stored_df, key))
    )
    return KeyFilter(affected_keys, stored_df.schema, scratch).matching(stored_df)


def _stage_upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    changes_df: DataFrame,
    run_time: datetime,
    merge_id: str,
    **update_options: bool,
) -> _StagedMerge:
    key = spec.natural_key
    stored_df = warehouse[spec.name]
    columns = _value_columns(spec)
    _, period = key
    with Scratch(warehouse.spark) as scratch:
        changes_df = scratch.keep(
            changes_df.select(
                *key,
                "row_id",
                *(name for name in columns if name in changes_df.columns),
            )
        )
        before_df = scratch.keep(
            _get_affected_rows(stored_df, changes_df, key, scratch)
        )
        deduplicated_df = deduplicate_by_period(
            before_df, period, *columns, *TIMESTAMP_COLUMNS
        )
        updated_df = apply_updates(
            deduplicated_df, changes_df.drop("row_id"), key, run_time, **update_options
        )
        unmatched_df = changes_df.join(deduplicated_df, key, "left_anti")
        new_rows = assign_ids(
            unmatched_df,
            stored_df,
            "id",
            ["row_id", *key],
            warehouse.id_floor(spec.name),
        )
        after_df = scratch.keep(
            union_all(
                [
                    updated_df,
                    add_timestamps(new_rows, run_time).withColumn(
                        "outcome", F.lit("inserted")
                    ),
                ]
            )
        )
        batches, outcomes = run_concurrently(
            warehouse.spark,
            lambda: _stage_differences(
                warehouse, spec, before_df, after_df, merge_id, scratch
            ),
            lambda: Scratch(warehouse.spark).keep(
                after_df.join(changes_df, key, "left_semi").select(*key, "outcome")
            ),
        )
    return _StagedMerge(spec, batches, outcomes)


def _published(warehouse: Warehouse, merge: _StagedMerge) -> DataFrame:
    """Publish a staged merge and return the written table with each row's ``outcome``."""
    warehouse.publish(*merge.batches)
    key = merge.spec.natural_key
    written_df = (
        warehouse[merge.spec.name]
        .join(merge.outcomes, key, "left")
        .fillna({"outcome": "unchanged"})
    )
    return written_df.select(*key, *_value_columns(merge.spec), "outcome", "updated_at")


def upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    changes_df: DataFrame,
    run_time: datetime,
    **update_options: bool,
) -> DataFrame:
    """Upsert ``changes_df`` into the deduplicated rows of an annual or price table and return the written table.

    ``changes_df`` must be unique on the natural key and have a ``row_id``; other columns are optional.
    Existing rows keep their id and creation time. New rows get ids in source order, above the highest
    id the table has ever held. ``update_options`` are passed to ``apply_updates``.
    """
    warehouse.recover()
    return _published(
        warehouse,
        _stage_upsert(
            warehouse, spec, changes_df, run_time, uuid4().hex, **update_options
        ),
    )


def _extract_price_corrections(
    sheet_rows: DataFrame, companies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the last valid row for each company and date."""
    valid_df = split_by_row_rules(
        build_candidates(STOCK_PRICES, sheet_rows, companies, scratch), STOCK_PRICES
    ).accepted
    return get_last_per_key(valid_df, COMPANY_DATE_KEY, "row_id", STOCK_PRICES.measures)


def _extract_restatements(
    spec: TableSpec, sheet_rows: DataFrame, companies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the last delivered value of each measure per known company and year, skipping all-null rows."""
    latest_value_first = F.when(
        F.isnotnull("amount"),
        F.struct(F.bitwise_not("row_id"), F.bitwise_not("column_no")),
    )
    cells_df = statement_cells(sheet_rows, scratch, [spec])
    pivoted_df = pivot_measures(
        cells_df, spec, ["ticker", "year"], latest_value_first
    ).dropna("all", subset=spec.measures)
    return resolve_id(pivoted_df, companies, "ticker", "company_id").filter(
        "company_id IS NOT NULL"
    )


def _stage_corrections(
    warehouse: Warehouse,
    spec: TableSpec,
    sheet_rows: DataFrame,
    run_time: datetime,
    merge_id: str,
) -> _StagedMerge:
    companies = warehouse[COMPANIES.name]
    with Scratch(warehouse.spark) as scratch:
        if spec is STOCK_PRICES:
            changes_df = _extract_price_corrections(sheet_rows, companies, scratch)
            return _stage_upsert(
                warehouse, spec, changes_df, run_time, merge_id, nulls_overwrite=True
            )
        changes_df = _extract_restatements(spec, sheet_rows, companies, scratch)
        return _stage_upsert(
            warehouse, spec, changes_df, run_time, merge_id, only_if_different=True
        )


def merge_price_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Upsert delivered prices. The last valid row for a company and date overwrites all six measures."""
    warehouse = create_working_copy(spark, data_dir, out_dir)
    sheet_rows = _read_delivered_rows(spark, data_dir, STOCK_PRICES)
    return _published(
        warehouse,
        _stage_corrections(warehouse, STOCK_PRICES, sheet_rows, run_time, uuid4().hex),
    )


def merge_restated_profit_loss(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Upsert delivered income statements, using the last delivered value of each individual measure."""
    warehouse = create_working_copy(spark, data_dir, out_dir)
    sheet_rows = _read_delivered_rows(spark, data_dir, PROFIT_AND_LOSS)
    return _published(
        warehouse,
        _stage_corrections(
            warehouse, PROFIT_AND_LOSS, sheet_rows, run_time, uuid4().hex
        ),
    )


def _check_delivery_readable(delivery: Delivery) -> None:
    if delivery.files is not None and (
        failed_file := delivery.files.filter("error IS NOT NULL")
        .orderBy("file_id")
        .first()
    ):
        raise UnreadableDeliveryError(
            f"Nothing was merged, because {failed_file.source_file} cannot be read: {failed_file.error}"
        )


def merge_corrections(
    warehouse: Warehouse,
    source: DeliverySource,
    run_time: datetime,
    tables: Sequence[str] = tuple(CORRECTABLE_TABLES),
    merge_id: str | None = None,
) -> DataFrame:
    """Atomically upsert one delivery of restated statements and corrected prices into ``tables``.

    A restatement updates a company's three statements together, so readers never see a partial
    restatement. Statements are merged as in ``merge_restated_profit_loss`` and prices as in
    ``merge_price_corrections``. Because the last value takes precedence, an unreadable file aborts the merge.
    Changes are logged under ``merge_id``, which must be unused; use ``change_records`` to list or undo them.

    Returns the number of ``rows`` by table_name and outcome: 'inserted', 'updated' or 'unchanged'.
    """
    if unsupported_tables := set(tables) - set(CORRECTABLE_TABLES):
        raise ValueError(
            f"No corrections can be merged into {', '.join(sorted(unsupported_tables))}"
        )
    if not (tables := [name for name in CORRECTABLE_TABLES if name in tables]):
        return create_empty_df(
            warehouse.spark, "table_name string, outcome string, rows bigint"
        )

    def stage_table_merge(name: str) -> _StagedMerge:
        return _stage_corrections(
            warehouse,
            CORRECTABLE_TABLES[name],
            deliveries[name].rows,
            run_time,
            merge_id,
        )

    warehouse.recover()
    merge_id = merge_id or uuid4().hex
    if change_records.get_changed_tables(warehouse, merge_id):
        raise ChangeRejectedError(f"Merge {merge_id} has been made already")
    with Scratch(warehouse.spark) as scratch:
        deliveries = source(tables, scratch)
        parallel_map(warehouse.spark, _check_delivery_readable, deliveries.values())
        merges = parallel_map(warehouse.spark, stage_table_merge, tables)
    warehouse.publish(*(batch for merge in merges for batch in merge.batches))
    outcomes = (
        merge.outcomes.select(F.lit(merge.spec.name).alias("table_name"), "outcome")
        for merge in merges
    )
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("rows"))
    )


def _merge_into_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_time: datetime
) -> tuple[Warehouse, str]:
    warehouse = create_working_copy(spark, data_dir, out_dir)
    merge_id = uuid4().hex
    merge_corrections(
        warehouse, from_sheet_rows(spark, data_dir), run_time, merge_id=merge_id
    )
    return warehouse, merge_id


def corrected_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Merge all delivered statements and prices, and return each changed measure with its old and new value."""
    return change_records.get_changed_measures(
        *_merge_into_copy(spark, data_dir, out_dir, run_time)
    )


def rehearse_undoing(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Verify rollback on a working copy by merging all delivered statements and prices, then undoing the merge.

    Returns, for each of the four tables, the number of rows the rollback removed and restored, the
    final row count, and the number of distinct rows that differ from the original, which should be zero.
    """
    original, (warehouse, merge_id) = Warehouse(spark, data_dir), _merge_into_copy(
        spark, data_dir, None, run_time
    )
    undo_counts = create_empty_df(
        spark, "table_name string, rows_withdrawn bigint, rows_restored bigint"
    )
    if change_records.get_changed_tables(warehouse, merge_id):
        undo_counts = change_records.undo_merge(warehouse, merge_id)
    final_counts = count_rows_by_table(
        {name: warehouse[name] for name in CORRECTABLE_TABLES}, "rows_after"
    )
    differences = {
        name: diff_rows(warehouse[name], original[name]) for name in CORRECTABLE_TABLES
    }
    counts = fill_missing_counts(CORRECTABLE_TABLES, undo_counts).join(
        final_counts, "table_name"
    )
    return counts.join(count_rows_by_table(differences, "rows_differing"), "table_name")


def update_companies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Update stored companies with the last delivered name, market cap and website for their ticker.

    Null values, negative market caps and unknown tickers are ignored.
    """
    warehouse = create_working_copy(spark, data_dir, out_dir)
    companies = warehouse[COMPANIES.name]
    update_columns = ["company_name", "market_cap", "website"]
    fields = [COMPANIES[name] for name in ("ticker", *update_columns)]
    latest_df = get_last_per_key(
        extract_cleaned_fields(
            _read_delivered_rows(spark, data_dir, COMPANIES), fields
        ),
        ["ticker"],
        "row_id",
        update_columns,
    )
    changes_df = (
        resolve_id(latest_df, companies, "ticker", "company_id")
        .filter("company_id IS NOT NULL")
        .withColumn("market_cap", F.when(F.col("market_cap") >= 0, F.col("market_cap")))
        .select("company_id", *update_columns)
    )
    key = [COMPANIES.id_column]
    with Scratch(spark) as scratch:
        changes_df = scratch.keep(changes_df)
        before_df = scratch.keep(
            _get_affected_rows(companies, changes_df, key, scratch)
        )
        after_df = Scratch(spark).keep(
            apply_updates(before_df.dropDuplicates(key), changes_df, key, run_time)
        )
        warehouse.publish(
            *_stage_differences(
                warehouse, COMPANIES, before_df, after_df, uuid4().hex, scratch
            )
        )
    match_flags_df = after_df.select(
        *key, (F.col("outcome") == "updated").alias("matched")
    )
    written_df = (
        warehouse[COMPANIES.name]
        .join(match_flags_df, key, "left")
        .fillna({"matched": False})
    )
    return written_df.select(
        *key, "ticker", *update_columns, "matched", *TIMESTAMP_COLUMNS
    )
