"""Validate candidate rows to determine which are inserted.

A row is valid while its ``reason`` is null, and only its first rejection reason is kept.
A reason is a code, optionally followed by a colon and the violated rules or keys, e.g.
'broken_rule: high_below_low'. Among rows that share a key, the lowest ``row_id`` takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.constraints import (
    violates_any_rule,
    violated_rule_names,
    build_row_rules,
)
from fundarium.operators.dedup import drop_null_keys
from fundarium.operators.joins import join_lookup, find_existing_keys
from fundarium.schema import COMPANIES, SECTORS, STATEMENTS, STOCK_PRICES, TableSpec
from fundarium.sources.deliveries import FILE_COLUMNS
from fundarium.sources.scratch import Scratch

DUPLICATE = "duplicate"
OUTCOMES = ("inserted", "failed", DUPLICATE)

# Vendors routinely resend these sheets, so rows with a duplicate natural key are silently
# dropped. In all other tables a duplicate key is an error.
_DEDUPLICATED_TABLES = (COMPANIES, *STATEMENTS, STOCK_PRICES)


def row_outcome() -> Column:
    """Return the outcome of a validated row: 'inserted', 'duplicate' or 'failed'."""
    reason = F.col("reason")
    return (
        F.when(reason.isNull(), "inserted")
        .when(reason == DUPLICATE, DUPLICATE)
        .otherwise("failed")
    )


def reason_code() -> Column:
    """Return a validated row's reason code without its details, or 'inserted' if it has none."""
    return F.coalesce(F.substring_index("reason", ":", 1), F.lit("inserted"))


def _format_reason(code: str, rules: dict[str, str]) -> Column:
    return F.when(
        violates_any_rule(rules),
        F.concat(F.lit(f"{code}: "), F.array_join(violated_rule_names(rules), ", ")),
    )


def _mark_rejected(df: DataFrame, *reasons: Column) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", *reasons))


def _with_key_conflicts(
    df: DataFrame,
    existing_df: DataFrame,
    keys: dict[str, list[str]],
    scope: Sequence[str],
    earlier: DataFrame | None,
) -> DataFrame:
    """For each conflicting key, add ``_first_<key>`` (its lowest valid ``row_id``) and a ``_stored_<key>`` flag.

    Rows are aggregated by key and joined back, so a skewed key never sends all of its rows to one task.
    """
    valid_df = df.filter("reason IS NULL")
    for name, key in keys.items():
        keyed_df = drop_null_keys(valid_df, key).select(*scope, *key, "row_id")
        incoming_keys = keyed_df.select(*key).distinct()
        if earlier is not None:
            keyed_df = keyed_df.unionByName(
                earlier.select(keyed_df.columns).join(incoming_keys, key, "left_semi")
            )
        first_row_col = f"_first_{name}"
        is_stored_col = f"_stored_{name}"
        key_stats = keyed_df.groupBy(*scope, *key).agg(
            F.min("row_id").alias(first_row_col), F.count("*").alias("_claims")
        )
        existing_keys = find_existing_keys(existing_df, incoming_keys).withColumn(
            is_stored_col, F.lit(True)
        )
        key_stats = (
            join_lookup(key_stats, existing_keys, key)
            if scope
            else key_stats.join(existing_keys, key, "left")
        )
        conflicts_df = key_stats.filter(f"_claims > 1 OR {is_stored_col}").drop(
            "_claims"
        )
        df = join_lookup(df, conflicts_df, [*scope, *key])
    return df


def judge(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    spec: TableSpec,
    scope: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Set a rejection reason on every candidate that cannot be appended to ``existing_df``.

    A duplicate is never promoted when the first row for its key fails validation. Key conflicts are checked among
    rows with the same ``scope`` values, including the first rows per key from an ``earlier`` part of the delivery.
    """
    keys = (
        {SECTORS.id_column: [SECTORS.id_column], **spec.unique}
        if spec is SECTORS
        else dict(spec.unique)
    )
    broken_rule_reason = _format_reason("broken_rule", build_row_rules(spec))
    if spec is STOCK_PRICES:
        # Incoming prices are mostly recent. This filter is pushed down to the scan, which skips older history.
        is_recent = (
            F.col("price_date")
            >= candidates_df.filter("reason IS NULL")
            .select(F.min("price_date"))
            .scalar()
        )
        existing_df = existing_df.filter(is_recent)
        earlier = None if earlier is None else earlier.filter(is_recent)

    if spec in _DEDUPLICATED_TABLES:
        name = next(iter(keys))
        df = _with_key_conflicts(
            candidates_df, existing_df, {name: keys.pop(name)}, scope, earlier
        )
        duplicate_reason = F.when(F.col("row_id") > F.col(f"_first_{name}"), DUPLICATE)
        df = _mark_rejected(
            df,
            duplicate_reason,
            broken_rule_reason,
            _format_reason("already_stored", {name: f"_stored_{name}"}),
        )
    else:
        df = _mark_rejected(candidates_df, broken_rule_reason)

    if keys:
        df = _mark_rejected(
            _with_key_conflicts(df, existing_df, keys, scope, earlier),
            _format_reason(
                "already_stored", {name: f"_stored_{name}" for name in keys}
            ),
            _format_reason(
                "repeated_key", {name: f"row_id > _first_{name}" for name in keys}
            ),
        )
    return df.select(candidates_df.columns)


def violates_constraint() -> Column:
    """Return whether a row violates a rule, unique key or foreign key, rather than being incomplete or a duplicate."""
    return reason_code().isin(
        "broken_rule", "already_stored", "repeated_key", "unknown_company"
    )


def validate_whole_files(
    candidates_df: DataFrame, existing_df: DataFrame, spec: TableSpec, scratch: Scratch
) -> DataFrame:
    """Validate like ``judge``, but reject a whole file with a ``file_error`` if any row violates a constraint.

    Each file is first validated independently. Only accepted files are then checked against each
    other for key conflicts, so a rejected file never affects another.
    """
    per_file_df = scratch.keep(
        judge(candidates_df, existing_df, spec, scope=FILE_COLUMNS)
    )
    first_violation = F.min(F.struct("row_id", "reason"))
    message = F.format_string(
        "Row %d: %s", first_violation["row_id"], first_violation["reason"]
    )
    rejected_files = (
        per_file_df.filter(violates_constraint())
        .groupBy(*FILE_COLUMNS)
        .agg(message.alias("file_error"))
    )
    df = _mark_rejected(
        join_lookup(per_file_df, rejected_files, FILE_COLUMNS),
        F.when(F.isnotnull("file_error"), "file_rejected"),
    )
    return judge(df, existing_df.limit(0), spec)
