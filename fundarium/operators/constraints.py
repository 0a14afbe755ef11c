"""Validation of rows against a table's row-level, unique key and foreign key constraints.

Parquet does not enforce constraints, so jobs check them and split rows into accepted and rejected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.dedup import drop_null_keys
from fundarium.operators.joins import join_lookup, flag_key_exists
from fundarium.schema import TableSpec


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows list the rules they violate in ``broken_rules``."""

    accepted: DataFrame
    rejected: DataFrame


def build_row_rules(spec: TableSpec) -> dict[str, str]:
    """Map each rule name to its SQL violation condition. A condition that evaluates to null is not a violation."""
    not_null_rules = {
        f"{field.name}_required": f"{field.name} IS NULL"
        for field in spec.fields
        if field.required
    }
    check_rules = {
        f"{field.name}_check": f"NOT ({field.name} {field.check})"
        for field in spec.fields
        if field.check
    }
    return {**not_null_rules, **check_rules, **spec.conflicts}


def violated_rule_names(rules: dict[str, str]) -> Column:
    """Return an array column with one element per rule: its name if the row violates it, otherwise null."""
    case_exprs = (
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    return F.expr(f"array({', '.join(case_exprs)})")


def violates_any_rule(rules: dict[str, str]) -> Column:
    """Return a column that is true if the row violates any rule, and false or null otherwise."""
    return F.expr(" OR ".join(f"({condition})" for condition in rules.values()))


def _select_rejected(
    df: DataFrame, rules: dict[str, str], columns: list[str]
) -> DataFrame:
    return df.filter(violates_any_rule(rules)).select(
        *columns, F.array_compact(violated_rule_names(rules)).alias("broken_rules")
    )


def _select_accepted(
    df: DataFrame, rules: dict[str, str], columns: list[str]
) -> DataFrame:
    return df.filter(~violates_any_rule(rules).eqNullSafe(True)).select(*columns)


def split_by_row_rules(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Validate required columns, ranges, allowed values and price ordering, without a shuffle."""
    rules = build_row_rules(spec)
    return ValidationResult(
        _select_accepted(df, rules, df.columns), _select_rejected(df, rules, df.columns)
    )


def deduplicate_by_id(df: DataFrame, spec: TableSpec, count_column: str) -> DataFrame:
    """Keep one row per id, with the row count in ``count_column``. Rows sharing an id are assumed to be identical."""
    first_values = (
        F.first(name).alias(name) for name in df.columns if name != spec.id_column
    )
    return df.groupBy(spec.id_column).agg(
        *first_values, F.count("*").alias(count_column)
    )


def with_unique_key_checks(
    df: DataFrame, candidates_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, dict[str, str]]:
    """Add the lowest id in ``candidates_df`` for each duplicated unique key, and return rules rejecting higher ids."""
    id_column, rules = spec.id_column, {}
    for name, key in spec.unique.items():
        min_id_column = f"_owner_of_{name}"
        grouped = drop_null_keys(candidates_df, key).groupBy(*key)
        id_ranges = grouped.agg(
            F.min(id_column).alias(min_id_column), F.max(id_column).alias("_last")
        )
        df = join_lookup(
            df,
            id_ranges.filter(F.col(min_id_column) < F.col("_last")).drop("_last"),
            key,
        )
        rules[f"unique_{name}"] = f"{id_column} > {min_id_column}"
    return df, rules


def split_by_keys(
    df: DataFrame, spec: TableSpec, parent_df: DataFrame | None = None
) -> ValidationResult:
    """Validate the primary key, the unique keys and the foreign key to ``parent_df``.

    On a unique key conflict, the row with the lowest id wins. Keys containing a null never conflict. Rows
    sharing an id are assumed to be identical: one is validated, and the duplicate is reported as 'repeated_id'.
    """
    deduplicated_df, rules = with_unique_key_checks(
        deduplicate_by_id(df, spec, "_copies"), df, spec
    )
    if spec.parent:
        foreign_key = spec.parent.id_column
        deduplicated_df = flag_key_exists(
            deduplicated_df, parent_df, [foreign_key], "_has_parent"
        )
        rules["no_parent"] = f"{foreign_key} IS NOT NULL AND NOT _has_parent"
    rejected_df = _select_rejected(
        deduplicated_df, {"repeated_id": "_copies > 1", **rules}, df.columns
    )
    return ValidationResult(
        _select_accepted(deduplicated_df, rules, df.columns), rejected_df
    )
