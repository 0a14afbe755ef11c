"""Table-level data quality rules: uniqueness, referential integrity and completeness.

All rules except DQ-01 are evaluated against a shared *profile*, so together they scan each table once.
Each profile row holds the row count (``rows``) for one natural key, one foreign key value, or the whole table.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import Frames, union_all
from fundarium.plans.quality.failures import (
    build_failure_columns,
    format_row_identifier,
)
from fundarium.plans.quality.suite import CRITICAL, WARNING
from fundarium.schema import COMPANY_YEAR_KEY


class ProfileCheck(NamedTuple):
    """A check on profile rows: its failure condition (``fails``), report columns (``texts``) and repeat count (``times``)."""

    fails: Column
    texts: list[Column]
    times: Column | int = 1


def _in_scope(scope: str, tables: Collection[str]) -> Column:
    return (F.col("scope") == scope) & F.col("table_name").isin(*tables)


def _failure_columns(**fields: Column | str) -> list[Column]:
    return build_failure_columns(table_name=F.col("table_name"), **fields)


def _duplicate_failure_columns(**fields: Column | str) -> list[Column]:
    return _failure_columns(
        severity=CRITICAL, actual=F.expr("'count=' || rows"), **fields
    )


def find_duplicate_ids(table_dfs: Frames, id_column: str) -> DataFrame:
    """DQ-01: Return one failure per duplicate primary key value in each table."""
    ids_df = union_all(
        df.select(id_column, F.lit(table).alias("table_name"))
        for table, df in table_dfs.items()
    )
    duplicates_df = (
        ids_df.groupBy(id_column, "table_name")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    id_value = F.col(id_column).cast("string")
    return duplicates_df.select(
        _duplicate_failure_columns(
            rule_id="DQ-01",
            column_name=id_column,
            row_identifier=id_value,
            expected="unique",
        )
    )


def profile_tables(
    table_dfs: Frames,
    natural_key: Sequence[str],
    foreign_key: Sequence[str],
    required_columns: Mapping[str, Collection[str]],
) -> DataFrame:
    """Profile tables that share a ``natural_key`` and a ``foreign_key``, either of which may be empty.

    ``scope`` is the aggregation level of each row: ``key``, ``reference`` (foreign key) or ``table``.
    Reference rows include a ``years`` count if the natural key contains ``year``. Table rows include a
    ``nulls_in_<column>`` count for each of the table's ``required_columns``. Natural keys that occur
    only once may be omitted. Nulls are treated as equal when grouping.
    """
    group_columns = list(dict.fromkeys([*foreign_key, *natural_key]))
    null_count_columns = sorted(
        {
            f"nulls_in_{name}"
            for table in table_dfs
            for name in required_columns.get(table, ())
        }
    )

    def select_profile_inputs(table: str) -> DataFrame:
        null_flags = (
            F.isnull(name).cast("int").alias(f"nulls_in_{name}")
            for name in required_columns.get(table, ())
        )
        return table_dfs[table].select(
            F.lit(table).alias("table_name"),
            *group_columns,
            F.lit(1).alias("rows"),
            *null_flags,
        )

    sum_aggs = [F.sum(name).alias(name) for name in ("rows", *null_count_columns)]
    key_counts_df = (
        union_all(map(select_profile_inputs, table_dfs))
        .groupBy(*group_columns, "table_name")
        .agg(*sum_aggs)
    )

    may_have_duplicates = F.lit(bool(natural_key)) & (
        (F.col("rows") > 1) | F.lit(len(group_columns) > len(natural_key))
    )
    scopes = F.array(
        F.when(may_have_duplicates, "key"),
        F.lit("reference" if foreign_key else None),
        F.lit("table"),
    )
    scoped_df = key_counts_df.withColumn("scope", F.explode(scopes)).filter(
        "scope IS NOT NULL"
    )
    # Add a zero-count row per table so that empty tables still appear in the profile.
    table_names_df = key_counts_df.sparkSession.tvf.explode(
        F.lit(list(table_dfs))
    ).toDF("table_name")
    scoped_df = union_all(
        [
            scoped_df,
            table_names_df.withColumns({"scope": F.lit("table"), "rows": F.lit(0)}),
        ]
    )

    def nullify_outside_scope(name: str) -> Column:
        matching_scopes = [
            scope
            for scope, scope_columns in (
                ("key", natural_key),
                ("reference", foreign_key),
            )
            if name in scope_columns
        ]
        return F.when(F.col("scope").isin(matching_scopes), F.col(name)).alias(name)

    year_aggs = [F.count("year").alias("years")] if "year" in natural_key else []
    return scoped_df.groupBy(
        *map(nullify_outside_scope, group_columns), "table_name", "scope"
    ).agg(*sum_aggs, *year_aggs)


def evaluate_profile_checks(
    profile_df: DataFrame, checks: Sequence[ProfileCheck]
) -> DataFrame:
    """Return the failures of all ``checks``, with their repeat count (``times``) and ``company_id`` if the profile has it."""
    failed_check_indices = F.array(
        *(F.when(check.fails, index) for index, check in enumerate(checks))
    )
    failed_df = profile_df.withColumn("broken", F.explode(failed_check_indices)).filter(
        "broken IS NOT NULL"
    )
    failure_structs = (
        F.when(
            F.col("broken") == index,
            F.struct(*check.texts, F.lit(check.times).cast("bigint").alias("times")),
        )
        for index, check in enumerate(checks)
    )
    company_id_columns = [name for name in profile_df.columns if name == "company_id"]
    return failed_df.select(
        F.coalesce(*failure_structs).alias("failure"), *company_id_columns
    ).select("failure.*", *company_id_columns)


def check_unique_years(tables: Collection[str]) -> ProfileCheck:
    """DQ-02: Report one failure per duplicate (company, year) pair in each table."""
    key_label = f"({', '.join(COMPANY_YEAR_KEY)})"
    row_identifier = format_row_identifier(*COMPANY_YEAR_KEY)
    failure_columns = _duplicate_failure_columns(
        rule_id="DQ-02",
        column_name=key_label,
        row_identifier=row_identifier,
        expected="unique pair",
    )
    return ProfileCheck(_in_scope("key", tables) & (F.col("rows") > 1), failure_columns)


def check_foreign_key(
    tables: Collection[str], foreign_key: str, parent_table: str
) -> ProfileCheck:
    """DQ-03: Report one failure per orphan row, whose ``foreign_key`` is non-null but not flagged ``has_parent`` in the profile."""
    failure_columns = _failure_columns(
        rule_id="DQ-03",
        severity=CRITICAL,
        column_name=foreign_key,
        row_identifier=F.col(foreign_key).cast("string"),
        expected=f"exists in {parent_table}.{foreign_key}",
        actual="no matching parent row",
    )
    is_orphan = (
        _in_scope("reference", tables) & F.isnotnull(foreign_key) & ~F.col("has_parent")
    )
    return ProfileCheck(is_orphan, failure_columns, times=F.col("rows"))


def check_min_history(table: str, min_years: int) -> ProfileCheck:
    """DQ-12: Report one failure per company that appears in the table with fewer than ``min_years`` of history."""
    failure_columns = _failure_columns(
        rule_id="DQ-12",
        severity=WARNING,
        column_name="year",
        row_identifier=format_row_identifier("company_id"),
        expected=f">= {min_years} years",
        actual=F.expr("years || ' years'"),
    )
    return ProfileCheck(
        _in_scope("reference", [table]) & (F.col("years") < min_years), failure_columns
    )


def check_not_null(table: str, column: str, severity: str) -> ProfileCheck:
    """DQ-14: Report one failure, with the null count, if the column contains nulls."""
    null_count = F.col(f"nulls_in_{column}")
    failure_columns = _failure_columns(
        rule_id="DQ-14",
        severity=severity,
        column_name=column,
        row_identifier="multiple",
        expected="0 nulls",
        actual=F.format_string("%d null(s)", null_count),
    )
    return ProfileCheck(_in_scope("table", [table]) & (null_count > 0), failure_columns)


def check_unique_natural_key(
    tables: Collection[str], natural_key: Sequence[str]
) -> ProfileCheck:
    """DQ-15: Report one failure per duplicate natural key in each table."""
    failure_columns = _duplicate_failure_columns(
        rule_id="DQ-15",
        column_name=", ".join(natural_key),
        row_identifier=format_row_identifier(*natural_key),
        expected="unique",
    )
    return ProfileCheck(_in_scope("key", tables) & (F.col("rows") > 1), failure_columns)


def check_min_row_count(table: str, min_rows: int) -> ProfileCheck:
    """DQ-16: Report one failure if the table's row count is below ``min_rows``."""
    failure_columns = _failure_columns(
        rule_id="DQ-16",
        severity=WARNING,
        column_name="row_count",
        row_identifier="table-level",
        expected=f">= {min_rows} rows",
        actual=F.format_string("%d rows", "rows"),
    )
    return ProfileCheck(
        _in_scope("table", [table]) & (F.col("rows") < min_rows), failure_columns
    )
