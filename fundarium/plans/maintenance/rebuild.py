"""Rebuild the stored tables so they satisfy all declared row rules, unique keys and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.constraints import (
    violates_any_rule,
    violated_rule_names,
    deduplicate_by_id,
    build_row_rules,
    with_unique_key_checks,
)
from fundarium.operators.joins import flag_key_exists, union_all
from fundarium.plans.quality.checks import SchemaCheckedTables
from fundarium.plans.quality.report import validate_all
from fundarium.plans.quality.suite import DEFAULT_THRESHOLDS, Thresholds
from fundarium.schema import CHILD_TABLES, COMPANIES, SECTORS, TABLES, TableSpec
from fundarium.session import run_concurrently, parallel_map
from fundarium.sources.scratch import Scratch, new_scratch_path
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Source, Warehouse, open_tables

OUTCOMES_TABLE = "rebuild_outcomes"
_KEPT = "kept"


def rejects_table_name(spec: TableSpec) -> str:
    """Return the name of the table in the report folder that holds the rows rejected by the last rebuild."""
    return f"{spec.name}_rejected"


def _mark_rejected(df: DataFrame, outcome: str, rules: dict[str, str]) -> DataFrame:
    """Set ``outcome`` and ``reason`` on rows that violate any of the ``rules`` and are not already rejected."""
    should_reject = (F.col("outcome") == _KEPT) & violates_any_rule(rules)
    rejection_columns = {
        "outcome": F.lit(outcome),
        "reason": F.array_join(violated_rule_names(rules), ", "),
    }
    return df.withColumns(
        {
            name: F.when(should_reject, value).otherwise(F.col(name))
            for name, value in rejection_columns.items()
        }
    )


def _validate_rows(
    df: DataFrame, spec: TableSpec, valid_parents_df: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Return one row per id with its number of ``copies``, validation ``outcome`` and rejection ``reason``.

    Unique keys are checked only among rows that pass the row rules and have a parent.
    """
    validated_df = df.withColumns(
        {"outcome": F.lit(_KEPT), "reason": F.lit(None).cast("string")}
    )
    validated_df = _mark_rejected(
        deduplicate_by_id(validated_df, spec, "copies"),
        "broken_rule",
        build_row_rules(spec),
    )
    output_columns = validated_df.columns
    if spec.parent:
        validated_df = flag_key_exists(
            validated_df, valid_parents_df, [spec.parent.id_column], "has_parent"
        )
        validated_df = _mark_rejected(
            validated_df, "no_parent", {spec.parent.id_column: "NOT has_parent"}
        )
    if spec.unique:
        validated_df = scratch.keep(validated_df)
        validated_df, rules = with_unique_key_checks(
            validated_df, validated_df.filter(F.col("outcome") == _KEPT), spec
        )
        validated_df = _mark_rejected(validated_df, "repeated_key", rules)
    return scratch.keep(validated_df.select(output_columns), by="outcome")


def rebuild_clean_tables(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    report_dir: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the ten tables' valid, deduplicated rows to ``out_dir``, validate them, and return every row's outcome.

    Sectors are checked first, then companies, then the child tables. A row is rejected as 'broken_rule'
    if it violates a row rule, as 'no_parent' if its parent is missing or rejected, or as 'repeated_key'
    if it shares a unique key with a lower-id row that passes both checks. Otherwise it is 'kept'.
    Rejected rows and the failure report are written to ``report_dir``, by default the ``audit`` subfolder.
    """
    tables = SchemaCheckedTables(spark, source)
    validated_tables = {}

    def get_valid_rows(spec: TableSpec) -> DataFrame:
        return validated_tables[spec.name].filter(F.col("outcome") == _KEPT)

    def get_outcomes(spec: TableSpec) -> DataFrame:
        row_key = F.col(spec.id_column).alias("row_key")
        return validated_tables[spec.name].select(
            F.lit(spec.name).alias("table_name"), row_key, "copies", "outcome"
        )

    target_warehouse = Warehouse(spark, out_dir or new_scratch_path(spark, "tables"))
    report_store = TableStore(spark, report_dir or f"{target_warehouse.root}/audit")
    target_warehouse.recover()
    with Scratch(spark) as scratch:

        def validate_table(spec: TableSpec) -> None:
            valid_parents_df = get_valid_rows(spec.parent) if spec.parent else None
            validated_tables[spec.name] = _validate_rows(
                spec.conform(tables[spec.name]), spec, valid_parents_df, scratch
            )

        for dependency_level in ([SECTORS], [COMPANIES], CHILD_TABLES):
            parallel_map(spark, validate_table, dependency_level)
        audit_tables = {
            rejects_table_name(spec): validated_tables[name].filter(
                F.col("outcome") != _KEPT
            )
            for name, spec in TABLES.items()
        }
        audit_tables[OUTCOMES_TABLE] = union_all(map(get_outcomes, TABLES.values()))
        clean_tables = {name: get_valid_rows(spec) for name, spec in TABLES.items()}
        run_concurrently(
            spark,
            lambda: target_warehouse.replace_tables(
                clean_tables, predecessor=open_tables(spark, source)
            ),
            lambda: parallel_map(
                spark,
                lambda name: report_store.replace(name, audit_tables[name]),
                audit_tables,
            ),
        )
    validate_all(spark, target_warehouse, report_store.root, limits)
    return report_store.read(OUTCOMES_TABLE, audit_tables[OUTCOMES_TABLE].schema)
