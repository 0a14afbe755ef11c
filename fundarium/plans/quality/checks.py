"""Run data-quality rules against the stored tables. Tables are checked as stored, without deduplication."""

from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import flag_key_exists, union_all
from fundarium.operators.partitioning import repeat_rows
from fundarium.plans.quality import suite, table_rules
from fundarium.plans.quality.failures import FAILURE_COLUMNS
from fundarium.plans.quality.row_rules import ROW_RULES, evaluate_row_checks
from fundarium.plans.quality.suite import (
    CRITICAL,
    RULES,
    DEFAULT_THRESHOLDS,
    WARNING,
    Thresholds,
)
from fundarium.schema import TABLES
from fundarium.sources.warehouse import Source, Tables, Warehouse, open_tables


class SchemaCheckedTables(Mapping):
    """A source's tables, each validated against its schema on first access. A missing table or column raises an error.

    Otherwise, reading with the declared schema would fill a missing column with nulls, which pass most rules.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._tables = open_tables(spark, source)
        self._checked = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._checked:
            df = self._tables[name]
            is_warehouse = isinstance(self._tables, Warehouse)
            missing_columns = (
                self._tables.missing_columns(name)
                if is_warehouse
                else TABLES[name].types.keys() - df.columns
            )
            if missing_columns:
                raise ValueError(
                    f"Columns are missing: {', '.join(f'{name}.{column}' for column in sorted(missing_columns))}"
                )
            self._checked[name] = df
        return self._checked[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


class _ProfileSpec(NamedTuple):
    """The natural key and foreign key that rows are counted by. Tables with the same spec are profiled together."""

    key: tuple[str, ...]
    reference: tuple[str, ...]


def _get_tables_by_count_rule(
    rules: Collection[str], limits: Thresholds
) -> dict[str, Collection[str]]:
    """Map each count-based rule to the tables it applies to. Rules not in ``rules`` map to no tables."""
    tables_by_rule = {
        "DQ-02": suite.ANNUAL_TABLES,
        "DQ-03": suite.FOREIGN_KEY_TABLES,
        "DQ-12": suite.HISTORY_CHECK_TABLES,
        "DQ-14": limits.required_values,
        "DQ-15": suite.NATURAL_KEY_TABLES,
        "DQ-16": limits.min_rows,
    }
    return {
        rule: tables if rule in rules else () for rule, tables in tables_by_rule.items()
    }


def _group_by_profile_spec(
    tables_by_rule: Mapping[str, Collection[str]],
) -> dict[_ProfileSpec, list[str]]:
    tables_by_spec: dict[_ProfileSpec, list[str]] = {}
    for name in dict.fromkeys(
        name for tables in tables_by_rule.values() for name in tables
    ):
        spec = TABLES[name]
        rules = {rule for rule, tables in tables_by_rule.items() if name in tables}
        natural_key = (
            tuple(spec.natural_key) if rules & {"DQ-02", "DQ-12", "DQ-15"} else ()
        )
        foreign_key = (spec.parent.id_column,) if rules & {"DQ-03", "DQ-12"} else ()
        tables_by_spec.setdefault(_ProfileSpec(natural_key, foreign_key), []).append(
            name
        )
    return tables_by_spec


def _run_count_checks(
    tables: Tables, rules: Collection[str], limits: Thresholds
) -> Iterator[DataFrame]:
    tables_by_rule = _get_tables_by_count_rule(rules, limits)
    for profile_spec, table_names in _group_by_profile_spec(tables_by_rule).items():
        names_by_rule = {
            rule: [name for name in table_names if name in rule_tables]
            for rule, rule_tables in tables_by_rule.items()
        }
        required_columns = {
            name: limits.required_values[name] for name in names_by_rule["DQ-14"]
        }
        profile_df = table_rules.profile_tables(
            {name: tables[name] for name in table_names},
            *profile_spec,
            required_columns,
        )
        checks = [
            *(
                table_rules.check_min_history(name, limits.min_years)
                for name in names_by_rule["DQ-12"]
            ),
            *(
                table_rules.check_not_null(name, *column)
                for name in required_columns
                for column in required_columns[name].items()
            ),
            *(
                table_rules.check_min_row_count(name, limits.min_rows[name])
                for name in names_by_rule["DQ-16"]
            ),
        ]
        if names_by_rule["DQ-02"]:
            checks.append(table_rules.check_unique_years(names_by_rule["DQ-02"]))
        if names_by_rule["DQ-15"]:
            checks.append(
                table_rules.check_unique_natural_key(
                    names_by_rule["DQ-15"], profile_spec.key
                )
            )
        if names_by_rule["DQ-03"]:
            parent = TABLES[table_names[0]].parent
            profile_df = flag_key_exists(
                profile_df, tables[parent.name], profile_spec.reference, "has_parent"
            )
            checks.append(
                table_rules.check_foreign_key(
                    names_by_rule["DQ-03"], parent.id_column, parent.name
                )
            )
        yield table_rules.evaluate_profile_checks(profile_df, checks)


def _run_checks(
    tables: Tables, rules: Collection[str], limits: Thresholds
) -> Iterator[DataFrame]:
    for table, row_rules in ROW_RULES.items():
        if checks := {
            rule: make_check(limits)
            for rule, make_check in row_rules.items()
            if rule in rules
        }:
            yield evaluate_row_checks(tables[table], table, checks)
    if "DQ-01" in rules:
        for id_column in sorted(set(suite.PRIMARY_KEYS.values())):
            tables_with_key = {
                table: tables[table]
                for table, column in suite.PRIMARY_KEYS.items()
                if column == id_column
            }
            yield table_rules.find_duplicate_ids(tables_with_key, id_column)
    if failure_dfs := list(_run_count_checks(tables, rules, limits)):
        yield (
            repeat_rows(union_all(failure_dfs), "times")
            if "DQ-03" in rules
            else union_all(failure_dfs)
        )


def find_failures(
    spark: SparkSession,
    source: Source,
    rules: Collection[str] = tuple(RULES),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per failure of the given ``rules``. Failures are neither deduplicated nor capped.

    Raises an error if a table that the rules read is missing or was written without one of its columns.
    """
    if unknown_rules := set(rules) - set(RULES):
        raise ValueError(f"No such rules: {', '.join(sorted(unknown_rules))}")
    failure_dfs = _run_checks(SchemaCheckedTables(spark, source), rules, limits)
    return union_all(df.select(*FAILURE_COLUMNS) for df in failure_dfs)


def repeated_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-01: Find duplicate primary keys."""
    return find_failures(spark, source, ["DQ-01"])


def repeated_company_years(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-02: Find duplicate (company, fiscal year) pairs in the annual tables."""
    return find_failures(spark, source, ["DQ-02"])


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-03: Find rows whose foreign key references a nonexistent company or sector."""
    return find_failures(spark, source, ["DQ-03"])


def unbalanced_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-04: Find balance sheets whose assets and liabilities differ by more than one percent."""
    return find_failures(spark, source, ["DQ-04"])


def misstated_margins(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-05: Find stored operating margins more than one percentage point from operating profit / sales."""
    return find_failures(spark, source, ["DQ-05"])


def non_positive_sales(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-06: Find income statements with zero or negative sales."""
    return find_failures(spark, source, ["DQ-06"])


def unreconciled_cash_flows(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-07: Find statements where the sum of the three cash flows differs from the net by more than five percent."""
    return find_failures(spark, source, ["DQ-07"])


def implausible_tax_rates(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-08: Find tax rates below -10 or above 100 percent."""
    return find_failures(spark, source, ["DQ-08"])


def negative_dividends(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-09: Find negative dividend payouts."""
    return find_failures(spark, source, ["DQ-09"])


def malformed_urls(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-10: Find filing URLs that are not well-formed HTTP(S) URLs."""
    return find_failures(spark, source, ["DQ-10"])


def contrary_eps(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-11: Find income statements whose earnings per share and net profit have opposite signs."""
    return find_failures(spark, source, ["DQ-11"])


def short_histories(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-12: Find companies with income statements for fewer than three fiscal years."""
    return find_failures(spark, source, ["DQ-12"])


def contradictory_prices(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-13: Find trading days with inconsistent open, high, low and close (OHLC) prices."""
    return find_failures(spark, source, ["DQ-13"])


def missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-14: Report the null count of each required column that contains nulls."""
    return find_failures(spark, source, ["DQ-14"])


def repeated_natural_keys(spark: SparkSession, source: Source) -> DataFrame:
    """DQ-15: Find duplicate natural keys: ticker, (company, year) or (company, date)."""
    return find_failures(spark, source, ["DQ-15"])


def table_sizes(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """DQ-16: Report every main table's row count against its minimum, with a ``failed`` flag."""
    tables = SchemaCheckedTables(spark, source)

    def check_row_count(name: str) -> DataFrame:
        check = table_rules.check_min_row_count(name, limits.min_rows[name])
        count_df = tables[name].selectExpr(
            f"'{name}' AS table_name", "'table' AS scope", "count(*) AS rows"
        )
        return count_df.select(*check.texts, check.fails.alias("failed"))

    return union_all(map(check_row_count, limits.min_rows))


def company_quality_scorecard(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each company's failure counts by severity and failed rule IDs, to show how reliable its data is."""
    tables = SchemaCheckedTables(spark, source)
    company_level_rules = [
        "DQ-12",
        *(rule for row_rules in ROW_RULES.values() for rule in row_rules),
    ]
    scores_df = (
        union_all(_run_checks(tables, company_level_rules, limits))
        .groupBy("company_id")
        .agg(
            F.count_if(F.col("severity") == CRITICAL).alias("critical"),
            F.count_if(F.col("severity") == WARNING).alias("warning"),
            F.array_join(F.sort_array(F.collect_set("rule_id")), ",").alias(
                "rules_failed"
            ),
        )
    )
    companies_df = (
        tables["companies"]
        .select("company_id", "ticker")
        .dropDuplicates(["company_id"])
    )
    return companies_df.join(scores_df, "company_id", "left").fillna(
        {"critical": 0, "warning": 0, "rules_failed": ""}
    )
