"""The failure report and its summary. The report is a directory of CSV files with headers, one row per failure."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.totals import aggregate_with_total
from fundarium.plans.quality.checks import (
    SchemaCheckedTables,
    contradictory_prices,
    find_failures,
    malformed_urls,
)
from fundarium.plans.quality.failures import FAILURE_COLUMNS
from fundarium.plans.quality.suite import (
    CRITICAL,
    RULES,
    DEFAULT_THRESHOLDS,
    WARNING,
    Thresholds,
)
from fundarium.session import parallel_map
from fundarium.sources.scratch import new_scratch_path
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Source

REPORT_FILE = "validation_failures.csv"
SUMMARY_TABLE = "validation_summary"
_SCHEMA = (
    ", ".join(f"{name} string" for name in (*FAILURE_COLUMNS, "description"))
    + ", checked_at timestamp"
)


class FailureReport:
    """A failure report stored in ``report_dir``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, report_dir: str | None = None):
        self.store = TableStore(spark, report_dir or new_scratch_path(spark, "report"))

    def write(
        self,
        failures_df: DataFrame,
        append: bool = False,
        checked_at: datetime | None = None,
    ) -> None:
        """Overwrite the report or append to it. A report with no failures contains only the header."""
        description_map = F.create_map(
            *(F.lit(text) for rule in RULES.items() for text in rule)
        )
        report_df = failures_df.select(
            *FAILURE_COLUMNS,
            description_map[F.col("rule_id")].alias("description"),
            F.lit(checked_at or datetime.now(UTC)).alias("checked_at"),
        )
        self.store.recover()
        (self.store.append if append else self.store.replace)(REPORT_FILE, report_df)

    def read(self) -> DataFrame:
        """Read the stored failures. A missing report raises an error instead of returning an empty DataFrame."""
        return self.store.read(REPORT_FILE, _SCHEMA).fillna("")

    def summary(self) -> DataFrame:
        """Count all, critical and warning failures in the stored report per failed rule, with a grand total row."""
        severity_counts = {
            severity.lower(): F.count_if(F.col("severity") == severity)
            for severity in (CRITICAL, WARNING)
        }
        return aggregate_with_total(
            self.read(), "rule_id", {"failures": F.count("*"), **severity_counts}
        )


def validate(
    spark: SparkSession,
    source: Source,
    report_dir: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> FailureReport:
    """Run all sixteen rules and overwrite the report with their failures. A missing table or column raises an error."""
    tables = SchemaCheckedTables(spark, source)
    report = FailureReport(spark, report_dir)
    parallel_map(spark, tables.get, tables)
    report.write(find_failures(spark, tables, limits=limits))
    return report


def validate_all(
    spark: SparkSession,
    source: Source,
    report_dir: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run validation, write the summary next to the report, and return all failures read back from the report."""
    report = validate(spark, source, report_dir, limits)
    report.store.replace(SUMMARY_TABLE, report.summary())
    return report.read().select(*FAILURE_COLUMNS)


def report_validation(
    spark: SparkSession,
    source: Source,
    report_dir: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run validation and return the summary of the stored report."""
    return validate(spark, source, report_dir, limits).summary()


def rehearse_report_writes(
    spark: SparkSession, source: Source, report_dir: str | None = None
) -> DataFrame:
    """Smoke-test a report location: truncate, append, overwrite and append, then read the report back.

    The result should contain each malformed URL and OHLC failure exactly once, with all values unchanged.
    """
    url_failures_df = malformed_urls(spark, source)
    price_failures_df = contradictory_prices(spark, source)
    report = FailureReport(spark, report_dir)
    report.write(price_failures_df.limit(0))
    report.write(price_failures_df, append=True)
    report.write(url_failures_df)
    report.write(price_failures_df, append=True)
    return report.read().select(*FAILURE_COLUMNS)
