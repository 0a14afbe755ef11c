"""Load jobs for the deliveries stored in ``data_dir`` alongside the existing tables.

``data_dir`` is never modified. The updated tables are written to ``out_dir``, or to a new shared directory
for a trial run. The ledgers, quarantine tables and audit are written to its ``audit`` subdirectory.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.totals import (
    compare_block_counts,
    fill_missing_counts,
    count_rows_by_key_block,
)
from fundarium.plans.loading.audit import read_audit_log, summarize_audit
from fundarium.plans.loading.load import Load
from fundarium.plans.loading.verdicts import row_outcome
from fundarium.schema import (
    ANALYSIS,
    BALANCE_SHEET,
    CASH_FLOW,
    COMPANIES,
    FILINGS,
    FINANCIAL_RATIOS,
    PROFIT_AND_LOSS,
    PROS_AND_CONS,
    SECTORS,
    STOCK_PRICES,
    TABLES,
    TableSpec,
)
from fundarium.sources.deliveries import (
    Delivery,
    filter_rows_for_table,
    read_source_files,
    from_sheet_rows,
    from_source_files,
)
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Warehouse, create_working_copy

_COUNT_COLUMNS = ("rows_attempted", "rows_inserted", "rows_failed", "rows_duplicate")


def create_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> Load:
    """Create a ``Load`` that writes to a working copy of the tables in ``data_dir``."""
    warehouse = create_working_copy(spark, data_dir, out_dir)
    return Load(warehouse, TableStore(spark, f"{warehouse.root}/audit"), **options)


def _load_single_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> Load:
    load = create_load(spark, data_dir, out_dir)
    load.run(from_sheet_rows(spark, data_dir), [spec.name])
    return load


def select_with_natural_key(
    inserted: DataFrame, spec: TableSpec, lineage_column: str = "row_id"
) -> DataFrame:
    """Select the natural key, the lineage column and the remaining fields of the inserted rows."""
    non_key_columns = [
        field.name for field in spec.fields if field.name not in spec.natural_key
    ]
    return inserted.select(*spec.natural_key, lineage_column, *non_key_columns)


def _load_with_natural_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    spec: TableSpec,
    lineage_column: str,
) -> DataFrame:
    return select_with_natural_key(
        _load_single_table(spark, data_dir, out_dir, spec).inserted(spec),
        spec,
        lineage_column,
    )


def _load_with_row_id(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> DataFrame:
    inserted = _load_single_table(spark, data_dir, out_dir, spec).inserted(spec)
    return inserted.select("row_id", *(field.name for field in spec.fields))


def load_sectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sector lists and return each row's outcome. A row fails if its id or name is already in use."""
    ledger = _load_single_table(spark, data_dir, out_dir, SECTORS).ledger(SECTORS)
    return ledger.select(
        "row_id", "sector_id", "sector_name", row_outcome().alias("outcome")
    )


def load_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the company master sheets and return the new companies with their ids and sectors."""
    load = _load_single_table(spark, data_dir, out_dir, COMPANIES)
    new_companies = load.warehouse[COMPANIES.name].join(
        load.inserted(COMPANIES).select("ticker", "row_id"), "ticker"
    )
    return new_companies.select(
        "company_id", "row_id", *(field.name for field in COMPANIES.fields)
    )


def load_profit_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load wide-format income statements and return the inserted company-year rows."""
    return _load_with_natural_key(
        spark, data_dir, out_dir, PROFIT_AND_LOSS, "source_file"
    )


def load_balance_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load wide-format balance sheets and return the inserted company-year rows."""
    return _load_with_natural_key(
        spark, data_dir, out_dir, BALANCE_SHEET, "source_file"
    )


def load_cash_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load wide-format cash-flow statements and return the inserted company-year rows."""
    return _load_with_natural_key(spark, data_dir, out_dir, CASH_FLOW, "source_file")


def load_stock_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load daily price sheets and return the inserted rows: the first row per new company-date key, if valid."""
    return _load_with_natural_key(spark, data_dir, out_dir, STOCK_PRICES, "row_id")


def load_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load flat sheets of key ratios and analyst ratings, and return the inserted rows."""
    return _load_with_natural_key(spark, data_dir, out_dir, ANALYSIS, "row_id")


def load_financial_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load flat sheets of valuation ratios and return the inserted rows."""
    return _load_with_natural_key(spark, data_dir, out_dir, FINANCIAL_RATIOS, "row_id")


def load_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load flat sheets of document links, one row per URL, and return the inserted rows."""
    return _load_with_row_id(spark, data_dir, out_dir, FILINGS)


def load_pros_and_cons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load flat sheets of analyst notes and return the inserted rows. Notes have no key and are not deduplicated."""
    return _load_with_row_id(spark, data_dir, out_dir, PROS_AND_CONS)


def load_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Collection[str] = tuple(TABLES),
) -> DataFrame:
    """Load all delivered sheets into ``tables``, parent tables first, and return one audit entry per file."""
    audit = create_load(spark, data_dir, out_dir).run(
        from_sheet_rows(spark, data_dir), tables
    )
    return audit.drop("load_timestamp", "file_id", "load_id")


def report_load_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full load, then read back the CSV audit log and summarize it."""
    load = create_load(spark, data_dir, out_dir)
    load.run(from_sheet_rows(spark, data_dir))
    return summarize_audit(read_audit_log(spark, load.audit.root))


def load_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load prices directly from CSV files and workbooks, and return an audit entry per file, even if unreadable."""
    audit = create_load(spark, data_dir, out_dir).run(
        from_source_files(spark, data_dir), [STOCK_PRICES.name]
    )
    return audit.select(
        "file_id", F.col("source_file").alias("file_name"), *_COUNT_COLUMNS, "status"
    )


def load_delivered_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every table directly from its CSV files and workbooks, and return one audit entry per file."""
    recognized_files = read_source_files(spark, data_dir).filter(
        F.col("table_name").isin(*TABLES)
    )
    tables = [
        row.table_name
        for row in recognized_files.select("table_name").distinct().collect()
    ]
    audit = create_load(spark, data_dir, out_dir).run(
        from_source_files(spark, data_dir), tables
    )
    return audit.select(
        "file_id",
        F.col("source_file").alias("file_name"),
        "table_name",
        *_COUNT_COLUMNS,
        "status",
        "error_message",
    )


def load_prices_all_or_nothing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load price sheets, rejecting an entire file if any row violates a table constraint, and return the audit."""
    load = create_load(spark, data_dir, out_dir, whole_files=True)
    return load.run(from_sheet_rows(spark, data_dir), [STOCK_PRICES.name]).select(
        "source_file", *_COUNT_COLUMNS, "status"
    )


def rehearse_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: interrupt the full load, restart it twice, and reconcile the result.

    The interruption is at the worst-case point: after the price rows are inserted but before they are audited.
    """
    source = from_sheet_rows(spark, data_dir)
    load = create_load(spark, data_dir, out_dir)
    table_names = list(TABLES)
    load.run(source, table_names[: table_names.index(STOCK_PRICES.name)])
    load.judge(
        STOCK_PRICES,
        Delivery(
            filter_rows_for_table(load.warehouse["sheet_rows"], STOCK_PRICES.name)
        ),
    )
    load.insert(STOCK_PRICES)

    for _ in range(2):
        audit = create_load(
            spark, data_dir, load.warehouse.root, load_id=load.load_id
        ).run(source)
    return reconcile(Warehouse(spark, data_dir), load.warehouse, audit)


def reconcile(before: Warehouse, after: Warehouse, audit: DataFrame) -> DataFrame:
    """Compare each table's change in row and id counts with the inserts recorded in the audit."""
    id_columns = {name: spec.id_column for name, spec in TABLES.items()}
    block_counts = compare_block_counts(
        count_rows_by_key_block(before, id_columns),
        count_rows_by_key_block(after, id_columns),
    )
    table_counts = block_counts.groupBy("table_name").agg(
        F.sum("had").alias("rows_before"),
        F.sum("has").alias("rows_after"),
        F.sum("new_keys").alias("new_ids"),
    )
    audit_counts = audit.groupBy("table_name").agg(
        F.count("*").alias("audit_rows"),
        F.sum("rows_inserted").alias("audited_inserts"),
    )
    return fill_missing_counts(
        TABLES, table_counts.join(audit_counts, "table_name", "full")
    )
