"""Tests for load output, auditing and failure recovery. All companies are synthetic."""

import csv
import io
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundarium.functions.sheets import NULL_TOKENS
from fundarium.plans.loading import jobs
from fundarium.plans.loading.audit import (
    AUDIT_SCHEMA,
    AUDIT_TABLE,
    read_audit_log,
    summarize_audit,
)
from fundarium.plans.loading.load import Load, quarantine_of
from fundarium.plans.loading.sql import FULL_LOAD_AUDIT
from fundarium.schema import (
    COMPANIES,
    PROS_AND_CONS,
    TIMESTAMP_COLUMNS,
    STOCK_PRICES,
    TABLES,
)
from fundarium.sources.deliveries import (
    from_paths,
    with_default_measure,
    from_sheet_rows,
    with_header_aliases,
)
from fundarium.sources.store import TableStore, get_load_partition
from fundarium.sources.warehouse import FILE_TABLES, Warehouse
from fundarium.sources.xlsx import read_sheet
from tests.support import (
    STORED_AT,
    assert_matches_sql,
    failing_rename,
    failing_writes,
    make_companies,
    make_records,
    sheet,
    values,
    write_tables,
)
from tests.workbooks import make_sheet_xml, make_workbook

LOADED_AT = datetime(2025, 7, 2, 8, 30, tzinfo=UTC)
AUDIT_COLUMNS = (
    "rows_attempted",
    "rows_inserted",
    "rows_failed",
    "rows_duplicate",
    "status",
)
PRICE_HEADERS = ["Ticker", "Date", "High", "Close"]

TABLES_AND_SHEETS = {
    "sectors": [{"sector_name": "Mills"}],
    "companies": make_companies("OLD"),
    "stock_prices": make_records(
        "id company_id price_date close_price", (40, 1, date(2025, 1, 1), 9.0)
    ),
    "sheet_rows": [
        *sheet(
            "stock_prices",
            "prices.csv",
            PRICE_HEADERS,
            ["new.ns", "2025-01-02", "6", "5"],
            ["OLD", "2025-01-01", "6", "5"],
            ["OLD", "2025-01-02", "4", "5"],
            ["OLD", "1/2/2025", "6", "5"],
            ["GHOST", "2025-01-02", "6", "5"],
            ["OLD", "2025-01-03", "6", "N/A"],
            ["OLD", "2025-01-03", "6", "5.5"],
        ),
        *sheet(
            "profitandloss",
            "sales.xlsx",
            ["Ticker", "FY25", "FY24", "TTM"],
            ["NEW", "₹1,200", "900 Cr", "7"],
        ),
        *sheet(
            "profitandloss",
            "yearless.xlsx",
            ["Ticker", "TTM"],
            ["NEW", "1"],
            ["OLD", "2"],
        ),
        *sheet(
            "profitandloss",
            "unlabelled.xlsx",
            ["Ticker", "Metric", "FY25"],
            ["OLD", "Mood", "1"],
        ),
        *sheet(
            "companies",
            "companies.xlsx",
            ["Ticker", "Company Name", "Sector"],
            ["new", "NEW PORTS LTD", "Ports"],
        ),
        *sheet("sectors", "sectors.xlsx", ["sector_id", "sector_name"], ["5", "Ports"]),
        *sheet(
            "prosandcons",
            "notes.xlsx",
            ["company_id", "type", "description"],
            *[["2", "PRO", "Good."]] * 2,
        ),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("deliveries"), TABLES_AND_SHEETS)


@pytest.fixture(scope="module")
def full_load(spark, data_dir):
    load = jobs.create_load(spark, data_dir, load_time=LOADED_AT)
    load.run(from_sheet_rows(spark, data_dir))
    return load


def test_foreign_keys_resolve_to_parents_from_same_load(full_load):
    warehouse = full_load.warehouse
    assert values(
        warehouse["companies"], "company_id", "company_name", "sector_id"
    ) == [(1, "OLD Ltd", 1), (2, "New Ports Ltd", 5)]
    assert values(warehouse["profitandloss"], "id", "company_id", "year", "sales") == [
        (1, 2, 2024, 900.0),
        (2, 2, 2025, 1200.0),
    ]


def test_new_rows_get_next_ids_in_source_order_and_load_timestamps(full_load):
    assert values(
        full_load.warehouse["stock_prices"],
        "id",
        "company_id",
        "close_price",
        *TIMESTAMP_COLUMNS,
    ) == [
        (40, 1, 9.0, STORED_AT, STORED_AT),
        (41, 2, 5.0, LOADED_AT, LOADED_AT),
        (42, 1, 5.5, LOADED_AT, LOADED_AT),
    ]


def test_output_files_match_declared_schemas(spark, full_load):
    for name, spec in TABLES.items():
        for file in full_load.warehouse[name].inputFiles():
            assert spark.read.parquet(file).dtypes == list(spec.types.items())


def test_failed_rows_are_quarantined_with_reason(full_load):
    assert values(
        full_load.audit.read(quarantine_of(STOCK_PRICES)), "row_id", "reason"
    ) == [
        (2, "already_stored: company_date"),
        (3, "broken_rule: high_below_close"),
        (5, "unknown_ticker"),
        (6, "no_close"),
    ]


def test_every_file_is_recorded_in_audit_table_and_log(spark, full_load):
    audit_df = full_load.audit.read(AUDIT_TABLE, AUDIT_SCHEMA)
    assert values(audit_df, "source_file", *AUDIT_COLUMNS, "error_message") == [
        ("companies.xlsx", 1, 1, 0, 0, "SUCCESS", ""),
        ("notes.xlsx", 2, 2, 0, 0, "SUCCESS", ""),
        ("prices.csv", 7, 2, 4, 1, "PARTIAL", ""),
        ("sales.xlsx", 2, 2, 0, 0, "SUCCESS", ""),
        ("sectors.xlsx", 1, 1, 0, 0, "SUCCESS", ""),
        ("unlabelled.xlsx", 0, 0, 0, 0, "SUCCESS", ""),
        ("yearless.xlsx", 2, 0, 2, 0, "FAILED", "No year columns"),
    ]
    assert set(values(audit_df, "load_timestamp")) == {(LOADED_AT,)}
    assert values(read_audit_log(spark, full_load.audit.root)) == values(audit_df)


def test_reload_inserts_nothing_and_resets_audit_log(spark, data_dir, tmp_path):
    assert jobs.load_stock_prices(spark, data_dir, tmp_path).count() == 1
    assert jobs.load_stock_prices(spark, data_dir, tmp_path).count() == 0
    assert Warehouse(spark, tmp_path)["stock_prices"].count() == 2
    assert values(
        read_audit_log(spark, tmp_path / "audit"), "source_file", "rows_inserted"
    ) == [("prices.csv", 0)]
    assert Warehouse(spark, data_dir)["stock_prices"].count() == 1


@pytest.mark.parametrize(
    "lost_write", ["load_audit", "_ledger", "prosandcons.added", "_entries"]
)
def test_restart_loads_rows_exactly_once_after_any_interrupted_write(
    spark, data_dir, full_load, tmp_path, lost_write
):
    def run_load():
        load = jobs.create_load(
            spark, full_load.warehouse.root, tmp_path, load_id="nightly"
        )
        return load.run(from_sheet_rows(spark, data_dir), [PROS_AND_CONS.name])

    with failing_writes(lost_write, SystemExit("stopped")), pytest.raises(SystemExit):
        run_load()
    run_load()
    assert values(run_load(), "source_file", "rows_inserted") == [("notes.xlsx", 2)]
    assert values(Warehouse(spark, tmp_path)["prosandcons"], "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_restart_is_idempotent_after_many_later_loads_and_table_rewrite(
    spark, folder_with
):
    def run_load():
        return jobs.create_load(spark, root, root, load_id="stopped").run(
            from_sheet_rows(spark, root), ["prosandcons"]
        )

    notes = sheet(
        "prosandcons",
        "notes.xlsx",
        ["company_id", "type", "description"],
        ["1", "PRO", "Good."],
    )
    root = folder_with(companies=make_companies("A"), sheet_rows=notes)
    with failing_writes("_entries", SystemExit("stopped")), pytest.raises(SystemExit):
        run_load()
    for i in range(1001):
        Path(
            root, "prosandcons.added.parquet", get_load_partition(f"later-{i}")
        ).mkdir()
    warehouse = Warehouse(spark, root)
    assert warehouse.has_load("prosandcons", "stopped")

    warehouse.replace_tables(
        {"prosandcons": warehouse.rows_of_load("prosandcons", "stopped")}
    )
    assert values(run_load(), "rows_inserted", "status") == [(1, "SUCCESS")]
    assert spark.read.parquet(f"{root}/prosandcons.parquet").count() == 1


def test_restart_retries_failed_insert_and_revalidates_child_rows(
    spark, data_dir, tmp_path
):
    def run_load():
        load = jobs.create_load(spark, data_dir, tmp_path, load_id="nightly")
        audit_df = load.run(
            from_sheet_rows(spark, data_dir), ["sectors", "companies", "stock_prices"]
        )
        prices_df = load.warehouse["stock_prices"]
        return values(audit_df, "table_name", "rows_inserted", "status"), values(
            prices_df, "id", "company_id"
        )

    with failing_writes("companies.added", OSError("disk full")):
        assert run_load() == (
            [
                ("companies", 0, "FAILED"),
                ("sectors", 1, "SUCCESS"),
                ("stock_prices", 1, "PARTIAL"),
            ],
            [(40, 1), (41, 1)],
        )
    for _ in range(2):
        assert run_load() == (
            [
                ("companies", 1, "SUCCESS"),
                ("sectors", 1, "SUCCESS"),
                ("stock_prices", 2, "PARTIAL"),
            ],
            [(40, 1), (41, 1), (42, 2)],
        )
    audit_store = TableStore(spark, tmp_path / "audit")
    assert [
        audit_store.read(quarantine_of(spec)).count()
        for spec in (COMPANIES, STOCK_PRICES)
    ] == [0, 4]


@pytest.mark.parametrize(("number", "killed"), [(0, False), (1, True)])
def test_in_place_load_keeps_existing_rows_readable(spark, folder_with, number, killed):
    def run_load():
        audit_df = jobs.create_load(spark, root, root, load_id="nightly").run(
            from_sheet_rows(spark, root), ["sectors"]
        )
        assert pq.read_table(f"{root}/sectors.parquet")["sector_id"].to_pylist() == [1]
        return values(audit_df, "status"), values(
            Warehouse(spark, root)["sectors"], "sector_id"
        )

    root = folder_with(**TABLES_AND_SHEETS)
    with failing_rename(number, killed):
        assert run_load() == ([("FAILED",)], [(1,)])
    assert run_load() == ([("SUCCESS",)], [(1,), (5,)])


def test_successful_retry_clears_missing_source_audit_entries(
    spark, data_dir, tmp_path
):
    def run_load():
        load = jobs.create_load(spark, data_dir, tmp_path / "out", load_id="nightly")
        return load.run(
            from_paths(spark, {"sectors": tmp_path / "sectors.csv"}), ["sectors"]
        )

    for _ in range(2):
        with pytest.raises(FileNotFoundError):
            run_load()
        assert values(read_audit_log(spark, tmp_path / "out/audit"), "status") == [
            ("FAILED",)
        ]
    (tmp_path / "sectors.csv").write_text("sector_id,sector_name\n9,Docks\n")
    run_load()
    log_df = spark.read.csv(str(tmp_path / "out/audit/load_audit.csv"), header=True)
    assert values(log_df, "source_file", "status") == [("sectors.csv", "SUCCESS")]


def test_missing_source_is_audited_and_aborts_load(spark, data_dir, tmp_path):
    (tmp_path / "prices.csv").write_text("Ticker,Date,Close\nOLD,2025-05-05,1\n")
    paths = {
        "companies": str(tmp_path / "absent.xlsx"),
        "stock_prices": str(tmp_path / "prices.csv"),
    }
    load = jobs.create_load(spark, data_dir)
    with pytest.raises(FileNotFoundError):
        load.run(from_paths(spark, paths), paths)
    audit_df = read_audit_log(spark, load.audit.root)
    assert values(audit_df, "table_name", "source_file", *AUDIT_COLUMNS) == [
        ("companies", paths["companies"], 0, 0, 0, 0, "FAILED")
    ]
    assert load.warehouse["stock_prices"].count() == 1


def test_corrupt_source_is_audited_and_aborts_load(spark, data_dir, tmp_path):
    (tmp_path / "sheet_rows.parquet").write_text(
        "Made up for the test, and not Parquet at all."
    )
    load = jobs.create_load(spark, data_dir)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load.run(from_sheet_rows(spark, tmp_path), ["sectors", "companies"])
    assert values(read_audit_log(spark, load.audit.root), "table_name", "status") == [
        ("sectors", "FAILED")
    ]


def test_failed_write_is_audited_and_load_continues(spark, data_dir, tmp_path):
    with failing_writes("companies.added", OSError("disk full")):
        audit_df = jobs.load_full(
            spark, data_dir, tmp_path, [COMPANIES.name, STOCK_PRICES.name]
        )
    assert values(
        audit_df.selectExpr("table_name", *AUDIT_COLUMNS, "error_message <> ''")
    ) == [
        ("companies", 1, 0, 1, 0, "FAILED", True),
        ("stock_prices", 7, 1, 5, 1, "PARTIAL", False),
    ]
    assert Warehouse(spark, tmp_path)["companies"].count() == 1


def test_rejected_file_writes_nothing_and_does_not_block_other_files(
    spark, folder_with, tmp_path
):
    rows = [
        *sheet(
            "stock_prices",
            "bad.csv",
            PRICE_HEADERS,
            ["A", "2025-01-01", "2", "1"],
            ["A", "2025-01-02", "1", "2"],
        ),
        *sheet(
            "stock_prices",
            "good.csv",
            PRICE_HEADERS,
            ["A", "2025-01-01", "4", "3"],
            ["A", "2025-01-01", "1", "2"],
        ),
        *sheet(
            "stock_prices",
            "late.csv",
            PRICE_HEADERS,
            ["A", "2025-01-01", "6", "5"],
            ["B", "2025-01-01", "6", "5"],
        ),
    ]
    audit_df = jobs.load_prices_all_or_nothing(
        spark, folder_with(companies=make_companies("A"), sheet_rows=rows), tmp_path
    )
    assert values(audit_df) == [
        ("bad.csv", 2, 0, 2, 0, "FAILED"),
        ("good.csv", 2, 1, 0, 1, "SUCCESS"),
        ("late.csv", 2, 0, 1, 1, "PARTIAL"),
    ]
    assert values(Warehouse(spark, tmp_path)["stock_prices"], "id", "close_price") == [
        (1, 3.0)
    ]
    assert values(read_audit_log(spark, tmp_path / "audit"), "error_message")[-1] == (
        "Row 2: broken_rule: high_below_close",
    )


def test_files_load_in_id_order_regardless_of_format(spark, folder_with, tmp_path):
    headers = ["Note", "Ticker", "Date", "Close"]
    workbook = make_workbook(
        make_sheet_xml(
            headers,
            [None, "A", "2025-01-01", 1],
            ["only a note"],
            [None, "A", "2025-01-02", 0],
        )
    )
    files = make_records(
        "file_id file_name content",
        (
            2**62,
            "same.csv",
            b"Close,Date,Ticker\n2,2025-01-01,A\nN/A,,\n3,2025-01-03,A\n",
        ),
        (-4, "book.xlsx", workbook),
        (7, "same.csv", b"Ticker\n"),
        (8, "cut.xlsx", workbook[:99]),
    )
    root = folder_with(
        companies=make_companies("A"),
        source_files=[{**file, "table_name": "stock_prices"} for file in files],
    )
    assert values(jobs.load_price_files(spark, root, tmp_path)) == [
        (-4, "book.xlsx", 2, 1, 1, 0, "PARTIAL"),
        (7, "same.csv", 0, 0, 0, 0, "SUCCESS"),
        (8, "cut.xlsx", 0, 0, 0, 0, "FAILED"),
        (2**62, "same.csv", 2, 1, 0, 1, "SUCCESS"),
    ]
    assert values(Warehouse(spark, tmp_path)["stock_prices"], "id", "close_price") == [
        (1, 1.0),
        (2, 3.0),
    ]
    assert values(read_audit_log(spark, tmp_path / "audit"), "error_message")[-1][
        0
    ].startswith("Unreadable workbook")


def test_sample_file_audit_matches_sql_over_equivalent_sheet_rows(
    spark, sample_dir, folder_with
):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in (*TABLES, *FILE_TABLES)
    }
    sheet_rows = []
    for file in sorted(
        (file for name in FILE_TABLES for file in tables.pop(name)),
        key=lambda file: file["file_id"],
    ):
        content = file["content"] or b""
        if file["file_name"].lower().endswith(".csv"):
            rows = list(
                filter(
                    None,
                    csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")),
                )
            )
        else:
            rows = (
                list(read_sheet(content).values())
                if zipfile.is_zipfile(io.BytesIO(content))
                else []
            )
        non_empty_rows = [
            cells for cells in rows[1:] if set(cells) - {None, *NULL_TOKENS}
        ]
        sheet_rows += (
            sheet(file["table_name"], str(file["file_id"]), rows[0], *non_empty_rows)
            if non_empty_rows
            else []
        )

    audit_df = jobs.load_delivered_files(spark, sample_dir).withColumn(
        "source_file", F.col("file_id").cast("string")
    )
    expected_sql = f"SELECT source_file, {', '.join(AUDIT_COLUMNS)} FROM ({FULL_LOAD_AUDIT}) WHERE rows_attempted > 0"
    actual_df = audit_df.select("source_file", *AUDIT_COLUMNS).filter(
        "rows_attempted > 0"
    )
    assert (
        assert_matches_sql(
            actual_df, expected_sql, folder_with(**tables, sheet_rows=sheet_rows)
        )
        > 50
    )


def test_loads_workbooks_for_multiple_tables(spark, folder_with):
    files = make_records(
        "table_name file_name content",
        (
            "cashflow",
            "cash.xlsx",
            make_workbook(
                make_sheet_xml(
                    ["Ticker", "Metric", 2024, "FY25"], ["B", "Net Cash Flow", 1, "(2)"]
                )
            ),
        ),
        (
            "companies",
            "firms.xlsx",
            make_workbook(
                make_sheet_xml(
                    ["Ticker", "Company Name", "Sector"], ["B", "B Ltd", "Mills"]
                )
            ),
        ),
        ("memos", "memo.xlsx", None),
    )
    sectors_file = (
        "sectors",
        "sectors.xlsx",
        make_workbook(make_sheet_xml(["sector_id", "sector_name"], [1, "Mills"])),
    )
    flat_workbooks = make_records("table_name file_name content", sectors_file)
    audit_df = jobs.load_delivered_files(
        spark, folder_with(source_files=files, flat_workbooks=flat_workbooks)
    )
    assert values(audit_df, "file_name", "rows_inserted", "status") == [
        ("cash.xlsx", 2, "SUCCESS"),
        ("firms.xlsx", 1, "SUCCESS"),
        ("sectors.xlsx", 1, "SUCCESS"),
    ]


def test_applies_header_aliases_and_default_measure(spark, folder_with):
    rows = [
        *sheet("balancesheet", "debt.xlsx", ["Symbol", "FY24"], ["A", "5"]),
        *sheet(
            "balancesheet", "full.xlsx", ["Symbol", "Line", "FY25"], ["A", "CWIP", "6"]
        ),
    ]
    root = folder_with(companies=make_companies("A"), sheet_rows=rows)
    source = with_header_aliases(
        from_sheet_rows(spark, root), {"Symbol": "Ticker", "Line": "Metric"}
    )
    load = jobs.create_load(spark, root)
    load.run(with_default_measure(source, "borrowings"), ["balancesheet"])
    assert values(load.warehouse["balancesheet"], "year", "borrowings", "cwip") == [
        (2024, 5.0, None),
        (2025, None, 6.0),
    ]


def test_empty_audit_log_has_total_row_and_missing_log_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_audit_log(spark, tmp_path)
    Load(Warehouse(spark, tmp_path), TableStore(spark, tmp_path)).run(
        from_sheet_rows(spark, tmp_path), tables=[]
    )
    assert values(summarize_audit(read_audit_log(spark, tmp_path))) == [
        ("TOTAL", 0, 0, 0, 0, 0, 0)
    ]
