from fundarium.cli import main
from fundarium.plans.quality.report import FailureReport
from fundarium.sources.store import TableStore
from tests.support import make_companies, make_records, values
from tests.workbooks import make_sheet_xml, make_workbook

# Synthetic source files for an initial load.
FILES = {
    "sectors": (
        "sectors.xlsx",
        make_workbook(make_sheet_xml(["sector_id", "sector_name"], [1, "Mills"])),
    ),
    "companies": (
        "firms 1+2.xlsx",
        make_workbook(
            make_sheet_xml(
                ["Ticker", "Company Name", "Sector"], ["a.ns", "ACME LTD", "Mills"]
            )
        ),
    ),
    "profitandloss": (
        "sales.xlsx",
        make_workbook(
            make_sheet_xml(["Ticker", "FY23", "FY24"], ["A", 0, "₹ 1,250.505 Cr"])
        ),
    ),
    "stock_prices": (
        "prices.CSV",
        b"Ticker,Date,High,Low,Close\nA,2024-03-28,12,8,9\n",
    ),
}


def test_refresh_loads_files_and_publishes_screens_in_new_directory(
    spark, tmp_path, capsys
):
    args = [f"--{name}={tmp_path / name}" for name in ("tables", "audit", "results")]
    for table, (name, content) in FILES.items():
        (tmp_path / name).write_bytes(content)
        args.append(f"--file={table}={tmp_path / name}")

    assert main(["refresh", *args, "--min-years=2", "--min-rows=sectors=5"]) == 0
    stdout = capsys.readouterr().out
    assert "DQ-06" in stdout and "DQ-12" not in stdout
    row_count_failures_df = (
        FailureReport(spark, tmp_path / "audit").read().filter("table_name = 'sectors'")
    )
    assert values(row_count_failures_df, "expected", "actual") == [
        (">= 5 rows", "1 rows")
    ]
    results = TableStore(spark, tmp_path / "results")
    assert values(results.read("screen_top_revenue")) == [
        (1, 1, "Acme Ltd", "A", "Mills", 2024, 1250.51, 0.13)
    ]
    assert values(results.read("screen_52_week_range"), "pct_of_52w_range") == [(25.0,)]
    assert values(
        spark.read.parquet(str(tmp_path / "tables/companies.parquet")), "ticker"
    ) == [("A",)]
    audited_files = values(
        TableStore(spark, tmp_path / "audit").read("load_audit"), "source_file"
    )
    assert audited_files == sorted((name,) for name, _ in FILES.values())


def test_screens_prints_all_tied_rows(spark, folder_with, capsys):
    sales = make_records(
        "company_id year sales",
        *((company_id, 2024, 77.25) for company_id in range(1, 151)),
    )
    data_dir = folder_with(
        companies=make_companies(*map(str, range(150))), profitandloss=sales
    )
    assert main(["screens", f"--tables={data_dir}"]) == 0
    assert capsys.readouterr().out.count("77.25") == 150


def test_missing_input_is_reported(spark, tmp_path, capsys):
    assert main(["report", f"--audit={tmp_path}"]) == 0
    assert "run 'validate' first" in capsys.readouterr().out
    assert main(["screens", f"--tables={tmp_path}"]) == 1
    assert "profitandloss" in capsys.readouterr().err
