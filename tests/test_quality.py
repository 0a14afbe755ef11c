from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fundarium.plans.quality.checks import find_failures, table_sizes
from fundarium.plans.quality.report import FailureReport, validate
from fundarium.plans.quality.suite import Thresholds
from fundarium.schema import PROFIT_AND_LOSS
from fundarium.sources.warehouse import Warehouse
from tests.support import make_companies, make_records, values

NO_MINIMUMS = Thresholds(min_rows={})


@pytest.mark.parametrize(
    ("rule", "table", "columns", "passing", "failing", "actual"),
    [
        (
            "DQ-04",
            "balancesheet",
            "total_assets total_liabilities",
            [(1000, 990), (0, 5), (None, 5)],
            (-200, -150),
            "diff=25.00%  assets=-200.00  liab=-150.00",
        ),
        (
            "DQ-05",
            "profitandloss",
            "sales operating_profit opm_percent",
            [(4, 1, 26), (0, 1, 9)],
            (-4, 1, 25),
            "stored=25.00%",
        ),
        ("DQ-06", "profitandloss", "sales", [(0.001,), (None,)], (-0.001,), "0.00"),
        (
            "DQ-07",
            "cashflow",
            "cash_from_operating cash_from_investing cash_from_financing net_cash_flow",
            [(0.05, 0, 0, 0), (100, 5, 0, 100), (9, None, 0, 1)],
            (0.06, 0, 0, 0),
            "stored=0.00",
        ),
        (
            "DQ-08",
            "profitandloss",
            "tax_percent",
            [(-10,), (100,)],
            (12345678.5,),
            "12345678.50",
        ),
        (
            "DQ-09",
            "profitandloss",
            "dividend_payout",
            [(0,), (250,)],
            (-0.125,),
            "-0.13",
        ),
        (
            "DQ-10",
            "filings",
            "url",
            [("http://intranet",), ("HTTPS://a b",), (None,)],
            ("https://ab\n",),
            "https://ab\n",
        ),
        (
            "DQ-11",
            "profitandloss",
            "net_profit eps",
            [(0, -1), (-1, -1)],
            (1e-200, -1e-200),
            "net_profit=0.00, eps=0.00",
        ),
        (
            "DQ-13",
            "stock_prices",
            "open_price high_price low_price close_price",
            [(1, 1, 1, 1), (None, 1, 2, 1)],
            (1, 2, 3, 4),
            "high(2.00) < low(3.00); high(2.00) < close(4.00); low(3.00) > open(1.00)",
        ),
    ],
)
def test_row_rules_at_boundary_values(
    spark, folder_with, rule, table, columns, passing, failing, actual
):
    root = folder_with(**{table: make_records(columns, *passing, failing)})
    assert values(find_failures(spark, root, [rule]), "actual") == [(actual,)]


def test_reports_all_orphan_rows_with_same_foreign_key(spark, folder_with):
    prices = [{"company_id": 9}] * 20_001 + [{"company_id": 1}, {"company_id": None}]
    root = folder_with(
        sectors=[{"sector_name": "Mills"}],
        companies=make_companies("A"),
        stock_prices=prices,
    )
    assert values(
        find_failures(spark, root, ["DQ-03"]).groupBy("row_identifier").count()
    ) == [("9", 20_001)]


def test_duplicate_check_treats_nulls_in_natural_key_as_equal(spark, folder_with):
    root = folder_with(stock_prices=[{"price_date": date(2024, 1, 31)}] * 2)
    failures_df = find_failures(spark, root, ["DQ-15"])
    assert values(failures_df, "row_identifier", "actual") == [
        ("company_id=null, price_date=2024-01-31", "count=2")
    ]


def test_custom_thresholds_change_results_and_messages(spark, folder_with):
    root = folder_with(
        companies=make_companies("A", "B"),
        profitandloss=make_records("company_id year tax_percent", (1, 2024, -5)),
    )
    thresholds = Thresholds(
        lowest_tax_rate=0, min_years=1, min_rows={"companies": 2, "filings": 1}
    )
    assert values(
        find_failures(spark, root, ["DQ-08", "DQ-12"], thresholds), "expected"
    ) == [("between 0 and 100",)]
    assert values(table_sizes(spark, root, thresholds), "actual", "failed") == [
        ("0 rows", True),
        ("2 rows", False),
    ]


def test_run_without_failures_overwrites_report_with_header_only(
    spark, folder_with, tmp_path
):
    FailureReport(spark, tmp_path).write(find_failures(spark, folder_with(), ["DQ-16"]))
    assert (
        FailureReport(spark, tmp_path)
        .read()
        .filter("description <> '' AND checked_at IS NOT NULL")
        .count()
        == 6
    )

    report = validate(spark, folder_with(), tmp_path, NO_MINIMUMS)
    assert values(report.summary()) == [("TOTAL", 0, 0, 0)]
    (file,) = report.read().inputFiles()
    assert (
        Path(file.removeprefix("file://")).read_text().replace('"', "")
        == ",".join(report.read().columns) + "\n"
    )


def test_standard_csv_reader_returns_only_latest_report(spark, folder_with, tmp_path):
    failures_df = find_failures(spark, folder_with(), ["DQ-16"])
    for _ in range(2):
        FailureReport(spark, tmp_path).write(failures_df)
    report_df = spark.read.csv(str(tmp_path / "validation_failures.csv"), header=True)
    assert values(report_df, *failures_df.columns) == values(failures_df)


@pytest.mark.parametrize(
    ("rule", "column"), [("DQ-06", "sales"), ("DQ-02", "year"), ("DQ-14", "net_profit")]
)
def test_rule_raises_when_column_is_missing_from_one_table_directory(
    spark, folder_with, rule, column
):
    warehouse = Warehouse(
        spark,
        folder_with(profitandloss=make_records("company_id year sales", (1, 2024, 0))),
    )
    staged_load = warehouse.stage_table(
        PROFIT_AND_LOSS, warehouse["profitandloss"], "1"
    )
    table_path = warehouse.path("profitandloss").removeprefix("file:")
    pq.write_table(pq.read_table(table_path).drop_columns(column), table_path)
    warehouse.publish(staged_load)
    with pytest.raises(ValueError, match=f"profitandloss.{column}"):
        find_failures(spark, warehouse, [rule])


def test_missing_table_column_report_or_rule_raises(spark, folder_with, tmp_path):
    root = folder_with()
    filings_path = f"{root}/filings.parquet"
    pq.write_table(pq.read_table(filings_path).drop_columns("url"), filings_path)
    with pytest.raises(ValueError, match="filings.url"):
        validate(spark, root)
    with pytest.raises(FileNotFoundError):
        validate(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        FailureReport(spark, tmp_path).summary()
    with pytest.raises(ValueError, match="DQ-99"):
        find_failures(spark, root, ["DQ-99"])
