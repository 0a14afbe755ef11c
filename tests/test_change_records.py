"""Tests for reporting and undoing the changes made by a merge. All companies and prices are synthetic."""

from datetime import date

import pytest

from fundarium.cli import main
from fundarium.operators.merge import diff_rows
from fundarium.plans.maintenance.change_records import get_changed_measures, undo_merge
from fundarium.plans.maintenance.merges import PERIOD_CLOSE, merge_corrections
from fundarium.schema import STOCK_PRICES
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.warehouse import ChangeRejectedError, Warehouse
from tests.support import (
    failing_rename,
    get_file_mtimes,
    make_companies,
    make_records,
    sheet,
    values,
)

OLD = date(2022, 1, 3)
MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)


@pytest.fixture
def tables(spark, folder_with, tmp_path):
    """Build a warehouse with two price loads. The recent one has an exact duplicate, a duplicate key and a null date."""
    recent_rows = (
        (2, 1, MONDAY, 90.0, 7),
        (2, 1, MONDAY, 90.0, 7),
        (3, 1, MONDAY, 80.0, 7),
        (4, 1, None, 1.0, None),
    )
    prices = make_records(
        "id company_id price_date close_price volume", (1, 1, OLD, 5.0, 1), *recent_rows
    )
    source = Warehouse(
        spark, folder_with(companies=make_companies("A"), stock_prices=prices)
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("companies", source["companies"])
    for load_id, predicate in (("history", "id = 1"), ("recent", "id > 1")):
        warehouse.publish(
            warehouse.stage_table(
                STOCK_PRICES, source["stock_prices"].filter(predicate), load_id
            )
        )
    return warehouse


@pytest.fixture
def merge(spark, folder_with, tables):
    def merge_close_prices(merge_id, close_prices):
        rows = (["A", str(day), str(close)] for day, close in close_prices.items())
        input_dir = folder_with(
            sheet_rows=sheet(
                "stock_prices", "fixes.csv", ["Ticker", "Date", "Close"], *rows
            )
        )
        merge_corrections(
            tables,
            from_sheet_rows(spark, input_dir),
            PERIOD_CLOSE,
            ["stock_prices"],
            merge_id,
        )

    return merge_close_prices


def test_merge_reports_changed_measures_and_undo_restores_duplicates(
    tables, merge, tmp_path
):
    original_rows = values(tables["stock_prices"])
    history_mtimes = get_file_mtimes(tmp_path / "stock_prices.parquet/load=history")
    merge("fix 1/2", {MONDAY: 9, TUESDAY: 10})
    merged_rows = values(tables["stock_prices"])
    assert values(get_changed_measures(tables, "fix 1/2")) == [
        ("stock_prices", 1, "2024-03-25", False, "close_price", 90.0, 9.0),
        ("stock_prices", 1, "2024-03-25", False, "volume", 7.0, None),
        ("stock_prices", 1, "2024-03-26", True, "close_price", None, 10.0),
    ]

    with failing_rename(2, for_good=True, ignoring="id_floors"), pytest.raises(
        OSError, match="refused"
    ):
        undo_merge(tables, "fix 1/2")
    assert values(tables["stock_prices"]) == merged_rows

    assert values(undo_merge(tables, "fix 1/2")) == [("stock_prices", 2, 4)]
    assert (
        values(tables["stock_prices"]) == original_rows
        and tables.id_floor("stock_prices") == 5
    )
    assert (
        history_mtimes.items()
        < (mtimes_after_undo := get_file_mtimes(tmp_path)).items()
    )
    assert main(["undo", f"--tables={tmp_path}", "--merge-id=fix 1/2"]) == 0
    assert get_file_mtimes(tmp_path) == mtimes_after_undo


def test_undo_requires_reverse_order_per_key_and_preserves_other_merges(tables, merge):
    merge("first", {MONDAY: 9})
    merge("second", {MONDAY: 8})
    merge("other", {OLD: 6})
    with pytest.raises(ChangeRejectedError, match="stock_prices has changed since"):
        undo_merge(tables, "first")
    with pytest.raises(ChangeRejectedError, match="made already"):
        merge("first", {TUESDAY: 1})

    undo_merge(tables, "second")
    undo_merge(tables, "first")
    assert values(tables["stock_prices"], "id", "close_price") == [
        (1, 6.0),
        (2, 90.0),
        (2, 90.0),
        (3, 80.0),
        (4, 1.0),
    ]


def test_unknown_merge_has_no_changes_and_cannot_be_undone(spark, tmp_path, capsys):
    assert get_changed_measures(Warehouse(spark, tmp_path), "none").isEmpty()
    assert main(["undo", f"--tables={tmp_path}", "--merge-id=none"]) == 1
    assert "No merge none" in capsys.readouterr().err


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    left_df, right_df = (
        spark.sql(f"SELECT explode(array({rows})) AS x")
        for rows in ("1, 1, NULL, 2", "1, NULL, 3")
    )
    assert values(diff_rows(left_df, right_df)) == [(1, 1), (2, 1), (3, -1)]
