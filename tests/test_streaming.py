"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fundarium.plans.analytics.sql import TRAILING_YEAR_RANGE
from fundarium.plans.loading.audit import read_audit_log
from fundarium.schema import STOCK_PRICES
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import SCHEMAS, Warehouse, create_working_copy
from fundarium.streaming.landing import read_landing_stream, run_available_now
from fundarium.streaming.monthly_bars import get_bars_table, keep_monthly_bars
from fundarium.streaming.price_load import keep_loading_prices
from fundarium.streaming.price_quality import DAILY_COUNTS_TABLE, keep_price_quality
from fundarium.streaming.sql import DAILY_PRICE_QUALITY, MONTHLY_BARS
from fundarium.streaming.year_ranges import read_current_ranges, keep_year_ranges
from tests.support import (
    assert_matches_sql,
    make_companies,
    make_records,
    sheet,
    values,
)

OUTPUT_TABLES = (
    "monthly_bars",
    "year_ranges",
    DAILY_COUNTS_TABLE,
    "stock_prices.added",
)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a function that streams batches one at a time and crashes once, right after publishing the second."""
    original_publish = TableStore.publish
    publish_calls = []

    def publish_and_crash(store, *batches):
        original_publish(store, *batches)
        if any(batch.table in OUTPUT_TABLES for batch in batches):
            publish_calls.append(batches)
            if len(publish_calls) == 2:
                raise ConnectionError("the process is lost")

    def run_stream(build_writer, table, batch_dfs):
        monkeypatch.setattr(TableStore, "publish", publish_and_crash)
        landing_dir = str(tmp_path / "landing")
        checkpoint_dir = str(tmp_path / "checkpoint")
        for batch_index, batch_df in enumerate(batch_dfs):
            batch_df.write.parquet(f"{landing_dir}/{batch_index}")
            if batch_index == 1:
                with pytest.raises(StreamingQueryException):
                    run_available_now(
                        spark,
                        build_writer(
                            read_landing_stream(spark, landing_dir, SCHEMAS[table])
                        ),
                        checkpoint_dir,
                    )
            run_available_now(
                spark,
                build_writer(read_landing_stream(spark, landing_dir, SCHEMAS[table])),
                checkpoint_dir,
            )

    return run_stream


@pytest.fixture
def newest_first(spark, odd_dir):
    """Split prices into three batches by descending ID, so rows that win deduplication arrive after their duplicates."""
    prices_df = Warehouse(spark, odd_dir)["stock_prices"]
    return [
        prices_df.filter(predicate)
        for predicate in ("id > 1300", "id BETWEEN 600 AND 1300", "id < 600")
    ]


def test_monthly_bars(spark, odd_dir, newest_first, run_with_a_crash, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    run_with_a_crash(
        partial(keep_monthly_bars, store=store), "stock_prices", newest_first
    )
    assert_matches_sql(get_bars_table(store).read(), MONTHLY_BARS, odd_dir)


def test_year_ranges(spark, odd_dir, newest_first, run_with_a_crash, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    run_with_a_crash(
        partial(keep_year_ranges, store=store), "stock_prices", newest_first
    )
    assert_matches_sql(read_current_ranges(store), TRAILING_YEAR_RANGE, odd_dir)


def test_price_quality(spark, odd_dir, newest_first, run_with_a_crash, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    companies_df = Warehouse(spark, odd_dir)["companies"]
    run_with_a_crash(
        partial(keep_price_quality, companies=companies_df, store=store),
        "stock_prices",
        newest_first,
    )
    assert_matches_sql(store.read(DAILY_COUNTS_TABLE), DAILY_PRICE_QUALITY, odd_dir)


def test_late_duplicate_is_dropped_even_if_first_row_failed_validation(
    spark, folder_with, run_with_a_crash, tmp_path
):
    price_rows = (
        [
            "A",
            "1/1/2025",
            "0",
        ],
        ["A", "1/2/2025", "2"],
        ["A", "1/1/2025", "3"],
        ["A", "1/2/2025", "4"],
        ["A", "1/1/2001", "5"],
    )
    price_sheet = sheet(
        "stock_prices", "p.csv", ["Ticker", "Date", "Close"], *price_rows
    )
    warehouse = create_working_copy(
        spark, folder_with(companies=make_companies("A"), sheet_rows=price_sheet)
    )
    audit = TableStore(spark, tmp_path / "audit")
    batch_dfs = [
        warehouse["sheet_rows"].filter(F.col("row_id").isin(row_ids))
        for row_ids in ([1], [2], [3, 4, 5])
    ]

    run_with_a_crash(
        partial(keep_loading_prices, warehouse=warehouse, audit=audit),
        "sheet_rows",
        batch_dfs,
    )
    assert values(warehouse["stock_prices"], "id", "close_price") == [
        (1, 2.0),
        (2, 5.0),
    ]
    assert values(
        read_audit_log(spark, audit.root),
        "load_id",
        "rows_inserted",
        "rows_failed",
        "rows_duplicate",
    ) == [
        ("price-stream-0", 0, 1, 0),
        ("price-stream-1", 1, 0, 0),
        ("price-stream-2", 1, 0, 2),
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the landing directory and runs a stream on all available data."""

    def run_stream(build_writer, df):
        df.write.parquet(str(tmp_path / "landing"), mode="append")
        run_available_now(
            spark,
            build_writer(
                read_landing_stream(spark, str(tmp_path / "landing"), df.schema)
            ),
            str(tmp_path / "checkpoint"),
        )

    return run_stream


def corrupt_files(files):
    """Overwrite files with invalid Parquet so that any attempt to read them fails the test."""
    files = list(files)
    assert files
    for file in files:
        file.write_text("Not Parquet any more.")


def test_price_batch_does_not_scan_target_table_or_older_partitions(
    spark, folder_with, deliver, tmp_path
):
    price_rows = ["A", "1/2/2025", "1"], ["A", "3/2/2025", "2"], ["A", "3/3/2025", "3"]
    data_dir = folder_with(
        companies=make_companies("A"),
        stock_prices=make_records(
            "id company_id price_date",
            (50, 1, date(2020, 5, 5)),
            (7, 1, date(2025, 3, 3)),
        ),
        sheet_rows=sheet(
            "stock_prices", "p.csv", ["Ticker", "Date", "Close"], *price_rows
        ),
    )
    warehouse = create_working_copy(spark, data_dir, tmp_path / "tables")
    build_writer = partial(
        keep_loading_prices,
        warehouse=warehouse,
        audit=TableStore(spark, tmp_path / "audit"),
    )

    deliver(build_writer, warehouse["sheet_rows"].filter("row_id = 1"))
    corrupt_files(
        [
            Path(data_dir, "stock_prices.parquet"),
            *tmp_path.glob("tables/*/load=*/*.parquet"),
        ]
    )
    corrupt_files(
        [
            *tmp_path.glob("audit/*/month=202005/*.parquet"),
            *tmp_path.glob("audit/*/month=202501/*.parquet"),
        ]
    )
    deliver(build_writer, warehouse["sheet_rows"].filter("row_id > 1"))
    assert values(
        warehouse.rows_of_load("stock_prices", "price-stream-1"), "id", "close_price"
    ) == [(52, 2.0)]


def test_price_stream_detects_external_load_between_batches(
    spark, folder_with, deliver, tmp_path
):
    price_rows = ["A", "1/1/2025", "1"], ["A", "1/2/2025", "2"], ["A", "1/3/2025", "3"]
    price_sheet = sheet(
        "stock_prices", "p.csv", ["Ticker", "Date", "Close"], *price_rows
    )
    data_dir = folder_with(companies=make_companies("A"), sheet_rows=price_sheet)
    warehouse = create_working_copy(spark, data_dir)
    build_writer = partial(
        keep_loading_prices,
        warehouse=warehouse,
        audit=TableStore(spark, tmp_path / "audit"),
    )

    deliver(build_writer, warehouse["sheet_rows"].filter("row_id = 1"))
    external_df = warehouse["stock_prices"].withColumns(
        {"id": F.lit(9), "price_date": F.lit(date(2025, 1, 2))}
    )
    warehouse.publish(warehouse.stage_table(STOCK_PRICES, external_df, "by-hand"))
    deliver(build_writer, warehouse["sheet_rows"].filter("row_id > 1"))
    assert values(warehouse["stock_prices"], "id", "close_price") == [
        (1, 1.0),
        (9, 1.0),
        (10, 3.0),
    ]


@pytest.mark.parametrize("keep", [keep_monthly_bars, keep_year_ranges])
def test_bars_and_ranges_do_not_scan_old_month_partitions(
    spark, folder_with, deliver, tmp_path, keep
):
    rows = make_records(
        "company_id price_date",
        (1, date(2020, 5, 5)),
        (1, date(2025, 1, 2)),
        (1, date(2025, 1, 3)),
    )
    prices_df = Warehouse(spark, folder_with(stock_prices=rows))["stock_prices"]
    store = TableStore(spark, tmp_path / "out")

    deliver(partial(keep, store=store), prices_df.filter("id < 3"))
    corrupt_files(tmp_path.glob("out/*/month=202005/*.parquet"))
    deliver(partial(keep, store=store), prices_df.filter("id = 3"))
    latest_df = (
        get_bars_table(store).read([202501])
        if keep is keep_monthly_bars
        else read_current_ranges(store)
    )
    assert values(latest_df, "trading_days") == [(2,)]
