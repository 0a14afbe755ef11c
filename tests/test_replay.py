"""Tests for replaying quarantined rows without their source sheets. All companies are fictional."""

from datetime import UTC, datetime

import pytest

from fundarium.cli import main
from fundarium.plans.loading.audit import read_audit_log
from fundarium.plans.loading.load import Load, quarantine_of
from fundarium.plans.loading.replay import Replay
from fundarium.schema import COMPANIES, PROS_AND_CONS, STOCK_PRICES
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Warehouse
from tests.support import failing_writes, make_companies, sheet, values


@pytest.fixture
def stores(spark, folder_with, tmp_path):
    return Warehouse(spark, folder_with(companies=make_companies("OLD"))), TableStore(
        spark, tmp_path / "audit"
    )


@pytest.fixture
def deliver(spark, folder_with, stores):
    def run_load(load_id, day, rows):
        source = from_sheet_rows(spark, folder_with(sheet_rows=rows))
        Load(*stores, load_id, datetime(2025, 7, day, tzinfo=UTC)).run(
            source, [rows[0]["table_name"]]
        )

    return run_load


def publish_new_company(warehouse, folder_with):
    companies_df = Warehouse(
        warehouse.spark, folder_with(companies=make_companies("OLD", "NEW"))
    )["companies"]
    warehouse.publish(
        warehouse.stage_table(
            COMPANIES, companies_df.filter("company_id = 2"), "announcement"
        )
    )


def test_replay_deduplicates_across_loads_in_arrival_order(
    spark, folder_with, stores, deliver
):
    def make_price_sheet(file_name, *rows):
        return sheet(
            "stock_prices",
            file_name,
            ["Ticker", "Date", "Close"],
            *map(str.split, rows),
        )

    warehouse, audit = stores
    deliver(
        "z",
        1,
        make_price_sheet(
            "early.csv", "GHOST 1/1/2025 1", "NEW 1/2/2025 0", "NEW 1/3/2025 3"
        ),
    )
    deliver(
        "a",
        2,
        make_price_sheet(
            "late.csv", "NEW 1/3/2025 4", "NEW 1/2/2025 5", "NEW 1/6/2025 6"
        ),
    )
    publish_new_company(warehouse, folder_with)

    for expected in (
        [("early.csv", 1, 2, 0), ("late.csv", 1, 0, 2)],
        [("early.csv", 0, 2, 0)],
    ):
        assert (
            main(["replay", f"--tables={warehouse.root}", f"--audit={audit.root}"]) == 0
        )
        audit_df = read_audit_log(spark, audit.root)
        assert (
            values(
                audit_df,
                "source_file",
                "rows_inserted",
                "rows_failed",
                "rows_duplicate",
            )
            == expected
        )
        assert values(warehouse["stock_prices"], "id", "company_id", "close_price") == [
            (1, 2, 3.0),
            (2, 2, 6.0),
        ]
        assert values(
            audit.read(quarantine_of(STOCK_PRICES)),
            "load_id",
            "row_id",
            "close_price",
            "reason",
        ) == [
            ("z", 1, 1.0, "unknown_ticker"),
            ("z", 2, 0.0, "broken_rule: close_price_check"),
        ]


def test_interrupted_replay_is_idempotent_and_keeps_newly_quarantined_rows(
    folder_with, stores, deliver
):
    def make_note_sheet(company_id):
        return sheet(
            "prosandcons",
            "notes.xlsx",
            ["company_id", "type", "description"],
            [company_id, "PRO", "Good."],
        )

    def replay_and_collect():
        Replay(*stores, "replay").replay()
        return values(warehouse["prosandcons"], "company_id"), values(
            audit.read(quarantine_table), "load_id"
        )

    (warehouse, audit), quarantine_table = stores, quarantine_of(PROS_AND_CONS)
    deliver("first", 1, make_note_sheet("2"))
    publish_new_company(warehouse, folder_with)
    with failing_writes("prosandcons.added", OSError("disk full")):
        assert replay_and_collect() == ([], [("first",)])
    with failing_writes("_entries", SystemExit("stopped")), pytest.raises(SystemExit):
        replay_and_collect()
    deliver("second", 2, make_note_sheet("3"))
    assert replay_and_collect() == ([(2,)], [("second",)])
