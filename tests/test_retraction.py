"""Tests for retracting (rolling back) loads. All companies and prices are fictional."""

import pytest

from fundarium.cli import main
from fundarium.plans.loading.load import Load, quarantine_of
from fundarium.plans.loading.replay import Replay
from fundarium.plans.loading.retraction import retract_load
from fundarium.schema import STOCK_PRICES
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import ChangeRejectedError, Warehouse
from tests.support import (
    failing_rename,
    failing_writes,
    get_file_mtimes,
    make_companies,
    make_records,
    sheet,
    values,
)

NEW_COMPANY_SHEET = sheet(
    "companies",
    "firms.xlsx",
    ["Ticker", "Company Name", "Sector"],
    ["NEW", "New Ltd", "Mills"],
)
QUARANTINE = quarantine_of(STOCK_PRICES)


def make_price_sheet(*rows):
    return sheet(
        "stock_prices", "prices.csv", ["Ticker", "Date", "Close"], *map(str.split, rows)
    )


@pytest.fixture
def folder(folder_with):
    """Create a warehouse with one company and an orphaned cash flow row that references the next company ID."""
    orphan = make_records("company_id year", (2, 2020))
    return folder_with(
        sectors=make_records("sector_name", ("Mills",)),
        companies=make_companies("OLD"),
        cashflow=orphan,
    )


@pytest.fixture
def stores(spark, folder, tmp_path):
    return Warehouse(spark, folder), TableStore(spark, tmp_path / "audit")


@pytest.fixture
def load(spark, folder_with, stores):
    def run_load(load_id, rows, **options):
        source = from_sheet_rows(spark, folder_with(sheet_rows=rows))
        Load(*stores, load_id, **options).run(
            source, {row["table_name"] for row in rows}
        )

    return run_load


def test_retraction_is_atomic_and_requires_retracting_dependent_loads_first(
    folder, stores, load
):
    def collect_tables():
        return [
            values(warehouse[name])
            for name in ("companies", "stock_prices", "cashflow")
        ]

    warehouse, audit = stores
    initial_rows = collect_tables()
    initial_mtimes = get_file_mtimes(folder)
    load(
        "wrong",
        NEW_COMPANY_SHEET
        + make_price_sheet("NEW 1/2/2025 3", "OLD 1/2/2025 4", "GHOST 1/2/2025 5"),
    )
    rows_after_load = collect_tables()
    load("later", make_price_sheet("NEW 1/3/2025 6"))
    with pytest.raises(ChangeRejectedError, match="later rows of stock_prices refer"):
        retract_load(*stores, "wrong")
    assert (
        main(
            [
                "retract",
                f"--tables={folder}",
                f"--audit={audit.root}",
                "--load-id=later",
            ]
        )
        == 0
    )

    with failing_rename(3, for_good=True, ignoring="id_floors"), pytest.raises(
        OSError, match="refused"
    ):
        retract_load(*stores, "wrong")
    assert collect_tables() == rows_after_load

    for _ in range(2):
        assert values(retract_load(*stores, "wrong")) == [
            ("companies", 1),
            ("stock_prices", 2),
        ]
    assert (
        collect_tables() == initial_rows
        and initial_mtimes.items() < get_file_mtimes(folder).items()
    )
    assert audit.read(QUARANTINE).isEmpty()


def test_retracting_interrupted_load_frees_natural_keys_but_not_load_id_or_surrogate_keys(
    stores, load
):
    with failing_writes("_entries", SystemExit("stopped")), pytest.raises(SystemExit):
        load("stopped", make_price_sheet("OLD 1/2/2025 400"))
    assert values(retract_load(*stores, "stopped")) == [("stock_prices", 1)]

    with pytest.raises(ChangeRejectedError, match="was retracted"):
        load("stopped", make_price_sheet("OLD 1/2/2025 400"))
    load("corrected", make_price_sheet("OLD 1/2/2025 4"), never_reuse_ids=True)
    assert values(stores[0]["stock_prices"], "id", "close_price") == [(2, 4.0)]


def test_retraction_rejects_replays_and_unknown_or_rewritten_loads(
    spark, stores, load, tmp_path
):
    warehouse, audit = stores
    load("a", make_price_sheet("OLD 1/2/2025 1", "GHOST 1/2/2025 2"))
    load("b", make_price_sheet("GHOST 1/3/2025 3"))
    Replay(*stores, "again").replay()
    retract_load(*stores, "b")
    assert values(audit.read(QUARANTINE), "load_id", "close_price") == [("a", 2.0)]

    warehouse.replace_tables({"stock_prices": warehouse["stock_prices"]})
    for load_id, reason in (
        ("again", "is a replay"),
        ("c", "No load c"),
        ("a", "rewritten since in stock_prices"),
    ):
        with pytest.raises(ChangeRejectedError, match=reason):
            retract_load(*stores, load_id)
    with pytest.raises(ChangeRejectedError, match="ledgers"):
        retract_load(warehouse, TableStore(spark, tmp_path / "elsewhere"), "a")
    assert values(warehouse["stock_prices"], "close_price") == [(1.0,)]
