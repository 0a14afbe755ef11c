from contextlib import suppress
from datetime import UTC, date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from fundarium.cli import main
from fundarium.plans.maintenance import merges
from fundarium.plans.maintenance.merges import PERIOD_CLOSE, merge_corrections, upsert
from fundarium.plans.maintenance.rewrites import stage_row_replacement
from fundarium.plans.maintenance.sql import MERGED_PRICES, MERGED_PROFIT_AND_LOSS
from fundarium.schema import CASH_FLOW, PROFIT_AND_LOSS, STOCK_PRICES
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.warehouse import Warehouse, create_working_copy
from tests.support import (
    STORED_AT,
    assert_matches_sql,
    failing_rename,
    get_file_mtimes,
    make_companies,
    make_records,
    sheet,
    values,
)
from tests.workbooks import make_sheet_xml, make_workbook

# The second load ID must be escaped in partition paths.
LOADS = {"history": (2020, 2021), "q1/2024 100%": (2022, 2023), "latest": (2024,)}


def add_load(tables, load_id, *rows):
    """Publish a load of cash flow rows for company 1, given as (id, year) tuples."""
    null_measures = {name: F.lit(None) for name in CASH_FLOW.measures}
    constant_columns = {
        "company_id": F.lit(1),
        "created_at": F.lit(STORED_AT),
        "updated_at": F.lit(STORED_AT),
    }
    df = tables.spark.sql(
        f"FROM VALUES {', '.join(map(str, rows))} AS given(id, year) SELECT *"
    )
    tables.publish(
        tables.stage_table(
            CASH_FLOW, df.withColumns(null_measures | constant_columns), load_id
        )
    )


def make_restatement(spark, *years):
    correction_df = spark.sql(
        "SELECT 1L AS row_id, 1L AS company_id, 5D AS net_cash_flow"
    )
    return correction_df.withColumn("year", F.explode(F.lit(list(years))))


@pytest.fixture
def tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "tables é")
    for load_id, years in LOADS.items():
        add_load(warehouse, load_id, *((year - 2019, year) for year in years))
    return warehouse


def test_upsert_rewrites_only_affected_partition_and_is_idempotent(
    spark, tables, tmp_path
):
    table_dir = tmp_path / "tables é/cashflow.parquet"
    initial_state = tables.state_of("cashflow")
    unaffected_mtimes = get_file_mtimes(table_dir / "load=history") | get_file_mtimes(
        table_dir / "load=latest"
    )
    upsert(tables, CASH_FLOW, make_restatement(spark, 2023, 2025), PERIOD_CLOSE)

    expected = [
        (1, 2020, None),
        (2, 2021, None),
        (3, 2022, None),
        (4, 2023, 5.0),
        (5, 2024, None),
        (6, 2025, 5.0),
    ]
    assert (
        values(spark.read.parquet(str(table_dir)), "id", "year", "net_cash_flow")
        == expected
    )
    assert (
        unaffected_mtimes.items() < get_file_mtimes(table_dir).items()
        and tables.state_of("cashflow") != initial_state
    )
    assert values(
        spark.read.parquet(f"{tables.root}/_replaced/*/cashflow/load=q1*"), "id"
    ) == [(3,), (4,)]
    assert all(tables.has_load("cashflow", load_id) for load_id in LOADS)

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    rerun_df = upsert(
        tables, CASH_FLOW, make_restatement(spark, 2023, 2025), PERIOD_CLOSE
    )
    assert values(rerun_df.filter("outcome = 'updated'"), "year") == [(2023,), (2025,)]
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_working_copy_upserts_own_loads_without_copying_base(spark, tables, tmp_path):
    working_copy = create_working_copy(spark, tables.root, tmp_path / "copy")
    base_mtimes = get_file_mtimes(tmp_path / "tables é")
    add_load(working_copy, "own", (6, 2025))
    upsert(working_copy, CASH_FLOW, make_restatement(spark, 2025, 2026), PERIOD_CLOSE)
    assert not (tmp_path / "copy/cashflow.parquet").exists()
    upsert(working_copy, CASH_FLOW, make_restatement(spark, 2020), PERIOD_CLOSE)
    assert values(working_copy["cashflow"].filter("net_cash_flow = 5"), "id") == [
        (1,),
        (6,),
        (7,),
    ]
    assert (
        working_copy["cashflow"].count() == 7
        and get_file_mtimes(tmp_path / "tables é") == base_mtimes
    )


def test_max_id_is_not_reused_after_deduplication(spark, tables):
    add_load(tables, "repeat", (9, 2024))
    upsert(tables, CASH_FLOW, make_restatement(spark, 2024), PERIOD_CLOSE)
    upsert(tables, CASH_FLOW, make_restatement(spark, 2020, 2025), PERIOD_CLOSE)
    assert values(tables["cashflow"].filter("net_cash_flow = 5"), "id", "year") == [
        (1, 2020),
        (5, 2024),
        (10, 2025),
    ]
    assert tables["cashflow"].count() == 6


@pytest.mark.parametrize("killed", [False, True])
def test_row_replacement_across_loads_is_atomic_when_any_rename_fails(
    spark, tables, killed
):
    original_rows = values(tables["cashflow"])
    stale_keys_df = spark.sql("SELECT explode(array(2020, 2023)) AS year")
    new_row_df = spark.createDataFrame(
        tables["cashflow"].filter("id = 1").withColumn("id", F.lit(8)).toArrow()
    )
    for rename_index in count():
        batches = stage_row_replacement(tables, CASH_FLOW, stale_keys_df, new_row_df)
        with failing_rename(rename_index, killed) as failed, suppress(OSError):
            tables.publish(*batches)
        if not failed:
            break
        assert values(Warehouse(spark, tables.root)["cashflow"]) == original_rows
        tables.recover()
    assert rename_index == 6 and values(tables["cashflow"], "id") == [
        (2,),
        (3,),
        (5,),
        (8,),
    ]


@pytest.mark.parametrize(
    ("merge", "spec", "sql"),
    [
        (merges.merge_price_corrections, STOCK_PRICES, MERGED_PRICES),
        (merges.merge_restated_profit_loss, PROFIT_AND_LOSS, MERGED_PROFIT_AND_LOSS),
    ],
    ids=["prices", "income"],
)
def test_merge_of_edge_case_rows_across_loads_matches_reference_sql(
    spark, odd_dir, tmp_path, merge, spec, sql
):
    source_df = Warehouse(spark, odd_dir)[spec.name]
    warehouse = Warehouse(spark, tmp_path)
    for load_index in range(3):
        warehouse.publish(
            warehouse.stage_table(
                spec, source_df.filter(f"pmod(id, 3) = {load_index}"), str(load_index)
            )
        )
    assert assert_matches_sql(merge(spark, odd_dir, tmp_path), sql, odd_dir) > 0
    assert len(warehouse.loads(spec.name)) == 4


def test_merge_corrections_is_atomic_across_statement_tables(spark, folder_with):
    headers = ["Ticker", "Metric", "FY24", "FY25"]
    data_dir = folder_with(
        companies=make_companies("A"),
        profitandloss=make_records("company_id year sales", (1, 2024, 1.0)),
        balancesheet=make_records(
            "company_id year total_assets borrowings", (1, 2024, 1.0, 4.0)
        ),
        sheet_rows=[
            *sheet("profitandloss", "p.xlsx", headers, ["A", "sales", "1", "2"]),
            *sheet(
                "balancesheet",
                "b.xlsx",
                headers,
                ["A", "total_assets", "7", None],
                ["Z", "reserves", "1", "1"],
            ),
            *sheet("cashflow", "c.xlsx", headers, ["A", "net_cash_flow", "(3)", None]),
        ],
    )
    tables = Warehouse(spark, data_dir)
    source = from_sheet_rows(spark, data_dir)
    original_rows = {name: values(tables[name]) for name in merges.CORRECTABLE_TABLES}
    with failing_rename(3, for_good=True), pytest.raises(OSError, match="refused"):
        merge_corrections(tables, source, PERIOD_CLOSE)
    assert {
        name: values(tables[name]) for name in merges.CORRECTABLE_TABLES
    } == original_rows

    assert values(merge_corrections(tables, source, PERIOD_CLOSE)) == [
        ("balancesheet", "updated", 1),
        ("cashflow", "inserted", 1),
        ("profitandloss", "inserted", 1),
        ("profitandloss", "unchanged", 1),
    ]
    assert values(tables["balancesheet"], "id", "total_assets", "borrowings") == [
        (1, 7.0, 4.0)
    ]
    assert values(tables["cashflow"], "id", "year", "net_cash_flow") == [
        (1, 2024, -3.0)
    ]
    assert merge_corrections(tables, source, PERIOD_CLOSE, []).isEmpty()
    with pytest.raises(ValueError, match="sectors"):
        merge_corrections(tables, source, PERIOD_CLOSE, ["sectors"])


def test_cli_merges_corrections_only_if_all_files_are_readable(
    spark, folder_with, tmp_path, capsys
):
    prices = make_records(
        "company_id price_date close_price", (1, date(2024, 3, 28), 90.0)
    )
    tables = Warehouse(
        spark,
        data_dir := folder_with(companies=make_companies("A"), stock_prices=prices),
    )
    # The corrections and the corrupt workbook are synthetic.
    (tmp_path / "prices.csv").write_text("Ticker,Date,Close\na.ns,2024-03-28,9\n")
    (tmp_path / "sales.xlsx").write_bytes(b"cut off")
    file_args = [
        f"--file=stock_prices={tmp_path}/prices.csv",
        f"--file=profitandloss={tmp_path}/sales.xlsx",
    ]
    command = ["merge", f"--tables={data_dir}", "--as-of=2025-02-03", *file_args]

    assert main(command) == 1 and "sales.xlsx cannot be read" in capsys.readouterr().err
    assert values(tables["stock_prices"], "close_price") == [(90.0,)]
    (tmp_path / "sales.xlsx").write_bytes(
        make_workbook(make_sheet_xml(["Ticker", "FY24"], ["A", "₹ 12 Cr"]))
    )
    assert main(command) == 0 and "updated" in capsys.readouterr().out
    expected_updated_at = datetime(2025, 2, 3, tzinfo=UTC)
    assert values(tables["stock_prices"], "id", "close_price", "updated_at") == [
        (1, 9.0, expected_updated_at)
    ]
    assert values(tables["profitandloss"], "year", "sales") == [(2024, 12.0)]
