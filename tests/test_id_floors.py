"""Tests for ID floors, the high-water marks that can prevent reuse of deleted IDs. All companies are synthetic."""

import pytest

from fundarium.cli import main
from fundarium.plans.loading.jobs import create_load
from fundarium.plans.maintenance.merges import PERIOD_CLOSE, upsert
from fundarium.plans.maintenance.withdrawals import withdraw_companies
from fundarium.schema import CASH_FLOW, COMPANIES, PROS_AND_CONS
from fundarium.sources.deliveries import from_sheet_rows
from fundarium.sources.warehouse import Warehouse, create_working_copy
from tests.support import (
    failing_rename,
    get_file_mtimes,
    make_companies,
    make_records,
    sheet,
    values,
)

NOTE_SHEET = sheet(
    "prosandcons",
    "notes.xlsx",
    ["company_id", "type", "description"],
    ["1", "PRO", "Good."],
)


def overwrite_filtered(tables, table_name, condition):
    tables.replace_tables({table_name: tables[table_name].filter(condition)})


def test_withdrawn_company_ticker_is_reusable_but_id_is_not(
    spark, folder_with, tmp_path
):
    data_dir = folder_with(
        sectors=make_records("sector_name", ("Mills",)),
        companies=make_companies("A", "B"),
        cashflow=make_records(
            "company_id year", (1, 2024), (2, 2024), (2, 2024), (None, 2024)
        ),
        sheet_rows=sheet(
            "companies",
            "firms.xlsx",
            ["Ticker", "Company Name", "Sector"],
            ["B", "B again", "Mills"],
        ),
    )
    summary_df = withdraw_companies(
        Warehouse(spark, data_dir), spark.range(2, 4).toDF("company_id")
    )
    assert summary_df.count() == 9 and values(
        summary_df.filter("rows_removed > 0")
    ) == [("cashflow", 2), ("companies", 1)]

    path_args = (
        f"--tables={data_dir}",
        f"--sheet-rows={data_dir}",
        f"--audit={tmp_path}",
    )
    assert main(["load", *path_args, "--never-reuse-ids", "--only", "companies"]) == 0
    assert values(Warehouse(spark, data_dir)["companies"], "company_id", "ticker") == [
        (1, "A"),
        (3, "B"),
    ]


def test_withdrawal_is_atomic_and_rewrites_only_affected_partitions(
    spark, folder_with, tmp_path
):
    child_rows = make_records("company_id", (1,), (1,), (1,), (2,))
    source = Warehouse(
        spark,
        folder_with(
            companies=make_companies("A", "B"),
            cashflow=child_rows,
            prosandcons=child_rows,
        ),
    )
    # The only note in the base warehouse references company 2 before that company is loaded.
    base_dir = folder_with(
        companies=make_companies("A"),
        cashflow=child_rows[:1],
        prosandcons=child_rows[3:],
    )
    tables = create_working_copy(spark, base_dir, tmp_path)
    for spec in (COMPANIES, CASH_FLOW, PROS_AND_CONS):
        for load_id, id_predicate in (("earlier", "= 2"), ("later", "> 2")):
            tables.publish(
                tables.stage_table(
                    spec,
                    source[spec.name].filter(f"{spec.id_column} {id_predicate}"),
                    load_id,
                )
            )
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "cashflow.added.parquet/load=earlier"
    )
    withdrawn_ids_df = spark.range(2, 3)

    with failing_rename(3, for_good=True, ignoring="id_floors"), pytest.raises(
        OSError, match="refused"
    ):
        withdraw_companies(tables, withdrawn_ids_df.toDF("company_id"))
    assert [
        tables[name].count() for name in ("companies", "cashflow", "prosandcons")
    ] == [2, 4, 4]

    summary_df = withdraw_companies(tables, withdrawn_ids_df.toDF("company_id"))
    assert values(summary_df.filter("rows_removed > 0")) == [
        ("cashflow", 1),
        ("companies", 1),
        ("prosandcons", 2),
    ]
    assert (
        unaffected_mtimes.items() < get_file_mtimes(tmp_path).items()
        and not (tmp_path / "cashflow.parquet").exists()
    )
    assert values(tables["cashflow"], "id") == [(1,), (2,), (3,)]
    assert values(tables["prosandcons"], "id") == [(2,), (3,)]
    assert [
        tables.id_floor(name) for name in ("companies", "cashflow", "prosandcons")
    ] == [2, 4, 4]


@pytest.mark.parametrize(("never_reuse_ids", "issued"), [(False, 4), (True, 10)])
def test_load_skips_deleted_ids_only_with_never_reuse_ids(
    spark, folder_with, never_reuse_ids, issued
):
    data_dir = folder_with(
        companies=make_companies("A"),
        prosandcons=make_records("id", (3,), (9,)),
        sheet_rows=NOTE_SHEET,
    )
    overwrite_filtered(Warehouse(spark, data_dir), "prosandcons", "id < 9")
    load = create_load(spark, data_dir, never_reuse_ids=never_reuse_ids)
    load.run(from_sheet_rows(spark, data_dir), ["prosandcons"])
    assert values(load.warehouse["prosandcons"], "id") == [(3,), (issued,)]


def test_id_floor_survives_rewrites_and_propagates_to_copies_and_successors(
    spark, folder_with, tmp_path
):
    tables = Warehouse(
        spark, folder_with(cashflow=make_records("id", (-8,), (-5,), (-2,)))
    )
    assert tables.id_floor("cashflow") is None
    overwrite_filtered(tables, "cashflow", "id < -2")
    working_copy = create_working_copy(spark, tables.root)
    successor = Warehouse(spark, tmp_path)
    overwrite_filtered(working_copy, "cashflow", "false")
    successor.replace_tables(
        {"cashflow": working_copy["cashflow"]}, predecessor=working_copy
    )
    assert [
        warehouse.id_floor("cashflow")
        for warehouse in (tables, working_copy, successor)
    ] == [-2] * 3

    upsert(
        successor,
        CASH_FLOW,
        spark.sql("SELECT 1L AS row_id, 1L AS company_id, 2024 AS year"),
        PERIOD_CLOSE,
    )
    assert values(successor["cashflow"], "id") == [(-1,)]
