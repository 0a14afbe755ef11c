from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundarium.plans.maintenance import cascades, merges
from fundarium.plans.maintenance.consolidation import merge_duplicate_companies
from fundarium.plans.maintenance.merges import PERIOD_CLOSE
from fundarium.plans.maintenance.rebuild import rebuild_clean_tables
from fundarium.plans.quality.report import FailureReport
from fundarium.plans.quality.suite import Thresholds
from fundarium.schema import (
    ANALYSIS,
    COMPANIES,
    TIMESTAMP_COLUMNS,
    STOCK_PRICES,
    TABLES,
)
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import Warehouse, create_working_copy
from tests.support import (
    STORED_AT,
    failing_rename,
    make_companies,
    make_records,
    sheet,
    values,
)


@pytest.fixture
def data_dir(folder_with):
    return folder_with(
        sectors=make_records("sector_name", ("Mills",), ("Ports",), ("Spare",)),
        companies=[
            *make_companies("A"),
            {"ticker": "B", "sector_id": 2, "isin": "KEPT"},
        ],
        stock_prices=make_records(
            "id company_id price_date high_price close_price",
            (10, 1, date(2025, 1, 1), 9.0, 1.0),
            (20, 2, date(2025, 1, 1), 9.0, 2.0),
            (30, 7, None, 9.0, 3.0),
        ),
        profitandloss=make_records(
            "company_id year sales eps", (1, 2023, 5.0, 1.0), (1, 2024, 6.0, 1.0)
        ),
        sheet_rows=[
            *sheet(
                "stock_prices",
                "p.csv",
                ["Ticker", "Date", "Close"],
                ["A", "1/1/2025", "4"],
                ["A", "1/2/2025", "5"],
                ["A", "1/1/2025", "0"],
            ),
            *sheet(
                "profitandloss",
                "s.xlsx",
                ["Ticker", "FY23", "FY24", "FY25"],
                ["A", "5", "7", "8"],
            ),
            *sheet(
                "companies",
                "c.xlsx",
                ["Ticker", "Company Name", "Market Cap"],
                ["B", "Old", "3"],
                ["b.ns", "NEW NAME", "(3)"],
            ),
        ],
    )


def ids(spark, columns, *rows):
    return spark.createDataFrame(
        rows, ", ".join(f"{name} bigint" for name in columns.split())
    )


def test_delete_cascades_and_is_restricted_for_referenced_sector(spark, data_dir):
    warehouse = create_working_copy(spark, data_dir)
    restricted_df = cascades.remove(
        warehouse,
        ids(spark, "company_id", (2,), (7,), (None,)),
        ids(spark, "sector_id", (1,), (2,)),
    )
    assert values(restricted_df, "sector_name") == [("Mills",)]
    assert values(warehouse["sectors"], "sector_name") == [("Mills",), ("Spare",)]
    assert values(warehouse["stock_prices"], "id") == [(10,), (30,)]


def test_ids_can_be_swapped(spark, data_dir):
    warehouse = create_working_copy(spark, data_dir)
    cascades.renumber(
        warehouse,
        ids(spark, "old_id new_id", (2, 9)),
        ids(spark, "old_id new_id", (1, 2), (2, 1)),
    )
    assert values(warehouse["sectors"], "sector_id") == [(1,), (3,), (9,)]
    assert values(warehouse["companies"], "company_id", "ticker", "sector_id") == [
        (1, "B", 9),
        (2, "A", 1),
    ]
    assert values(warehouse["stock_prices"], "id", "company_id") == [
        (10, 2),
        (20, 1),
        (30, 7),
    ]


def test_price_merge_preserves_ids_and_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        merges.merge_price_corrections(spark, data_dir, tmp_path)
        assert values(
            Warehouse(spark, tmp_path)["stock_prices"],
            "id",
            "high_price",
            "close_price",
            *TIMESTAMP_COLUMNS,
        ) == [
            (10, None, 4.0, STORED_AT, PERIOD_CLOSE),
            (20, 9.0, 2.0, STORED_AT, STORED_AT),
            (31, None, 5.0, PERIOD_CLOSE, PERIOD_CLOSE),
        ]


def test_restatement_merge_updates_only_restated_values_and_is_idempotent(
    spark, data_dir, tmp_path
):
    first_run_df = merges.merge_restated_profit_loss(spark, data_dir, tmp_path)
    assert values(first_run_df, "year", "sales", "eps", "outcome") == [
        (2023, 5.0, 1.0, "unchanged"),
        (2024, 7.0, 1.0, "updated"),
        (2025, 8.0, None, "inserted"),
    ]
    expected = values(first_run_df.withColumn("outcome", F.lit("unchanged")))
    assert (
        values(merges.merge_restated_profit_loss(spark, data_dir, tmp_path)) == expected
    )


def test_in_place_updates_write_plain_parquet_with_declared_schema(spark, data_dir):
    merges.merge_price_corrections(spark, data_dir, data_dir)
    assert values(spark.read.parquet(f"{data_dir}/stock_prices.parquet"), "id") == [
        (10,),
        (20,),
        (31,),
    ]
    assert spark.read.parquet(f"{data_dir}/stock_prices.parquet").columns == list(
        STOCK_PRICES.types
    )
    cascades.cascade_rekey(spark, data_dir, data_dir)
    for name, spec in TABLES.items():
        assert spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes == list(
            spec.types.items()
        )


def test_rebuild_deduplicates_valid_rows_and_cascades_company_rejections(
    spark, folder_with, tmp_path
):
    root = folder_with(
        sectors=make_records("sector_name", ("Mills",), ("Mills",)),
        companies=make_records(
            "ticker company_name sector_id isin",
            ("A", None, 1, "x"),
            ("A", "A Ltd", 1, "x"),
            ("A", "A again", 1, "y"),
            ("B", "B Ltd", 1, "y"),
            ("C", "C Ltd", 2, None),
        ),
        cashflow=make_records(
            "id company_id year",
            (1, 2, 2024),
            (1, 2, 2024),
            (2, 2, 2024),
            (3, 3, 2024),
            (4, 2, 23),
        ),
    )
    outcomes_df = rebuild_clean_tables(
        spark, root, tmp_path, limits=Thresholds(min_rows={"companies": 2})
    )
    assert values(outcomes_df) == [
        ("cashflow", 1, 2, "kept"),
        ("cashflow", 2, 1, "repeated_key"),
        ("cashflow", 3, 1, "no_parent"),
        ("cashflow", 4, 1, "broken_rule"),
        ("companies", 1, 1, "broken_rule"),
        ("companies", 2, 1, "kept"),
        ("companies", 3, 1, "repeated_key"),
        ("companies", 4, 1, "repeated_key"),
        ("companies", 5, 1, "no_parent"),
        ("sectors", 1, 1, "kept"),
        ("sectors", 2, 1, "repeated_key"),
    ]
    assert values(Warehouse(spark, tmp_path)["cashflow"], "id", "created_at") == [
        (1, STORED_AT)
    ]
    rejected_df = TableStore(spark, tmp_path / "audit").read("companies_rejected")
    reasons = [reason for (reason,) in values(rejected_df, "reason")]
    assert reasons == [
        "company_name_required",
        "sector_id",
        "unique_isin",
        "unique_ticker",
    ]
    assert values(
        FailureReport(spark, tmp_path / "audit").read(), "rule_id", "actual"
    ) == [("DQ-16", "1 rows")]


def test_company_merge_resolves_period_conflicts_by_lowest_company_id(
    spark, folder_with, tmp_path
):
    root = folder_with(
        companies=make_records(
            "ticker isin", ("A", None), ("A", "x"), ("C", "x"), ("D", "")
        ),
        analysis=make_records(
            "company_id year",
            (1, 2022),
            (2, 2022),
            (3, 2023),
            (2, 2023),
            (2, 2023),
            (3, None),
            (1, None),
            (9, 2022),
        ),
        filings=make_records("company_id year", (1, 2022), (3, 2022)),
    )
    assert values(merge_duplicate_companies(spark, root, tmp_path)) == [
        ("analysis", 2, 2, 1, "set_aside"),
        ("analysis", 3, 3, 1, "set_aside"),
        ("analysis", 4, 2, 1, "moved"),
        ("analysis", 5, 2, 1, "moved"),
        ("analysis", 6, 3, 1, "moved"),
        ("companies", 2, 2, 1, "removed"),
        ("companies", 3, 3, 1, "removed"),
        ("filings", 2, 3, 1, "moved"),
    ]
    warehouse = Warehouse(spark, tmp_path)
    assert values(warehouse["analysis"], "id", "company_id") == [
        (1, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 9),
    ]
    assert values(warehouse["companies"], "ticker", "isin") == [("A", None), ("D", "")]
    assert values(warehouse.read("analysis_set_aside"), "id", "company_id") == [
        (2, 2),
        (3, 3),
    ]

    paths_before = sorted(tmp_path.rglob("*"))
    assert merge_duplicate_companies(spark, root, tmp_path).isEmpty()
    assert sorted(tmp_path.rglob("*")) == paths_before

    new_ids = {"company_id": F.lit(5), "id": F.lit(9)}
    for spec in (COMPANIES, ANALYSIS):
        duplicate_df = (
            warehouse[spec.name].filter(f"{spec.id_column} = 1").withColumns(new_ids)
        )
        warehouse.publish(warehouse.stage_table(spec, duplicate_df, "later"))
    assert values(merge_duplicate_companies(spark, root, tmp_path), "row_key") == [
        (5,),
        (9,),
    ]
    assert values(warehouse.read("removed_companies"), "company_id") == [
        (2,),
        (3,),
        (5,),
    ]
    assert values(warehouse.read("analysis_set_aside"), "id") == [(2,), (3,), (9,)]
    assert (warehouse.read("merged_rows").count(), warehouse.id_floor("companies")) == (
        10,
        5,
    )


def test_upsert_supports_partial_column_updates_on_annual_tables(spark, folder_with):
    warehouse = create_working_copy(
        spark,
        folder_with(
            analysis=make_records(
                "company_id year roe analyst_rating", (1, 2024, 9, "BUY")
            )
        ),
    )
    changes_df = ids(
        spark, "row_id company_id year", (1, 1, 2024), (2, 1, 2025)
    ).withColumn("analyst_rating", F.lit("SELL"))
    merges.upsert(warehouse, ANALYSIS, changes_df, PERIOD_CLOSE)
    assert values(
        warehouse["analysis"], "id", "roe", "analyst_rating", "updated_at"
    ) == [
        (1, 9.0, "SELL", PERIOD_CLOSE),
        (2, None, "SELL", PERIOD_CLOSE),
    ]


def test_failed_upsert_leaves_table_unchanged(spark, data_dir):
    warehouse = create_working_copy(spark, data_dir)
    rows_before = values(warehouse["stock_prices"])
    invalid_df = warehouse["stock_prices"].withColumns(
        {"row_id": F.col("id"), "volume": F.lit("many")}
    )
    with pytest.raises(PySparkException):
        merges.upsert(warehouse, STOCK_PRICES, invalid_df, PERIOD_CLOSE)
    assert values(warehouse["stock_prices"]) == rows_before


@pytest.mark.parametrize("number", range(3))
@pytest.mark.parametrize(
    ("merge", "table", "killed"),
    [
        (merges.merge_price_corrections, "stock_prices", False),
        (merges.merge_restated_profit_loss, "profitandloss", True),
    ],
)
def test_in_place_merge_leaves_table_unchanged_when_any_rename_fails(
    spark, data_dir, merge, table, killed, number
):
    rows_before = values(Warehouse(spark, data_dir)[table])
    with failing_rename(number, killed), pytest.raises(OSError, match="refused"):
        merge(spark, data_dir, data_dir)
    assert values(Warehouse(spark, data_dir)[table]) == rows_before
    assert values(create_working_copy(spark, data_dir, data_dir)[table]) == rows_before


def test_company_update_preserves_other_columns(spark, data_dir, tmp_path):
    merges.update_companies(spark, data_dir, tmp_path)
    assert values(
        Warehouse(spark, tmp_path)["companies"],
        "company_name",
        "market_cap",
        "isin",
        "updated_at",
    ) == [
        ("A Ltd", None, None, STORED_AT),
        ("New Name", None, "KEPT", PERIOD_CLOSE),
    ]
