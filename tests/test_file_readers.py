"""Tests for the CSV and workbook readers. All files, including the corrupt ones, are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from fundarium.functions.sheets import NULL_TOKENS
from fundarium.plans.cleaning.files import read_csv_files, read_workbooks
from fundarium.sources import csv_text
from fundarium.sources.files import PathFileSource
from fundarium.sources.scratch import Scratch
from tests.support import get_executed_plan, settings, values
from tests.workbooks import make_sheet_xml, make_workbook


def files(**contents):
    return [
        {
            "file_name": name.replace("_", "."),
            "table_name": "stock_prices",
            "content": content,
        }
        for name, content in contents.items()
    ]


def test_csv_columns_are_resolved_from_each_file_header(spark, folder_with):
    source_files = files(
        a_CSV='\N{BYTE ORDER MARK}Close,Ticker,Note\r\n\r\n 5 ,"A,""B""\r\nC",x\r\nN/A\r\n'.encode(),
        b_csv=b'ticker,Ticker,Volume\n\nX,Y,7,surplus\n,,\n5" pipe,Z,"8"',
        header_csv=b"Ticker,Close\n",
        blank_csv=b"\r\n\n",
        null_csv=None,
        other_xlsx=b"Ticker\nX\n",
    )
    df = read_csv_files(spark, folder_with(source_files=source_files))
    assert values(
        df, "file_id", "row_no", "ticker", "close_price", "volume", "status"
    ) == [
        (1, 2, 'A,"B"\r\nC', " 5 ", None, "OK"),
        (1, 3, None, None, None, "OK"),
        (2, 2, "X", None, "7", "OK"),
        (2, 3, None, None, None, "OK"),
        (2, 4, '5" pipe', None, "8", "OK"),
        (4, 0, None, None, None, "FAILED"),
        (5, 0, None, None, None, "FAILED"),
    ]


@pytest.mark.parametrize("in_folder", [False, True])
def test_csv_round_trips_across_block_boundaries(
    spark, tmp_path, monkeypatch, in_folder
):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a,"\r\n é\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(400)
    ]
    rows.append(['"x",\n' * 100_000, "after a very long value"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    content = buffer.getvalue().encode()
    monkeypatch.setattr(csv_text, "_BLOCK_LINES", 7)
    if in_folder:
        (tmp_path / "100% a+b.csv").write_bytes(content)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
            blocks_df = PathFileSource(
                spark, {"any": str(tmp_path)}, Scratch(spark)
            ).csv_blocks()
    else:
        blocks_df = csv_text.build_blocks_from_contents(
            spark.createDataFrame([(content,)], "content binary")
        )
    assert values(csv_text.parse_csv_blocks(blocks_df), "row_no", "cells") == [
        (row_no, [cell or None for cell in row])
        for row_no, row in enumerate(rows[1:], 2)
    ]


def test_csv_reader_matches_standard_library_on_sample_files(spark, sample_dir):
    expected = []
    for file in pq.read_table(f"{sample_dir}/source_files.parquet").to_pylist():
        if file["file_name"].lower().endswith(".csv"):
            buffer = io.StringIO(
                (file["content"] or b"").decode("utf-8-sig"), newline=""
            )
            for row_no, row in enumerate(csv.DictReader(buffer), 2):
                close = row.get("Close", row.get("close_price"))
                expected.append(
                    (file["file_id"], row_no, None if close in NULL_TOKENS else close)
                )
    assert values(
        read_csv_files(spark, sample_dir).filter("status = 'OK'"),
        "file_id",
        "row_no",
        "close_price",
    ) == sorted(expected)


def test_workbook_reader_parses_all_cell_types(spark, folder_with):
    rich_text = "<r><t> ri</t></r><r><rPr/><t>ch_x000D_ </t></r><rPh><t>hint</t></rPh>"
    shared_strings = f"<si><t>Name</t></si><si>{rich_text}</si><si><t/></si>"
    sheet_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="str"><v>NA</v></c><c r="C1"><v>2024</v></c></row>
        <row r="4">
          <c r="A4" t="s"><v>1</v></c><c r="B4" s="1"><v>45658.75</v></c><c r="C4" s="2"><v>59</v></c>
          <c s="3"><v>1.50</v></c><c r="F4"><f>1+1</f><v>2</v></c><c t="e"><v>#DIV/0!</v></c><c t="e"><v>#N/A</v></c>
          <c t="s"><v>2</v></c><c s="1"/><c r="AB4" s="1" t="inlineStr"><is><t>12</t></is></c><c s="1"><v>1E+30</v></c>
        </row>"""
    content = make_workbook(
        {"First": sheet_xml, "Second": make_sheet_xml(["x"], ["ignored"])},
        shared_strings,
    )
    df = read_workbooks(spark, folder_with(source_files=files(a_xlsx=content)))
    assert values(df, "row_no", "column_no", "header", "cell_text") == [
        (4, 1, "Name", " rich\r "),
        (4, 2, None, "2025-01-01"),
        (4, 3, "2024", "1900-02-28"),
        (4, 4, None, "1.50"),
        (4, 6, None, "2"),
        (4, 7, None, "#DIV/0!"),
        (4, 28, None, "12"),
        (4, 29, None, "1E+30"),
    ]


def test_unreadable_workbook_is_flagged_without_affecting_other_files(
    spark, folder_with
):
    valid_workbook = make_workbook(make_sheet_xml(["h"], [1]))
    source_files = files(
        null_xlsx=None,
        empty_xlsx=b"",
        cut_xlsx=valid_workbook[:200],
        page_xls=b"<html></html>",
        xml_xlsx=make_workbook(make_sheet_xml(["h"], [1]) + "<row>"),
        index_xlsx=make_workbook('<row><c t="s"><v>9</v></c></row>'),
        header_xlsx=make_workbook(make_sheet_xml(["h"])),
        good_xlsx=valid_workbook,
    )
    failed_rows = [(file_id, 0, 0, None, None, "FAILED") for file_id in range(1, 7)]
    assert values(read_workbooks(spark, folder_with(source_files=source_files))) == [
        *failed_rows,
        (8, 2, 1, "h", "1", "OK"),
    ]


def test_path_sheet_and_header_row_options(spark, tmp_path):
    date_sheet_xml = (
        make_sheet_xml(["Title"], ["Day"]) + '<row><c s="1"><v>1</v></c></row>'
    )
    sheets = {"Cover": make_sheet_xml(["a"], ["b"]), "Data": date_sheet_xml}
    (tmp_path / "book.xlsx").write_bytes(
        make_workbook(sheets, options='<workbookPr date1904="1"/>')
    )
    (tmp_path / "prices.csv").write_text("Ticker\nX\n")

    for sheet in ("Data", 1):
        assert values(read_workbooks(spark, tmp_path, sheet, header_row=2)) == [
            (1, 3, 1, "Day", "1904-01-02", "OK")
        ]
    assert values(read_workbooks(spark, tmp_path, "Absent"), "status") == [("FAILED",)]
    assert values(read_csv_files(spark, tmp_path), "file_id", "ticker") == [(2, "X")]
    assert values(
        read_csv_files(spark, tmp_path / "prices.csv"), "file_id", "ticker"
    ) == [(1, "X")]


def test_empty_file_in_directory_is_flagged(spark, tmp_path):
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "full of spaces.csv").write_text("Ticker\nX\n")
    assert values(read_csv_files(spark, tmp_path), "file_id", "status") == [
        (1, "FAILED"),
        (2, "OK"),
    ]


def test_hidden_files_are_flagged_and_content_is_not_shuffled(spark, tmp_path):
    (tmp_path / "deep/_er").mkdir(parents=True)
    for name in ("_q1.csv", "deep/.q2.CSV", "deep/_er/q3.csv", "q4.csv"):
        (tmp_path / name).write_bytes("\N{BYTE ORDER MARK}Ticker\r\nX\r\n".encode())
    for name in ("_book.xlsx", "z.xlsx"):
        (tmp_path / name).write_bytes(make_workbook(make_sheet_xml(["h"], [1])))

    csv_rows = values(read_csv_files(spark, tmp_path), "file_id", "ticker", "status")
    assert csv_rows == [
        (2, None, "FAILED"),
        (3, None, "FAILED"),
        (4, None, "FAILED"),
        (5, "X", "OK"),
    ]
    cells_df = read_workbooks(spark, tmp_path)
    assert values(cells_df, "file_id", "row_no", "status") == [
        (1, 0, "FAILED"),
        (6, 2, "OK"),
    ]
    downstream_plan, _, upstream_plan = get_executed_plan(cells_df).partition(
        "MapInArrow"
    )
    assert (
        "content#" not in downstream_plan
        and "Exchange" not in upstream_plan.partition("FileScan")[0]
    )


@pytest.mark.parametrize("read", [read_workbooks, read_csv_files])
def test_missing_path_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "absent")
