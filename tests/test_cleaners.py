"""The cell cleaners. All cells, the deliberately corrupted ones included, are made up."""

import math
import random
from datetime import UTC, date, datetime

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundarium.functions.dates import (
    clean_fiscal_year,
    fiscal_year_of,
    to_date,
    utc_date,
    year_earlier,
)
from fundarium.functions.numbers import (
    clean_currency,
    clean_percentage,
    round_half_away,
    to_number,
    to_whole_number,
)
from fundarium.functions.sheets import get_cell_by_header
from fundarium.functions.text import (
    clean_company_name,
    clean_missing,
    clean_text,
    clean_ticker,
    clean_url,
)
from fundarium.plans.cleaning import sql
from tests.support import settings

EXAMPLES = {
    clean_missing: {
        " a  b\t": "a  b",
        "\xa0N/A\x1f": "N/A",
        "\x00": "\x00",
        "NaN": "NaN",
        "😀": "😀",
        "a\nb\n": "a\nb",
    },
    clean_ticker: {
        " q&z.ns ": "Q&Z",
        "ore.mcx": "ORE",
        "7UP-A": "7UP-A",
        "abc.ns.bo": "ABCNS",
        "a@b c!": "ABC",
        "x.ns\x00": "XNS",
        "Z" * 25: "Z" * 20,
        ".NS": None,
    },
    clean_company_name: {
        "Q&Z TRADER'S 3D LTD": "Q&Z Trader'S 3D Ltd",
        "ÉNERGIE": "Énergie",
        "ABC Ltd": "ABC Ltd",
        "ABCDEFGhij": "ABCDEFGhij",
        "ABCDEFGHij": "Abcdefghij",
        " wide \xa0 gap ": "wide gap",
        "Tab\tWorks\x7f": "TabWorks",
        "123": "123",
        "\x00": None,
    },
    clean_text: {
        "a \r\n b": "a\nb",
        "a\n\nb": "a\n\nb",
        "a\r \nb": "a\n\nb",
        "a \x00 b\tc": "a b c",
        "a\xa0b\xa0\x85\xa0c\N{PARAGRAPH SEPARATOR}d": "a\xa0b\nc\nd",
        "\x00 \x01": None,
    },
    clean_url: {
        " HTTPS://Ab.Example/A b ": "https://ab.example/A b",
        "https://Ab.example?Q=A": "https://ab.example?q=a",
        "http://a.b/C\nD": "http://a.b/C",
        **dict.fromkeys(
            [
                "http://intranet",
                "www.ab.example",
                "ftp://ab.example",
                "https://",
                "http://a..b",
                "http://a b.c",
            ]
        ),
    },
    clean_fiscal_year: {
        **dict.fromkeys(
            [
                "FY24",
                "fy\xa0 2024",
                "FY024",
                "2023-24",
                "2023 / 2024",
                "Mar 2024",
                "2024.9",
                "2.024e3",
            ],
            2024,
        ),
        "FY2023-24": 2023,
        "2024-03": 2003,
        "1998-99": 2099,
        "FY00": 2000,
        "2100.9": 2100,
        "0.002024E6": 2024,
        **dict.fromkeys(
            [
                "Mar-24",
                "FY202",
                "FY100",
                "2024-03-31",
                "TTM",
                "1999",
                "2101",
                "24",
                "1999 to 2024",
                "1e999",
                "२०२४",
            ]
        ),
    },
    clean_percentage: {
        "23.5 %": 23.5,
        "0.235": 0.235,
        "1,040.5%": 1040.5,
        "-1e2%": -100.0,
        **dict.fromkeys(["nil", "NM", "--", "%", "(5)%", "inf", "12d"]),
    },
    clean_currency: {
        "₹ 1,23,456.78": 123456.78,
        "(₹1,500 Cr)": -1500.0,
        "(-500)": 500.0,
        "-₹ 4 crore ": -4.0,
        "- -4": 4.0,
        "5K": 5.0,
        "5 mn$": 5.0,
        "1e3M": 1000.0,
        **dict.fromkeys(
            [
                "₹(500)",
                "(500) Cr",
                "Rs. 500",
                "10 Crores",
                "5 K K",
                "5M,",
                "()",
                "N/A",
                "-",
                "9" * 400,
            ]
        ),
    },
    to_number: {
        "12.": 12.0,
        ".5": 0.5,
        "\xa0+7\x1c": 7.0,
        "-1E3": -1000.0,
        **dict.fromkeys(
            [
                "1,000",
                "₹5",
                "5%",
                "12d",
                "0x1p3",
                "1_000",
                "nan",
                "inf",
                "1e999",
                ".",
                "1e",
                "१२",
            ]
        ),
    },
    to_whole_number: {
        "120.0": 120,
        "1.2e2": 120,
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "12.5",
                "0.9",
                "1.00000000000000000000001",
                "1e-999999999",
                "1e999999999",
            ]
        ),
    },
    to_date: {
        **dict.fromkeys(
            [
                "2025-02-03",
                " 2025-02-03T23:59:59\n",
                "2025-02-03 00:00:00",
                "02/03/2025",
                "2/3/2025",
            ],
            date(2025, 2, 3),
        ),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2025-02-30",
                "13/01/2025",
                "0000-01-01",
                "2025-2-3",
                "2025-02-03 24:00:00",
                "2/3/25",
                "2025",
                "today",
            ]
        ),
    },
}


def apply(spark, function, cells, kind="string"):
    frame = spark.createDataFrame([(cell,) for cell in cells], f"cell {kind}")
    return [row[0] for row in frame.select(function(F.col("cell"))).collect()]


@pytest.mark.parametrize("cleaner", EXAMPLES, ids=lambda cleaner: cleaner.__name__)
def test_examples(spark, cleaner):
    examples = {**EXAMPLES[cleaner], **dict.fromkeys([None, "", " \t\xa0\x1f"])}
    assert dict(zip(examples, apply(spark, cleaner, examples), strict=True)) == examples


def test_cells_may_be_numbers(spark):
    cleaners = (
        clean_fiscal_year,
        clean_currency,
        clean_percentage,
        clean_text,
        clean_missing,
        clean_ticker,
        clean_company_name,
    )
    cleaned = apply(
        spark,
        lambda cell: F.struct(*(cleaner(cell) for cleaner in cleaners)),
        [2022.0, math.nan],
        "double",
    )
    assert list(map(tuple, cleaned)) == [
        (2022, 2022.0, 2022.0, "2022.0", "2022.0", "20220", "2022.0"),
        (None,) * 7,
    ]


def test_scale_and_length_options(spark):
    assert apply(
        spark, lambda cell: clean_currency(cell, scale=10), ["(2 Cr)", "3"]
    ) == [-20.0, 30.0]
    assert apply(
        spark, lambda cell: clean_text(cell, max_length=3), ["ab  cd", "😀😀😀😀"]
    ) == ["ab ", "😀😀😀"]


def test_zero_is_never_negative(spark):
    zeros = apply(spark, clean_currency, ["(0)", "-0"]) + apply(
        spark, round_half_away, [-0.004, -0.0], "double"
    )
    assert [math.copysign(1, zero) for zero in zeros] == [1] * 4


def test_rounding_works_on_the_binary_value_and_at_any_size(spark):
    assert apply(
        spark, round_half_away, [1.005, 0.125, -0.125, 1e30, None], "double"
    ) == [1.0, 0.13, -0.13, 1e30, None]


def test_very_long_cells_are_read_whole_and_in_linear_time(spark):
    gap = "\xa0" * 300_000
    cells = [
        f"a{gap}b",
        "word " * 100_000 + "end",
        "1" * 300_000 + "x",
        f"({gap}",
        "http://" + "a" * 300_000,
    ]
    cleaned = apply(
        spark,
        lambda cell: F.struct(
            *(cleaner(cell).alias(cleaner.__name__) for cleaner in EXAMPLES)
        ),
        cells,
    )
    assert [row.clean_text for row in cleaned] == [cell.strip() for cell in cells]


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(max_size=12) | st.text("0123456789.,-+/eE()%₹ FYK\n", max_size=8),
        min_size=200,
        max_size=200,
    )
)
def test_no_cell_fails_a_job_and_cleaning_twice_changes_nothing(spark, cells):
    stable = (clean_missing, clean_ticker, clean_text)

    def both(cell):
        once = (cleaner(cell).alias(cleaner.__name__) for cleaner in EXAMPLES)
        return F.struct(
            *once,
            F.array(*(cleaner(cleaner(cell)) for cleaner in stable)).alias("twice"),
        )

    for cell, row in zip(cells, apply(spark, both, cells), strict=True):
        assert row.clean_missing == (cell.strip() or None)
        assert row.twice == [row[cleaner.__name__] for cleaner in stable]
        assert row.to_number is None or row.to_number == float(cell.strip())


NUMBER_PIECES = ["1", "20", "0", ".", ",", "-", "+", "e", "%"]


@pytest.mark.parametrize(
    ("cleaner", "restated", "pieces"),
    [
        (
            clean_currency,
            sql.currency,
            [*NUMBER_PIECES, "(", ")", "(5)", "₹", "$", "Cr", "crore", "M", "n", "k"],
        ),
        (clean_percentage, sql.percentage, NUMBER_PIECES),
        (to_whole_number, sql.whole_number, ["1", "0", ".", "-", "+", "e1", "E-1"]),
        (
            clean_fiscal_year,
            sql.fiscal_year,
            ["FY", "fy", "20", "24", "2100", "1999", "0", "-", "/", ".", "e", "Mar"],
        ),
        (
            to_date,
            sql.date,
            [
                "2024-02-",
                "0000-01-",
                "2/",
                "13/",
                "29",
                "29/",
                "2023",
                "2024",
                "T",
                "23:59:59",
            ],
        ),
        (
            clean_ticker,
            sql.ticker,
            ["a", "B7", ".", "ns", ".NS", ".bo", "E", "&", "-", "é", "Z" * 9, "\x00"],
        ),
        (
            clean_company_name,
            sql.company_name,
            ["AB", "É", "c", "'", "3", "&", "\x7f", "漢"],
        ),
        (
            clean_text,
            sql.free_text,
            ["a", "é", "\r", "\r\n", "\x00", "\x0b", "\x85", "\N{LINE SEPARATOR}"],
        ),
        (clean_url, sql.url, ["HTTP://", "https://A.", "B", ".", "/", "?Q"]),
    ],
)
def test_random_cells_read_the_same_in_sql(spark, cleaner, restated, pieces):
    draw, pieces = random.Random(6), [*pieces, *pieces, " ", "\xa0", "\t", "\n", "\x1c"]
    cells = sorted(
        {"".join(draw.choices(pieces, k=draw.randrange(1, 7))) for _ in range(20_000)}
    )
    expected = (
        duckdb.from_arrow(pa.table({"cell": cells}))
        .select(f"cell, {restated('cell')}")
        .fetchall()
    )
    assert (
        dict(zip(cells, apply(spark, cleaner, cells), strict=True)).items()
        - set(expected)
        == set()
    )


def test_calendar_arithmetic(spark):
    days = [date(2024, 2, 29), date(2025, 2, 28), date(2025, 3, 31), date(2025, 4, 1)]
    assert apply(spark, year_earlier, days, "date") == [
        date(2023, 3, 1),
        date(2024, 2, 28),
        date(2024, 3, 31),
        date(2024, 4, 1),
    ]
    assert apply(spark, fiscal_year_of, days, "date") == [2024, 2025, 2025, 2026]


def test_the_utc_date_ignores_the_session_time_zone(spark):
    moments = [
        datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert apply(spark, utc_date, moments, "timestamp") == [
            date(2024, 1, 1),
            date(1969, 12, 31),
        ]


def test_a_field_is_the_cell_under_its_leftmost_exact_header(spark):
    rows = [
        (["x", "Close", "close_price"], ["0", None, "2"]),
        ([None, "close_price", "Close"], ["0", "1", "2"]),
        (["close", "Close "], ["0", "1", "2"]),
        (["x", "Close"], ["0"]),
        ([], ["0"]),
    ]
    frame = spark.createDataFrame(rows, "headers array<string>, cells array<string>")
    assert [
        row[0]
        for row in frame.select(get_cell_by_header("close_price", "Close")).collect()
    ] == [None, "1", None, None, None]
