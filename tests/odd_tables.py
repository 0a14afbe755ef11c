"""Generate small random tables from pools of edge-case values. All names, codes and malformed cells are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from fundarium.schema import (
    CHILD_TABLES,
    COMPANIES,
    DOCUMENT_TYPES,
    RATINGS,
    SHEET_FIELDS,
    STATEMENTS,
    STOCK_PRICES,
    TABLES,
    Field,
)

COMPANY_IDS = [-7, 0, *range(1, 25), 2**40]
TICKERS = ["ACME", "B&B", "C-3", "DYN", "EVO", "FOX", "GLO", "HUB", "IVY", "JET"]
SECTOR_NAMES = ["Mills", "Ports", "mills", "Mills", "Éclairs", "Zinc"]
MEASURES = [
    None,
    0.0,
    -0.0,
    0.004,
    -0.004,
    1.0,
    1.00001,
    1.00002,
    1.005,
    2.675,
    -10.0,
    -10.5,
    100.0,
    100.5,
    1e3,
    990.0,
    1.5e9,
]
DAYS = [
    date(year, 3, 1) + timedelta(offset)
    for year in range(2022, 2026)
    for offset in (-60, -2, -1, 0, 1, 30, 31, 305)
]
ARRIVAL_TIMES = [
    datetime(2025, 6, 1, tzinfo=UTC) - timedelta(microseconds=offset)
    for offset in (0, 1)
]
URLS = [
    *(f"https://docs.example/{i}.pdf" for i in range(25)),
    *(
        "",
        " http://pad.example ",
        "https://x",
        "http://intranet",
        "HTTP://Ab.Example/A b\nC",
        "ftp://a.b",
        "https://a b",
    ),
    *(
        'say "no", twice\r\nor\rmore\\',
        "https://Ab.example?Q=A",
        "https://.example",
        "é" * 130,
        "https://a.example\n",
        "#x",
    ),
]

STORED_VALUES = {
    "company_id": [*COMPANY_IDS, 1, 1, 1, None, 999],
    "ticker": [*TICKERS, *TICKERS, None, "", "acme", "ÄX"],
    "company_name": ["Acme Ltd", "Ünion Mills", "", None],
    "sector_id": [1, 2, 2, 3, 4, 5, 77, None],
    "year": [*range(2018, 2025), *range(2021, 2025), 23],
    "price_date": [*DAYS, None],
    "listing_date": [date(2001, 1, 1), None],
    "volume": [None, 0, -5, 700, 2**40],
    "file_size_kb": [None, 0, -1, 80],
    "analyst_rating": [*RATINGS, None, "", "buy", "SELL "],
    "doc_type": [*DOCUMENT_TYPES, None, "other"],
    "type": ["PRO", "CON", "pro", None],
    "url": [*URLS[15:], None],
    **dict.fromkeys(("isin", "bse_code", "nse_code"), [None, "", *map(str, range(60))]),
    **dict.fromkeys(
        ("title", "description", "source", "website"),
        ["Sales rose.", "Debt rose.", "", None],
    ),
}

BAD_CELLS = [
    None,
    "",
    " ",
    "\xa0",
    "N/A",
    "-",
    "nan",
    "inf",
    "1e999",
    "12d",
    "0x1p3",
    "1_000",
    "१२३",
    "1.2.3",
    "\x1c7\x1f",
]
NUMBER_CELLS = [
    "5",
    "5",
    "5.0",
    " 5 ",
    "+5",
    "5.",
    ".5e1",
    "50E-1",
    "6.25",
    "0",
    "-1",
    "1,000",
]
MONEY_CELLS = [
    *NUMBER_CELLS,
    *(
        "₹ 1,23,456.78",
        "(₹1,500 Cr)",
        "(-500)",
        "- 4",
        "--4",
        "5K",
        "7 crore ",
        "₹(500)",
        "(500) Cr",
        "(0)",
        "23.5 %",
        "5,M",
        "5M,",
    ),
]
DELIVERED_CELLS = {
    "ticker": [
        *TICKERS[:4],
        " acme.ns ",
        "b&b.BO",
        "New1",
        "NEW2.nse",
        "new3",
        "NEW4",
        "new5",
        "new6",
        "a.ns.bo",
        ".NS",
        "x" * 25,
    ],
    "company_name": [
        "Q&Z TRADER'S 3D LTD",
        "ÉNERGIE",
        "ABC Ltd",
        "Tab\tWorks",
        " wide \xa0 gap ",
        "ABCDEFGhij",
        "123",
    ],
    "sector_name": [*SECTOR_NAMES, " Ports\x7f", "Drones", "Kelp", "Yarn"],
    "sector_id": ["1", "30", "31.0", "32", "33", "77", "3.5"],
    "company_id": [*map(str, COMPANY_IDS[:8]), "2.0", "3e0", "999", str(2**40 + 1)],
    "year": [
        "2025",
        "2026",
        "2027.0",
        "2024",
        "2000",
        "2100",
        "2101",
        "FY25",
        "5000000000",
    ],
    "price_date": [
        "2025-06-02",
        "6/2/2025",
        "06/03/2025",
        "2025-06-04T09:15:00",
        "2024-02-29",
        "1/1/0001",
    ]
    + [
        "2025-02-30",
        "13/01/2025",
        "0000-01-01",
        "2025-06-02 24:00:00",
        "2025-6-2",
        " 2025-06-05\n",
    ],
    "volume": [
        "120",
        "120.0",
        "1E3",
        "12.5",
        "9007199254740993",
        "9223372036854775808",
        "-0",
    ],
    "market_cap": MONEY_CELLS,
    "analyst_rating": [*RATINGS, " STRONG \t BUY", "buy"],
    "doc_type": [*DOCUMENT_TYPES, "other"],
    "type": ["PRO", "CON", " CON\n", "pro"],
    **dict.fromkeys(("url", "website"), URLS),
    **dict.fromkeys(("isin", "bse_code", "nse_code"), list(map(str, range(55, 75)))),
    **dict.fromkeys(
        ("title", "description", "source"),
        [
            "Plain.",
            "a \r\n b\r\rc\x85d",
            "\x00x\x0b\x1c y\t\tz\xa0w\xa0\N{LINE SEPARATOR} v",
            "long " * 60,
            "😀" * 250,
        ],
    ),
}
DELIVERED_CELLS["listing_date"] = DELIVERED_CELLS["price_date"]
YEAR_HEADERS = [
    "FY25",
    "fy\xa026",
    "2024-25",
    "2025 / 2026",
    "Mar 2027",
    "2024.9",
    "2.028e3",
    "FY2023-24",
    "1998-99",
    "Ticker 2029",
]
OTHER_HEADERS = [
    "TTM",
    None,
    "",
    "Mar-24",
    "FY202",
    "2024-03-31",
    "25",
    "1999 or 2025",
    "Close ",
    "Metric",
]


def _generate_stored_rows(
    rng: random.Random, fields: tuple[Field, ...], id_column: str, ids: list[int]
) -> list[dict]:
    def make_row(row_id: int) -> dict:
        timestamp = datetime(2024, 3, 7, tzinfo=UTC) + timedelta(
            hours=rng.randrange(72)
        )
        values = {
            field.name: rng.choice(STORED_VALUES.get(field.name, MEASURES))
            for field in fields
        }
        return {
            **values,
            id_column: row_id,
            "created_at": timestamp,
            "updated_at": timestamp,
        }

    rows = list(map(make_row, ids))
    rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_sheet_layout(
    rng: random.Random, table: str
) -> list[tuple[str | None, list]]:
    """Return a random sheet layout as one (header, pool of cell values) pair per column."""
    spec = TABLES.get(table, STOCK_PRICES)
    if spec in STATEMENTS:
        labels = [header for name in spec.measures for header in spec[name].headers]
        columns = [
            (rng.choice(["Ticker", "NSE TICKER"]), DELIVERED_CELLS["ticker"]),
            ("Metric", [*labels, "Growth %"]),
        ]
        columns += [
            (header, MONEY_CELLS)
            for header in rng.choices(YEAR_HEADERS, k=rng.choice([0, 2, 4, 4]))
        ]
    else:
        fields = SHEET_FIELDS[spec.name]
        columns = [
            (rng.choice(field.headers), DELIVERED_CELLS.get(field.name, NUMBER_CELLS))
            for field in (*fields, fields[-1])
        ]
    columns = [column for column in columns if rng.random() > 0.08] + [
        (rng.choice(OTHER_HEADERS), MONEY_CELLS)
    ]
    return rng.sample(columns, len(columns))


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    rows = []
    for table in (*TABLES, "stock_prices", "stock_prices", "memos"):
        for _ in range(9):
            source_file, layout = (
                f'part "{rng.randrange(25)}", final.xlsx',
                _generate_sheet_layout(rng, table),
            )
            for _ in range(rng.choice([1, 2, 3, 20])):
                cells = [
                    rng.choice(pool if rng.random() > 0.06 else BAD_CELLS)
                    for _, pool in layout
                ]
                cells = rng.choice([cells] * 12 + [cells[:-2], [*cells, "9"], []])
                rows.append(
                    {
                        "table_name": table,
                        "source_file": source_file,
                        "headers": [header for header, _ in layout],
                        "cells": cells,
                    }
                )
    row_ids = rng.sample(
        [
            start + offset
            for start in (-(2**62), -200, 2**16 - 200, 2**45)
            for offset in range(500)
        ],
        len(rows),
    )
    received_at_by_file = {
        row["source_file"]: ARRIVAL_TIMES[len(row["headers"]) % len(ARRIVAL_TIMES)]
        for row in rows
    }
    return [
        {
            **row,
            "row_id": row_id,
            "received_at": received_at_by_file[row["source_file"]],
        }
        for row, row_id in zip(rows, row_ids, strict=True)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "sectors": [{"sector_name": name} for name in SECTOR_NAMES],
        "companies": _generate_stored_rows(
            rng, COMPANIES.fields, "company_id", [*COMPANY_IDS, 50]
        ),
        "sheet_rows": _generate_sheet_rows(rng),
    }
    for spec in CHILD_TABLES:
        ids = rng.sample(range(-50, 2000), 700 if spec is STOCK_PRICES else 130)
        tables[spec.name] = _generate_stored_rows(rng, spec.fields, "id", ids)
    tables["analysis"] += [
        {"id": 3000, "company_id": 2, "year": None, "roe": 9e9},
        {"id": 3001, "company_id": 3, "year": 2204},
    ]
    tables["profitandloss"] += [
        {"id": year + 1000, "company_id": 50, "year": year, "net_profit": year / 7}
        for year in range(2019, 2024)
    ]
    return tables
