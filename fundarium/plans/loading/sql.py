"""Reference implementation of the loads in DuckDB SQL.

Each table's rules are deliberately duplicated here so that mistakes in the declared schema are detected.
"""

from fundarium.plans.cleaning.sql import (
    PRICE_DATES,
    PRICE_NUMBERS,
    STATEMENT_CELLS,
    TICKERS,
    company_name,
    currency,
    date,
    field,
    fiscal_year,
    free_text,
    number,
    ticker,
    url,
    whole_number,
)
from fundarium.plans.sql import union_all
from fundarium.schema import SHEET_FIELDS, TABLES

_STATEMENTS = ("profitandloss", "balancesheet", "cashflow")
_FLAT_KEYS = {
    "analysis": "company_id, year",
    "financial_ratios": "company_id, year",
    "filings": "url",
    "prosandcons": None,
}

RULE_VIOLATION_CONDITIONS = {
    "profitandloss": """least(sales, interest, depreciation, dividend_payout) < 0
        OR abs(opm_percent) > 100 OR tax_percent < -10 OR tax_percent > 100""",
    "balancesheet": """least(equity_capital, borrowings, total_liabilities) < 0
        OR least(fixed_assets, cwip, investments, total_assets) < 0""",
    "cashflow": "false",
    "stock_prices": """least(open_price, high_price, low_price, close_price, adjusted_close) <= 0 OR volume < 0
        OR high_price < greatest(low_price, open_price, close_price) OR low_price > least(open_price, close_price)""",
    "analysis": """ifnull(year, 0) NOT BETWEEN 2000 AND 2100
        OR least(debt_to_equity, current_ratio, quick_ratio, asset_turnover, price_target) < 0
        OR analyst_rating NOT IN ('STRONG BUY', 'BUY', 'HOLD', 'SELL', 'STRONG SELL')""",
    "financial_ratios": """ifnull(year, 0) NOT BETWEEN 2000 AND 2100
        OR least(pe_ratio, pb_ratio, price_to_sales) <= 0 OR least(dividend_yield, book_value_per_share) < 0""",
    "filings": """title IS NULL OR url IS NULL OR year NOT BETWEEN 2000 AND 2100 OR file_size_kb < 0
        OR ifnull(doc_type, '')
            NOT IN ('ANNUAL_REPORT', 'CONCALL', 'INVESTOR_PRES', 'BSE_FILING', 'NSE_FILING', 'OTHER')""",
    "prosandcons": "ifnull(type, '') NOT IN ('PRO', 'CON') OR description IS NULL OR year NOT BETWEEN 2000 AND 2100",
}


def _measure_columns(table: str) -> str:
    return ", ".join(TABLES[table].measures)


def _apply_check(rows: str, outcome: str, condition: str) -> str:
    """Assign ``outcome`` to rows (aliased as r) that are still marked 'inserted' and match ``condition``."""
    outcome_expr = f"if(outcome = 'inserted' AND ({condition}), '{outcome}', outcome)"
    return f"SELECT * REPLACE ({outcome_expr} AS outcome) FROM ({rows}) r"


def _apply_checks(rows: str, *checks: tuple[str, str]) -> str:
    rows = f"SELECT *, 'inserted' AS outcome FROM ({rows})"
    for outcome, condition in checks:
        rows = _apply_check(rows, outcome, condition)
    return rows


def _is_duplicate(key: str) -> str:
    return f"row_number() OVER (PARTITION BY outcome, {key} ORDER BY row_id) > 1"


def _exists_in_table(table: str, key: str) -> str:
    return f"EXISTS (FROM {table} s WHERE {' AND '.join(f's.{name} = r.{name}' for name in key.split(', '))})"


def with_company_id(rows: str, companies: str = "companies") -> str:
    company_ids = (
        f"SELECT ticker, min(company_id) AS company_id FROM {companies} GROUP BY ticker"
    )
    return f"SELECT * FROM ({rows}) LEFT JOIN ({company_ids}) USING (ticker)"


def _select_sheet_rows(table: str, **columns: str) -> str:
    select_list = ", ".join(f"{value} AS {name}" for name, value in columns.items())
    return f"SELECT row_id, source_file, {select_list} FROM sheet_rows WHERE table_name = '{table}'"


_VALIDATED_SECTORS = _apply_checks(
    _select_sheet_rows(
        "sectors",
        sector_id=whole_number(field("sector_id")),
        sector_name=free_text(field("sector_name")),
    ),
    ("failed", "sector_id IS NULL OR sector_name IS NULL"),
    (
        "failed",
        " OR ".join(
            f"{_is_duplicate(key)} OR {_exists_in_table('sectors', key)}"
            for key in ("sector_id", "sector_name")
        ),
    ),
)


def _validate_companies(sectors: str = "sectors", ever_held: str = "companies") -> str:
    rows = _select_sheet_rows(
        "companies",
        ticker=ticker(field("ticker", "Ticker")),
        company_name=company_name(field("company_name", "Company Name")),
        sector_name=free_text(field("sector_name", "Sector")),
        isin=free_text(field("isin", "ISIN")),
        bse_code=free_text(field("bse_code", "BSE Code")),
        nse_code=free_text(field("nse_code", "NSE Code")),
        market_cap=currency(field("market_cap", "Market Cap")),
        website=url(field("website", "Website")),
        listing_date=date(field("listing_date", "Listing Date")),
    )
    sector_ids = (
        f"SELECT sector_name, min(sector_id) AS sector_id FROM {sectors} GROUP BY ALL"
    )
    code_conflicts = (
        f"{code} IS NOT NULL AND {_is_duplicate(code)} OR {_exists_in_table('companies', code)}"
        for code in ("isin", "bse_code", "nse_code")
    )
    validated = _apply_checks(
        f"SELECT * FROM ({rows}) LEFT JOIN ({sector_ids}) USING (sector_name)",
        ("failed", "ticker IS NULL OR company_name IS NULL"),
        ("duplicate", _is_duplicate("ticker")),
        (
            "failed",
            f"sector_id IS NULL OR market_cap < 0 OR {_exists_in_table('companies', 'ticker')}",
        ),
        ("failed", " OR ".join(code_conflicts)),
    )
    id_offset = "row_number() OVER (PARTITION BY outcome ORDER BY row_id)"
    return f"SELECT *, (SELECT ifnull(max(company_id), 0) FROM {ever_held}) + {id_offset} AS company_id FROM ({validated})"


def _statement_records(table: str) -> str:
    first_amount = "first(amount ORDER BY column_no, row_id)"
    amounts = ", ".join(
        f"{first_amount} FILTER (measure = '{name}') AS {name}"
        for name in TABLES[table].measures
    )
    return f"""SELECT source_file, ticker, year, min(row_id) AS row_id, {amounts}
        FROM ({STATEMENT_CELLS}) WHERE table_name = '{table}' GROUP BY source_file, ticker, year"""


def _validate_statement(
    table: str, companies: str = "companies", records: str | None = None
) -> str:
    return _apply_checks(
        with_company_id(records or _statement_records(table), companies),
        ("failed", "company_id IS NULL"),
        ("duplicate", _is_duplicate("company_id, year")),
        (
            "failed",
            f"{RULE_VIOLATION_CONDITIONS[table]} OR {_exists_in_table(table, 'company_id, year')}",
        ),
    )


_PRICE_ROWS = f"""SELECT * FROM ({_select_sheet_rows("stock_prices", ticker=ticker(field("ticker", "Ticker")))})
    JOIN ({PRICE_DATES}) USING (row_id) JOIN ({PRICE_NUMBERS}) USING (row_id)"""


def validate_required_price_fields(
    companies: str = "companies", rows: str = _PRICE_ROWS
) -> str:
    return _apply_checks(
        with_company_id(rows, companies),
        ("no_ticker", "ticker IS NULL"),
        ("unknown_ticker", "company_id IS NULL"),
        ("no_date", "price_date IS NULL"),
        ("no_close", "close_price IS NULL"),
    )


def _validate_prices(
    companies: str = "companies",
    key: str = "company_id, price_date",
    rows: str = _PRICE_ROWS,
) -> str:
    duplicates_flagged = _apply_check(
        validate_required_price_fields(companies, rows), "duplicate", _is_duplicate(key)
    )
    rules_checked = _apply_check(
        duplicates_flagged, "broken_rule", RULE_VIOLATION_CONDITIONS["stock_prices"]
    )
    return _apply_check(
        rules_checked,
        "already_stored",
        _exists_in_table("stock_prices", "company_id, price_date"),
    )


def _validate_flat_table(table: str, companies: str = "companies") -> str:
    cleaners = {
        "string": free_text,
        "double": number,
        "int": whole_number,
        "bigint": whole_number,
    }
    rows = _select_sheet_rows(
        table,
        **{
            column.name: cleaners[column.type](field(column.name))
            for column in TABLES[table].fields
        },
    )
    validated = _apply_checks(
        rows,
        (
            "failed",
            f"NOT {_exists_in_table(companies, 'company_id')} OR {RULE_VIOLATION_CONDITIONS[table]}",
        ),
    )
    if key := _FLAT_KEYS[table]:
        validated = _apply_check(
            validated,
            "failed",
            f"{_is_duplicate(key)} OR {_exists_in_table(table, key)}",
        )
    return f"SELECT * REPLACE (try_cast(year AS INT) AS year) FROM ({validated})"


def _select_inserted(columns: str, validated: str) -> str:
    return f"SELECT {columns} FROM ({validated}) WHERE outcome = 'inserted'"


def _select_inserted_statements(table: str) -> str:
    return _select_inserted(
        f"company_id, year, source_file, {_measure_columns(table)}",
        _validate_statement(table),
    )


SECTOR_OUTCOMES = (
    f"SELECT row_id, sector_id, sector_name, outcome FROM ({_VALIDATED_SECTORS})"
)
INSERTED_COMPANIES = _select_inserted(
    "company_id, row_id, ticker, company_name, sector_id, isin, bse_code, nse_code, market_cap, website, listing_date",
    _validate_companies(),
)
INSERTED_PROFIT_AND_LOSS = _select_inserted_statements("profitandloss")
INSERTED_BALANCE_SHEETS = _select_inserted_statements("balancesheet")
INSERTED_CASH_FLOWS = _select_inserted_statements("cashflow")
INSERTED_PRICES = _select_inserted(
    f"company_id, price_date, row_id, {_measure_columns('stock_prices')}",
    _validate_prices(),
)
INSERTED_ANALYSIS = _select_inserted(
    """company_id, year, row_id, roe, roce, debt_to_equity, current_ratio, quick_ratio, interest_cover,
    asset_turnover, analyst_rating, price_target""",
    _validate_flat_table("analysis"),
)
INSERTED_RATIOS = _select_inserted(
    f"company_id, year, row_id, {_measure_columns('financial_ratios')}",
    _validate_flat_table("financial_ratios"),
)
INSERTED_FILINGS = _select_inserted(
    "row_id, company_id, doc_type, year, title, url, file_size_kb",
    _validate_flat_table("filings"),
)
INSERTED_NOTES = _select_inserted(
    "row_id, company_id, type, description, year, source",
    _validate_flat_table("prosandcons"),
)
PRICE_ROW_OUTCOMES = f"SELECT row_id, source_file, ticker, company_id, price_date, outcome FROM ({_validate_prices()})"

_ATTEMPTED_COUNTS = "count(outcome) AS rows_attempted, count(*) FILTER (outcome = 'inserted') AS rows_inserted"
_REJECTED_COUNTS = """count(*) FILTER (outcome NOT IN ('inserted', 'duplicate')) AS rows_failed,
    count(*) FILTER (outcome = 'duplicate') AS rows_duplicate"""
_HAS_VIOLATION = "bool_or(outcome IN ('broken_rule', 'already_stored'))"

_PRICES_VALIDATED_PER_FILE = _apply_check(
    _validate_prices(key="source_file, company_id, price_date"),
    "failed",
    f"{_HAS_VIOLATION} OVER (PARTITION BY source_file)",
)

ALL_OR_NOTHING_AUDIT = f"""
SELECT source_file, {_ATTEMPTED_COUNTS}, {_REJECTED_COUNTS},
    CASE WHEN {_HAS_VIOLATION} THEN 'FAILED' WHEN rows_failed > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status
FROM ({_apply_check(_PRICES_VALIDATED_PER_FILE, "duplicate", _is_duplicate("company_id, price_date"))}) GROUP BY source_file"""


def _build_full_load_ctes(ever_held: str = "{}") -> str:
    """Build the judged_<table> and grown_<table> CTEs. New ids follow the max id of the table named by ``ever_held``."""
    validation_queries = {
        "sectors": _VALIDATED_SECTORS,
        "companies": _validate_companies(
            "grown_sectors", ever_held.format("companies")
        ),
        **{
            table: _validate_statement(table, "grown_companies")
            for table in _STATEMENTS
        },
        "stock_prices": _validate_prices("grown_companies"),
        **{
            table: _validate_flat_table(table, "grown_companies")
            for table in _FLAT_KEYS
        },
    }

    def build_post_load_query(table: str) -> str:
        spec = TABLES[table]
        generated_id = f"(SELECT ifnull(max(id), 0) FROM {ever_held.format(table)}) + row_number() OVER ()"
        new_id = generated_id if spec.id_column == "id" else spec.id_column
        columns = f"{new_id} AS {spec.id_column}, {', '.join(column.name for column in spec.fields)}"
        return f"FROM {table} UNION ALL BY NAME {_select_inserted(columns, f'FROM judged_{table}')}"

    return "WITH " + ",\n".join(
        f"judged_{table} AS MATERIALIZED ({rows}), grown_{table} AS ({build_post_load_query(table)})"
        for table, rows in validation_queries.items()
    )


# Defines judged_<table> (row outcomes of a full load) and grown_<table> (table contents after the load).
FULL_LOAD_CTES = _build_full_load_ctes()

_OUTCOMES = union_all(
    f"SELECT '{table}' AS table_name, source_file, outcome FROM judged_{table}"
    for table in TABLES
)
_HAS_YEAR = (
    f"ifnull(list_count(list_transform(headers, lambda h: {fiscal_year('h')})), 0) > 0"
)

FULL_LOAD_AUDIT = f"""
{FULL_LOAD_CTES},
files AS (
    SELECT table_name, source_file,
        if(table_name IN {_STATEMENTS} AND NOT bool_or({_HAS_YEAR}) OVER (PARTITION BY table_name, source_file),
            'no_years', NULL) AS outcome
    FROM sheet_rows WHERE table_name IN {tuple(TABLES)})
SELECT table_name, source_file, {_ATTEMPTED_COUNTS}, 0::BIGINT AS rows_updated, {_REJECTED_COUNTS},
    CASE WHEN bool_or(outcome = 'no_years') THEN 'FAILED'
        WHEN rows_failed > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status,
    if(status = 'FAILED', 'No year columns', '') AS error_message
FROM ({_OUTCOMES} UNION ALL FROM files) GROUP BY table_name, source_file"""

AUDIT_SUMMARY = f"""
SELECT ifnull(table_name, 'TOTAL') AS table_name, count(*) AS files,
    ifnull(sum(rows_inserted), 0)::BIGINT AS rows_inserted, ifnull(sum(rows_failed), 0)::BIGINT AS rows_failed,
    count(*) FILTER (status = 'SUCCESS') AS success_loads, count(*) FILTER (status = 'PARTIAL') AS partial_loads,
    count(*) FILTER (status = 'FAILED') AS failed_loads
FROM ({FULL_LOAD_AUDIT}) GROUP BY ROLLUP (table_name)"""

_ROW_COUNTS_BEFORE = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS rows_before FROM {table}"
    for table in TABLES
)

RESTART_RECONCILIATION = f"""
SELECT table_name, rows_before, rows_before + ifnull(rows_inserted, 0) AS rows_after,
    ifnull(rows_inserted, 0) AS new_ids, ifnull(files, 0) AS audit_rows, ifnull(rows_inserted, 0) AS audited_inserts
FROM ({_ROW_COUNTS_BEFORE}) LEFT JOIN ({AUDIT_SUMMARY}) USING (table_name)"""

COUNTS_AFTER_RETRACTION = f"""
SELECT table_name, new_ids AS rows_retracted, rows_before AS rows_after FROM ({RESTART_RECONCILIATION})"""

_JUNE_START = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"
_POST_FIRST_LOAD_CTES = ", ".join(
    f"given_{table} AS (FROM {table}), first_{table} AS MATERIALIZED (FROM grown_{table})"
    for table in TABLES
)
_SURROGATE_KEY_TABLES = [spec for name, spec in TABLES.items() if name != "sectors"]
_POST_DELETE_CTES = ", ".join(
    f"{spec.name} AS (FROM first_{spec.name} ANTI JOIN withdrawn USING (company_id))"
    for spec in _SURROGATE_KEY_TABLES
)
_ROW_COUNTS_PER_RUN = union_all(
    f"""SELECT '{spec.name}' AS table_name,
        (SELECT count(*) FROM first_{spec.name}) - (SELECT count(*) FROM given_{spec.name}) AS rows_first,
        (SELECT count(*) FROM first_{spec.name}) - (SELECT count(*) FROM {spec.name}) AS rows_removed,
        count(*) AS rows_later, (SELECT count(*) FROM grown_{spec.name}) AS rows_after,
        min({spec.id_column}) AS first_id, max({spec.id_column}) AS last_id
    FROM grown_{spec.name} ANTI JOIN first_{spec.name} USING ({spec.id_column})"""
    for spec in _SURROGATE_KEY_TABLES
)

# Each nested WITH shadows the tables and sheet_rows of the previous run.
LOAD_DELETE_LOAD_COUNTS = f"""
WITH delivered AS (FROM sheet_rows) FROM (
    WITH sheet_rows AS (FROM delivered WHERE received_at < {_JUNE_START}) FROM (
        {FULL_LOAD_CTES}, {_POST_FIRST_LOAD_CTES},
        withdrawn AS ({_select_inserted("company_id", "FROM judged_companies")}) FROM (
            WITH sheet_rows AS (FROM delivered WHERE received_at >= {_JUNE_START}),
            sectors AS (FROM first_sectors), {_POST_DELETE_CTES}
            FROM ({_build_full_load_ctes(ever_held="first_{}")} FROM ({_ROW_COUNTS_PER_RUN})))))"""


def _quarantined(validated: str) -> str:
    return f"SELECT * EXCLUDE (company_id, outcome) FROM ({validated}) WHERE outcome NOT IN ('inserted', 'duplicate')"


_REPLAYED = {
    **{
        table: _validate_statement(
            table, "grown_companies", _quarantined(_validate_statement(table))
        )
        for table in _STATEMENTS
    },
    "stock_prices": f"SELECT *, 0 AS year FROM ({_validate_prices('grown_companies', rows=_quarantined(_validate_prices()))})",
}
_REPLAYED_ROWS = union_all(
    f"""SELECT '{table}' AS table_name, row_id, year, source_file, ticker, company_id,
        if(outcome IN ('inserted', 'duplicate'), outcome, 'failed') AS outcome FROM ({validated})"""
    for table, validated in _REPLAYED.items()
)
REPLAY_OUTCOMES = f"{FULL_LOAD_CTES} FROM ({_REPLAYED_ROWS})"

UNKNOWN_TICKERS = f"""
SELECT ticker, count(*) AS sheet_rows, count(DISTINCT source_file) AS files, min(received_at) AS first_received_at,
    ticker IN (SELECT ticker FROM ({_validate_companies()}) WHERE ticker IS NOT NULL) AS announced
FROM (
    SELECT row_id, ticker FROM ({validate_required_price_fields()})
    UNION ALL
    SELECT row_id, ticker FROM ({TICKERS}) JOIN sheet_rows USING (row_id) WHERE table_name IN {_STATEMENTS})
JOIN sheet_rows USING (row_id) ANTI JOIN companies USING (ticker)
WHERE ticker IS NOT NULL GROUP BY ticker"""

_KNOWN_HEADERS = ", ".join(
    f"('{table}', '{header}', '{column.name}')"
    for table, columns in SHEET_FIELDS.items()
    for column in columns
    for header in column.headers
)

UNRECOGNIZED_HEADERS = f"""
WITH known(table_name, header, field) AS (
    VALUES {_KNOWN_HEADERS} UNION ALL SELECT unnest({list(_STATEMENTS)}), 'Metric', 'Metric'),
placed AS (
    SELECT row_id, source_file, table_name, header, place, CASE WHEN table_name IN {_STATEMENTS}
        THEN coalesce(({fiscal_year("header")})::VARCHAR, if(header ILIKE '%ticker%', 'ticker', field))
        ELSE field END AS meaning
    FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1) AS place FROM sheet_rows)
    LEFT JOIN known USING (table_name, header) WHERE header IS NOT NULL),
ignored AS (
    SELECT table_name, header, meaning, count(DISTINCT source_file) AS files, count(DISTINCT row_id) AS sheet_rows
    FROM (FROM placed QUALIFY meaning IS NULL OR place > min(place) OVER (PARTITION BY row_id, meaning))
    GROUP BY ALL)
SELECT table_name, header, if(meaning IS NULL, 'unknown', 'shadowed') AS problem, files, sheet_rows, coalesce(meaning, (
    SELECT min(field) FROM known k WHERE k.table_name = i.table_name
    AND regexp_replace(lower(k.header), '[^a-z]', '', 'g') = regexp_replace(lower(i.header), '[^a-z]', '', 'g')
)) AS resembles
FROM ignored i"""
