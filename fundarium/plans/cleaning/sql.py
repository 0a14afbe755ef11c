"""DuckDB SQL equivalents of the cleaning functions and jobs."""

from fundarium.schema import STATEMENTS

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\pZ"
SPACE = f"[{_WHITESPACE_CHARS}]"
NOT_SPACE = f"[^{_WHITESPACE_CHARS}]"


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _regex_remove(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, '{pattern}', '', 'g')"


def strip(text: str) -> str:
    return _regex_remove(text, f"^{SPACE}+|{SPACE}+$")


def _place(condition: str) -> str:
    return f"list_position(list_transform(headers, lambda h: {condition}), true)"


def field(*header_names: str) -> str:
    return f"cells[{_place(f'h IN {list(header_names)}')}]"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = "try_cast(n AS DOUBLE)"
    return _let(
        "n",
        strip(text),
        f"if(regexp_full_match(n, '{pattern}') AND isfinite({value}), {value}, NULL)",
    )


def whole_number(text: str) -> str:
    is_underflow = "d = 0 AND regexp_matches(w, '^[^eE]*[1-9]')"
    cast_via_double = _let(
        "d",
        number("w"),
        f"if(d = floor(d) AND NOT ({is_underflow}), try_cast(d AS BIGINT), NULL)",
    )
    return _let(
        "w",
        strip(text),
        f"if(regexp_full_match(w, '[+-]?[0-9]+'), try_cast(w AS BIGINT), {cast_via_double})",
    )


def percentage(text: str) -> str:
    return number(_regex_remove(text, "[,%]"))


def currency(text: str) -> str:
    is_parenthesized = "c LIKE '(%)'"
    without_symbols = _regex_remove(f"if({is_parenthesized}, c[2:-2], c)", "[₹$€£¥]")
    numeric_text = strip(
        _regex_remove(
            _regex_remove(without_symbols, f"(?i)(Cr|Crore|Lakh|Mn|M|B|K){SPACE}*$"),
            ",",
        )
    )
    signed_value = _let(
        "b", numeric_text, f"if(b LIKE '-%', -{number('b[2:]')}, {number('b')})"
    )
    return _let("c", strip(text), f"if({is_parenthesized}, -1, 1) * {signed_value}")


def ticker(text: str) -> str:
    without_suffix = _regex_remove(
        f"upper(replace({strip(text)}, 'ß', 'SS'))", r"\.(NS|BO|NSE|BSE|MCX)$"
    )
    return f"nullif(left({_regex_remove(without_suffix, '[^A-Z0-9&-]')}, 20), '')"


def company_name(text: str) -> str:
    printable = _regex_remove(text, r"[\x00-\x1f\x7f]")
    single_spaced = (
        f"nullif(trim(regexp_replace({printable}, '{SPACE}+', ' ', 'g')), '')"
    )
    is_mostly_uppercase = r"len(regexp_extract_all(s, '\p{Lu}')) * 10 > len(regexp_extract_all(s, '\pL')) * 7"
    title_case_char = r"if(regexp_matches(s[i - 1], '\pL'), lower(s[i]), upper(s[i]))"
    title_case_chars = (
        f"list_transform(range(1, length(s) + 1), lambda i: {title_case_char})"
    )
    return _let(
        "s",
        single_spaced,
        f"if({is_mostly_uppercase}, array_to_string({title_case_chars}, ''), s)",
    )


def free_text(text: str) -> str:
    printable = _regex_remove(strip(text), r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")
    single_spaced = rf"regexp_replace({printable}, '[ \t]+', ' ', 'g')"
    lines = (
        rf"regexp_split_to_array({single_spaced}, '\r\n|[\r\n\x85\p{{Zl}}\p{{Zp}}]')"
    )
    joined = f"array_to_string(list_transform({lines}, lambda line: {strip('line')}), chr(10))"
    return f"nullif({strip(joined)}, '')"


def url(text: str) -> str:
    host_char = f"[^./{_WHITESPACE_CHARS}]"
    origin = "regexp_extract(u, '^[^/]*//[^/]*')"
    path = "regexp_extract(u, '^[^/]*//[^/]*(.*)', 1)"
    is_valid = rf"regexp_matches(lower(u), '^https?://{host_char}+\.{host_char}')"
    return _let("u", strip(text), f"if({is_valid}, lower({origin}) || {path}, NULL)")


def date(text: str) -> str:
    parsed = r"""CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(t[:10], '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y') END::DATE"""
    return _let("t", strip(text), f"if(contains(t, '0000'), NULL, {parsed})")


def fiscal_year(text: str) -> str:
    end_year = r"try_cast(regexp_extract(f, '\d+$') AS INT)"
    four_digit_year = r"try_cast(regexp_extract(f, '\d{4}') AS INT)"
    year = rf"""CASE
        WHEN regexp_full_match(f, '(FY|\d{{4}}{SPACE}*[-/]){SPACE}*\d{{2,4}}')
            THEN {end_year} + if({end_year} < 100, 2000, 0)
        WHEN regexp_matches(f, '[A-Z]') AND {four_digit_year} BETWEEN 2000 AND 2100 THEN {four_digit_year}
        ELSE trunc({number("f")}) END"""
    return _let(
        "f",
        f"upper({strip(text)})",
        _let("y", year, "if(y BETWEEN 2000 AND 2100, try_cast(y AS INT), NULL)"),
    )


_CELLS = "(SELECT *, unnest(cells) AS raw_cell, generate_subscripts(cells, 1)::INT AS column_no FROM sheet_rows)"
_METRIC_CELLS = f"{_CELLS} WHERE column_no > list_position(headers, 'Metric')"
_TICKER_POSITION = _place("h ILIKE '%ticker%'")

STRIPPED_CELLS = f"SELECT row_id, column_no, nullif({strip('raw_cell')}, '') AS cleaned FROM {_CELLS}"

HEADER_YEARS = f"""
SELECT *, {fiscal_year("header")} AS year
FROM (SELECT DISTINCT source_file, unnest(headers) AS header FROM sheet_rows) WHERE header IS NOT NULL"""

TICKERS = f"""
SELECT *, {ticker("raw_ticker")} AS ticker
FROM (SELECT row_id, cells[{_TICKER_POSITION}] AS raw_ticker FROM sheet_rows WHERE {_TICKER_POSITION} > 0)"""

COMPANY_NAMES = f"""
SELECT *, {company_name("raw_name")} AS company_name
FROM (
    SELECT row_id, {field("company_name", "Company Name")} AS raw_name
    FROM sheet_rows WHERE table_name = 'companies')"""

PERCENTAGES = f"""
SELECT row_id, column_no, raw_cell, {percentage("raw_cell")} AS pct
FROM {_METRIC_CELLS} AND ends_with({field("Metric")}, '%')"""

AMOUNTS = f"""
SELECT row_id, column_no, raw_cell, {currency("raw_cell")} AS amount
FROM {_METRIC_CELLS} AND NOT ends_with({field("Metric")}, '%')"""

NOTE_TEXTS = f"""
SELECT *, left(cleaned, 200) AS shortened
FROM (SELECT row_id, {free_text(field("description"))} AS cleaned FROM sheet_rows WHERE table_name = 'prosandcons')"""

CLEANED_URLS = f"""
SELECT *, {url("raw_url")} AS url
FROM (
    SELECT row_id, if(table_name = 'filings', {field("url")}, {field("website", "Website")}) AS raw_url
    FROM sheet_rows WHERE table_name IN ('companies', 'filings'))"""

PRICE_DATES = f"""
SELECT *, {date("raw_date")} AS price_date
FROM (SELECT row_id, {field("price_date", "Date")} AS raw_date FROM sheet_rows WHERE table_name = 'stock_prices')"""

PRICE_NUMBERS = f"""
SELECT row_id, {number(field("open_price", "Open"))} AS open_price, {number(field("high_price", "High"))} AS high_price,
    {number(field("low_price", "Low"))} AS low_price, {number(field("close_price", "Close"))} AS close_price,
    {whole_number(field("volume", "Volume"))} AS volume,
    {number(field("adjusted_close", "Adj Close"))} AS adjusted_close
FROM sheet_rows WHERE table_name = 'stock_prices'"""

_MEASURE_LABELS = ", ".join(
    f"('{spec.name}', '{header}', '{name}')"
    for spec in STATEMENTS
    for name in spec.measures
    for header in spec[name].headers
)

STATEMENT_CELLS = f"""
WITH headed AS (
    SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS column_no,
        if(list_contains(headers, 'Metric'), {field("Metric")}, 'sales') AS label
    FROM sheet_rows WHERE table_name IN ('profitandloss', 'balancesheet', 'cashflow')),
dated AS (SELECT *, cells[column_no] AS cell, {fiscal_year("header")} AS year FROM headed),
ticker_cells AS (
    SELECT row_id, first(cell ORDER BY column_no) AS raw_ticker
    FROM dated WHERE year IS NULL AND header ILIKE '%ticker%' GROUP BY row_id)
SELECT row_id, column_no, table_name, source_file, {ticker("raw_ticker")} AS ticker, measure, year,
    if(measure IN ('opm_percent', 'tax_percent', 'dividend_payout'), {percentage("cell")}, {currency("cell")}) AS amount
FROM dated
JOIN (VALUES {_MEASURE_LABELS}) labels(table_name, label, measure) USING (table_name, label)
LEFT JOIN ticker_cells USING (row_id)
WHERE year IS NOT NULL"""
