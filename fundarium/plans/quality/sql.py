"""DuckDB SQL equivalents of the data-quality rules and their reports."""

import re

from fundarium.plans.cleaning.sql import NOT_SPACE
from fundarium.plans.loading.sql import FULL_LOAD_CTES
from fundarium.plans.sql import round_sql, union_all
from fundarium.schema import CHILD_TABLES, TABLES

_STATEMENT_TABLES = ("profitandloss", "balancesheet", "cashflow")


def _format_number(value: str) -> str:
    return f"printf('%.2f', {round_sql(value)} + 0)"


def _format_key_values(*columns: str) -> str:
    return " || ', ' || ".join(
        f"'{name}=' || ifnull({name}::VARCHAR, 'null')" for name in columns
    )


def _rule(
    rule_number: int,
    severity: str,
    table: str,
    column: str,
    row_identifier: str,
    expected: str,
    actual: str,
    clauses: str,
) -> str:
    return f"""SELECT 'DQ-{rule_number:02}' AS rule_id, '{severity}' AS severity, '{table}' AS table_name,
        '{column}' AS column_name, {row_identifier} AS row_identifier, {expected} AS expected, {actual} AS actual
        FROM {table} {clauses}"""


def _duplicate_key_rule(
    rule_number: int,
    table: str,
    key: str,
    column: str,
    row_identifier: str,
    expected: str,
) -> str:
    return _rule(
        rule_number,
        "CRITICAL",
        table,
        column,
        row_identifier,
        expected,
        "'count=' || count(*)",
        f"GROUP BY {key} HAVING count(*) > 1",
    )


def _annual_rule(
    rule_number: int,
    severity: str,
    table: str,
    column: str,
    expected: str,
    actual: str,
    fail_condition: str,
) -> str:
    return _rule(
        rule_number,
        severity,
        table,
        column,
        _format_key_values("company_id", "year"),
        expected,
        actual,
        f"WHERE {fail_condition}",
    )


def _foreign_key_rule(table: str, column: str, parent_table: str) -> str:
    orphan_filter = f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table})"
    expected = f"'exists in {parent_table}.{column}'"
    return _rule(
        3,
        "CRITICAL",
        table,
        column,
        f"{column}::VARCHAR",
        expected,
        "'no matching parent row'",
        orphan_filter,
    )


def _not_null_rule(severity: str, table: str, column: str) -> str:
    null_filter = f"WHERE {column} IS NULL HAVING count(*) > 0"
    return _rule(
        14,
        severity,
        table,
        column,
        "'multiple'",
        "'0 nulls'",
        "count(*) || ' null(s)'",
        null_filter,
    )


def _size(table: str, min_rows: int) -> str:
    row_count_query = _rule(
        16,
        "WARNING",
        table,
        "row_count",
        "'table-level'",
        f"'>= {min_rows} rows'",
        "count(*) || ' rows'",
        "",
    )
    return f"SELECT *, (SELECT count(*) < {min_rows} FROM {table}) AS failed FROM ({row_count_query})"


_ID_COLUMNS = {"companies": "company_id"} | dict.fromkeys(
    (*_STATEMENT_TABLES, "stock_prices", "financial_ratios", "filings", "prosandcons"),
    "id",
)
DUPLICATE_PRIMARY_KEYS = union_all(
    _duplicate_key_rule(1, table, key, key, f"{key}::VARCHAR", "'unique'")
    for table, key in _ID_COLUMNS.items()
)

DUPLICATE_COMPANY_YEARS = union_all(
    _duplicate_key_rule(
        2,
        table,
        "company_id, year",
        "(company_id, year)",
        _format_key_values("company_id", "year"),
        "'unique pair'",
    )
    for table in (*_STATEMENT_TABLES, "analysis", "financial_ratios")
)

ORPHAN_ROWS = union_all(
    [
        _foreign_key_rule("companies", "sector_id", "sectors"),
        *(
            _foreign_key_rule(spec.name, "company_id", "companies")
            for spec in CHILD_TABLES
        ),
    ]
)

_BALANCE_GAP_RATIO = "abs(total_assets - total_liabilities) / abs(total_assets)"
UNBALANCED_SHEETS = _annual_rule(
    4,
    "CRITICAL",
    "balancesheet",
    "total_assets vs total_liabilities",
    "'assets ≈ liabilities (within 1%)'",
    f"""'diff=' || {_format_number(f"{_BALANCE_GAP_RATIO} * 100")} || '%  assets=' || {_format_number("total_assets")}
        || '  liab=' || {_format_number("total_liabilities")}""",
    f"total_assets <> 0 AND {_BALANCE_GAP_RATIO} > 0.01",
)

MISSTATED_MARGINS = _annual_rule(
    5,
    "WARNING",
    "profitandloss",
    "opm_percent",
    f"'computed=' || {_format_number('operating_profit / sales * 100')} || '%'",
    f"'stored=' || {_format_number('opm_percent')} || '%'",
    "sales <> 0 AND abs(operating_profit / sales * 100 - opm_percent) > 1",
)

NON_POSITIVE_SALES = _annual_rule(
    6,
    "CRITICAL",
    "profitandloss",
    "sales",
    "'> 0'",
    _format_number("sales"),
    "sales <= 0",
)

_CASH_FLOW_SUM = "cash_from_operating + cash_from_investing + cash_from_financing"
UNRECONCILED_CASH_FLOWS = _annual_rule(
    7,
    "WARNING",
    "cashflow",
    "net_cash_flow",
    f"'sum=' || {_format_number(_CASH_FLOW_SUM)}",
    f"'stored=' || {_format_number('net_cash_flow')}",
    f"abs({_CASH_FLOW_SUM} - net_cash_flow) / if(net_cash_flow = 0, 1, abs(net_cash_flow)) > 0.05",
)

IMPLAUSIBLE_TAX_RATES = _annual_rule(
    8,
    "WARNING",
    "profitandloss",
    "tax_percent",
    "'between -10 and 100'",
    _format_number("tax_percent"),
    "tax_percent NOT BETWEEN -10 AND 100",
)

NEGATIVE_DIVIDENDS = _annual_rule(
    9,
    "WARNING",
    "profitandloss",
    "dividend_payout",
    "'>= 0'",
    _format_number("dividend_payout"),
    "dividend_payout < 0",
)

_MALFORMED_URL_FILTER = rf"WHERE NOT regexp_full_match(url, '(?i:https?)://{NOT_SPACE[:-1]}/$.?#].{NOT_SPACE}*')"
MALFORMED_URLS = _rule(
    10,
    "WARNING",
    "filings",
    "url",
    "'id=' || id",
    "'valid http/https URL'",
    "left(url, 120)",
    _MALFORMED_URL_FILTER,
)

EPS_SIGN_MISMATCHES = _annual_rule(
    11,
    "WARNING",
    "profitandloss",
    "eps",
    "'same sign as net_profit'",
    f"'net_profit=' || {_format_number('net_profit')} || ', eps=' || {_format_number('eps')}",
    "sign(net_profit) * sign(eps) < 0",
)

SHORT_HISTORIES = _rule(
    12,
    "WARNING",
    "profitandloss",
    "year",
    _format_key_values("company_id"),
    "'>= 3 years'",
    "count(DISTINCT year) || ' years'",
    "GROUP BY company_id HAVING count(DISTINCT year) < 3",
)

_OHLC_VIOLATION_MESSAGES = ", ".join(
    f"""if({left}_price {comparison} {right}_price,
        '{left}(' || {_format_number(f"{left}_price")} || ') {comparison} {right}(' || {_format_number(f"{right}_price")} || ')', NULL)"""
    for left, comparison, right in map(
        str.split,
        ("high < low", "high < open", "high < close", "low > open", "low > close"),
    )
)
INCONSISTENT_OHLC_CONDITION = """open_price + high_price + low_price + close_price IS NOT NULL
    AND (high_price < greatest(low_price, open_price, close_price) OR low_price > least(open_price, close_price))"""
INCONSISTENT_OHLC_PRICES = _rule(
    13,
    "CRITICAL",
    "stock_prices",
    "OHLC",
    f"replace({_format_key_values('company_id', 'price_date')}, 'price_date', 'date')",
    "'high >= open/close/low; low <= open/close'",
    f"concat_ws('; ', {_OHLC_VIOLATION_MESSAGES})",
    f"WHERE {INCONSISTENT_OHLC_CONDITION}",
)

MISSING_VALUES = union_all(
    [
        *(
            _not_null_rule("CRITICAL", "companies", column)
            for column in ("ticker", "company_name", "sector_id")
        ),
        *(
            _not_null_rule("CRITICAL", "stock_prices", column)
            for column in ("close_price", "price_date")
        ),
        *(
            _not_null_rule("WARNING", "profitandloss", column)
            for column in ("sales", "net_profit")
        ),
        _not_null_rule("WARNING", "balancesheet", "total_assets"),
    ]
)

_NATURAL_KEYS = {"companies": "ticker", "stock_prices": "company_id, price_date"}
_NATURAL_KEYS |= dict.fromkeys(
    (*_STATEMENT_TABLES, "financial_ratios"), "company_id, year"
)
DUPLICATE_NATURAL_KEYS = union_all(
    _duplicate_key_rule(
        15, table, key, key, _format_key_values(*key.split(", ")), "'unique'"
    )
    for table, key in _NATURAL_KEYS.items()
)

_MIN_ROW_COUNTS = {
    "companies": 50,
    **dict.fromkeys(_STATEMENT_TABLES, 250),
    "stock_prices": 1000,
    "financial_ratios": 100,
}
TABLE_SIZES = union_all(
    _size(table, min_rows) for table, min_rows in _MIN_ROW_COUNTS.items()
)

_COMPANY_LEVEL_RULES = (
    UNBALANCED_SHEETS,
    MISSTATED_MARGINS,
    NON_POSITIVE_SALES,
    UNRECONCILED_CASH_FLOWS,
    IMPLAUSIBLE_TAX_RATES,
    NEGATIVE_DIVIDENDS,
    MALFORMED_URLS,
    EPS_SIGN_MISMATCHES,
    SHORT_HISTORIES,
    INCONSISTENT_OHLC_PRICES,
)

ALL_FAILURES = union_all(
    [
        DUPLICATE_PRIMARY_KEYS,
        DUPLICATE_COMPANY_YEARS,
        ORPHAN_ROWS,
        *_COMPANY_LEVEL_RULES,
        MISSING_VALUES,
        DUPLICATE_NATURAL_KEYS,
        f"SELECT * EXCLUDE (failed) FROM ({TABLE_SIZES}) WHERE failed",
    ]
)

_SEVERITY_COUNTS = "count(*) FILTER (severity = 'CRITICAL') AS critical, count(*) FILTER (severity = 'WARNING') AS warning"

FAILURE_SUMMARY = f"""
SELECT ifnull(rule_id, 'TOTAL') AS rule_id, count(*) AS failures, {_SEVERITY_COUNTS}
FROM ({ALL_FAILURES}) GROUP BY ROLLUP (rule_id)"""

URL_AND_PRICE_FAILURES = union_all([MALFORMED_URLS, INCONSISTENT_OHLC_PRICES])

_FAILURES_WITH_COMPANY_ID = union_all(
    rule.replace("SELECT", "SELECT company_id,", 1) for rule in _COMPANY_LEVEL_RULES
)
COMPANY_SCORECARD = f"""
SELECT company_id, ticker, {_SEVERITY_COUNTS},
    ifnull(string_agg(DISTINCT rule_id, ',' ORDER BY rule_id), '') AS rules_failed
FROM (SELECT DISTINCT company_id, ticker FROM companies) LEFT JOIN ({_FAILURES_WITH_COMPANY_ID}) USING (company_id) GROUP BY ALL"""

_FAILURES_AFTER_LOAD = re.sub(
    rf"FROM ({'|'.join(TABLES)})\b", r"FROM grown_\1", ALL_FAILURES
)
FAILURES_BEFORE_AND_AFTER = f"""
{FULL_LOAD_CTES}
SELECT rule_id, table_name,
    count(*) FILTER (NOT is_after) AS failures_before, count(*) FILTER (is_after) AS failures_after
FROM (SELECT *, false AS is_after FROM ({ALL_FAILURES}) UNION ALL SELECT *, true FROM ({_FAILURES_AFTER_LOAD}))
GROUP BY ALL"""
