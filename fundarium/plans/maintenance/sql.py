"""DuckDB SQL equivalents of the maintenance jobs."""

from fundarium.plans.analytics.sql import COMPANY_IDENTITY_GROUPS
from fundarium.plans.cleaning.sql import (
    STATEMENT_CELLS,
    company_name,
    currency,
    field,
    ticker,
    url,
)
from fundarium.plans.loading.sql import (
    RULE_VIOLATION_CONDITIONS,
    validate_required_price_fields,
    with_company_id,
)
from fundarium.plans.sql import deduplicate_by_period, union_all
from fundarium.schema import (
    CHILD_TABLES,
    COMPANIES,
    PROFIT_AND_LOSS,
    STATEMENTS,
    STOCK_PRICES,
    TABLES,
    TableSpec,
)

_RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
_CHECKED_TABLES = (COMPANIES, *CHILD_TABLES)


def _select_violations(spec: TableSpec, rule: str, condition: str) -> str:
    return f"""SELECT DISTINCT '{spec.name}' AS table_name, {spec.id_column} AS row_key, '{rule}' AS rule_name
        FROM {spec.name} r WHERE {condition}"""


def _row_rule_violations(spec: TableSpec):
    for column in spec.fields:
        if column.required:
            yield _select_violations(
                spec, f"{column.name}_required", f"{column.name} IS NULL"
            )
        if column.check:
            yield _select_violations(
                spec, f"{column.name}_check", f"({column.name} {column.check}) IS FALSE"
            )
    for rule, condition in spec.conflicts.items():
        yield _select_violations(spec, rule, condition)


def _key_violations(spec: TableSpec):
    row_key = spec.id_column
    foreign_key = spec.parent.id_column
    yield _select_violations(
        spec,
        "repeated_id",
        f"(SELECT count(*) FROM {spec.name} s WHERE s.{row_key} = r.{row_key}) > 1",
    )
    yield _select_violations(
        spec,
        "no_parent",
        f"{foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT {foreign_key} FROM {spec.parent.name})",
    )
    for name, key in spec.unique.items():
        same_key = " AND ".join(f"s.{column} = r.{column}" for column in key)
        yield _select_violations(
            spec,
            f"unique_{name}",
            f"{row_key} > (SELECT min({row_key}) FROM {spec.name} s WHERE {same_key})",
        )


ROW_RULE_VIOLATIONS = union_all(
    query for spec in _CHECKED_TABLES for query in _row_rule_violations(spec)
)
KEY_VIOLATIONS = union_all(
    query for spec in _CHECKED_TABLES for query in _key_violations(spec)
)

FIRST_PRICE_ROWS = """
SELECT * EXCLUDE (created_at, updated_at), count(*) OVER (PARTITION BY company_id, price_date) - 1 AS rows_dropped
FROM stock_prices QUALIFY row_number() OVER (PARTITION BY company_id, price_date ORDER BY id) = 1"""

NEW_IDS_AND_TIMESTAMPS = union_all(
    f"""SELECT row_id, table_name, (SELECT ifnull(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY row_id) AS id,
        {_RUN_TIME} AS created_at, {_RUN_TIME} AS updated_at
    FROM sheet_rows WHERE table_name = '{table}'"""
    for table in (
        "stock_prices",
        "analysis",
        "financial_ratios",
        "filings",
        "prosandcons",
    )
)


def _count_remaining_rows(table: str, key: str, keep_condition: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (NOT stays) AS rows_removed,
        count(*) FILTER (stays) AS rows_after, count(DISTINCT {key}) FILTER (stays) AS keys_after
        FROM (SELECT *, {keep_condition} AS stays FROM {table} r)"""


_IS_ACTIVE = "NOT EXISTS (FROM dormant d WHERE d.company_id = r.company_id)"
_HAS_COMPANY = "EXISTS (FROM companies c ANTI JOIN dormant USING (company_id) WHERE c.sector_id = r.sector_id)"
COUNTS_AFTER_DELETE = f"""
WITH dormant AS (
    SELECT company_id FROM profitandloss SEMI JOIN companies USING (company_id)
    GROUP BY company_id HAVING max(year) <= (SELECT max(year) FROM profitandloss) - 3)
{union_all(_count_remaining_rows(spec.name, "company_id", _IS_ACTIVE) for spec in _CHECKED_TABLES)}
UNION ALL {_count_remaining_rows("sectors", "sector_id", _HAS_COMPANY)}"""

_CHILD_REFERENCES = union_all(
    f"""SELECT DISTINCT '{spec.name}', id, ifnull(new_id, company_id), new_id IS NOT NULL
    FROM {spec.name} LEFT JOIN company_ids USING (company_id)"""
    for spec in CHILD_TABLES
)
REFERENCES_AFTER_REKEY = f"""
WITH sector_ids AS (SELECT sector_id, row_number() OVER (ORDER BY sector_name, sector_id) AS new_id FROM sectors),
company_ids AS (
    SELECT company_id, sector_id, row_number() OVER (ORDER BY ticker NULLS LAST, company_id) AS new_id
    FROM (SELECT DISTINCT * FROM companies))
SELECT 'companies' AS table_name, c.new_id AS row_key, ifnull(s.new_id, sector_id) AS parent_id,
    s.new_id IS NOT NULL AS had_parent
FROM company_ids c LEFT JOIN sector_ids s USING (sector_id)
UNION ALL {_CHILD_REFERENCES}"""

_COMPANY_CHANGES = f"""
SELECT * FROM (
    SELECT row_id, {ticker(field("ticker", "Ticker"))} AS ticker,
        {company_name(field("company_name", "Company Name"))} AS company_name,
        {currency(field("market_cap", "Market Cap"))} AS market_cap, {url(field("website", "Website"))} AS website
    FROM sheet_rows WHERE table_name = 'companies')
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker)"""

UPDATED_COMPANIES = f"""
SELECT company_id, s.ticker, ifnull(c.company_name, s.company_name) AS company_name,
    if(c.market_cap >= 0, c.market_cap, s.market_cap) AS market_cap, ifnull(c.website, s.website) AS website,
    row_id IS NOT NULL AS matched, created_at, if(row_id IS NULL, updated_at, {_RUN_TIME}) AS updated_at
FROM (SELECT DISTINCT * FROM companies) s LEFT JOIN ({with_company_id(_COMPANY_CHANGES)}) c USING (company_id)"""

_UPDATED_AT = f"if(outcome = 'unchanged', s.updated_at, {_RUN_TIME}) AS updated_at"

MERGED_PRICES = f"""
SELECT company_id, price_date, {", ".join(f"if(row_id IS NULL, s.{m}, c.{m}) AS {m}" for m in STOCK_PRICES.measures)},
    CASE WHEN id IS NULL THEN 'inserted' WHEN row_id IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome, {_UPDATED_AT}
FROM {deduplicate_by_period("stock_prices", "price_date")} s
FULL JOIN (
    SELECT * EXCLUDE (outcome) FROM ({validate_required_price_fields()})
    WHERE outcome = 'inserted' AND ({RULE_VIOLATION_CONDITIONS["stock_prices"]}) IS NOT TRUE
    QUALIFY row_id = max(row_id) OVER (PARTITION BY company_id, price_date)) c USING (company_id, price_date)"""


def _merged_statement(spec: TableSpec) -> str:
    measures = spec.measures
    latest_amounts = ", ".join(
        f"last(amount ORDER BY row_id, column_no) FILTER (measure = '{m}') AS {m}"
        for m in measures
    )
    has_changes = " OR ".join(
        f"ifnull(c.{m}, s.{m}) IS DISTINCT FROM s.{m}" for m in measures
    )
    return f"""
SELECT company_id, year, {", ".join(f"ifnull(c.{m}, s.{m}) AS {m}" for m in measures)},
    CASE WHEN id IS NULL THEN 'inserted' WHEN {has_changes} THEN 'updated' ELSE 'unchanged' END AS outcome, {_UPDATED_AT}
FROM {deduplicate_by_period(spec.name)} s
FULL JOIN (
    SELECT company_id, year, {latest_amounts} FROM ({with_company_id(STATEMENT_CELLS)})
    WHERE table_name = '{spec.name}' AND amount IS NOT NULL AND company_id IS NOT NULL
    GROUP BY company_id, year) c USING (company_id, year)"""


MERGED_PROFIT_AND_LOSS = _merged_statement(PROFIT_AND_LOSS)
_MERGED_TABLES = [
    *((spec, _merged_statement(spec)) for spec in STATEMENTS),
    (STOCK_PRICES, MERGED_PRICES),
]


def _corrected_measures(spec: TableSpec, merged_query: str) -> str:
    _, period = spec.natural_key
    measure_structs = (
        f"{{'measure': '{m}', 'old_value': s.{m}::DOUBLE, 'new_value': c.{m}::DOUBLE}}"
        for m in spec.measures
    )
    return f"""FROM (
        SELECT '{spec.name}' AS table_name, company_id, {period}::VARCHAR AS period, id IS NULL AS is_new_row,
            unnest([{", ".join(measure_structs)}], recursive := true)
        FROM ({merged_query}) c LEFT JOIN {deduplicate_by_period(spec.name, period)} s USING (company_id, {period}))
        WHERE old_value IS DISTINCT FROM new_value"""


def _counts_after_undo(spec: TableSpec, merged_query: str) -> str:
    key = ", ".join(spec.natural_key)
    original_count = f"(SELECT count(*) FROM {spec.name})"
    columns = ", ".join([key, *spec.measures, "updated_at"])
    unique_key_rows = f"SELECT {columns} FROM {spec.name} QUALIFY count(*) OVER (PARTITION BY {key}) = 1"
    return f"""WITH merged AS MATERIALIZED (SELECT {columns} FROM ({merged_query}))
        SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM merged) - count(*) AS rows_withdrawn,
            {original_count} - count(*) AS rows_restored, {original_count} AS rows_after, 0::BIGINT AS rows_differing
        FROM (FROM merged INTERSECT ({unique_key_rows}))"""


CORRECTED_MEASURES = union_all(_corrected_measures(*table) for table in _MERGED_TABLES)
COUNTS_AFTER_UNDO = union_all(_counts_after_undo(*table) for table in _MERGED_TABLES)


def _stats_after_write(write_no: int, inserted_filter: str, table_filter: str) -> str:
    return f"""SELECT {write_no} AS write_no, (SELECT count(*) FROM stock_prices WHERE {inserted_filter}) AS rows_inserted,
        count(*) AS table_rows, sum(volume)::BIGINT AS total_volume, max(price_date) AS latest_date
        FROM stock_prices WHERE {table_filter}"""


_EARLY = "price_date < DATE '2024-01-01'"
_CLOSED = "close_price IS NOT NULL"
TABLE_AFTER_EACH_WRITE = union_all(
    [
        _stats_after_write(1, _EARLY, _EARLY),
        _stats_after_write(2, f"({_EARLY}) IS NOT TRUE", "true"),
        _stats_after_write(3, "false", "true"),
        _stats_after_write(
            4, _CLOSED, f"{_CLOSED} OR NOT EXISTS (FROM stock_prices WHERE {_CLOSED})"
        ),
    ]
)


def _validation_cte(spec: TableSpec) -> str:
    row_key, parent = spec.id_column, spec.parent
    violates_rule = (
        f"{row_key} IN (SELECT row_key FROM ({union_all(_row_rule_violations(spec))}))"
    )
    valid_parent_ids = (
        parent and f"SELECT row_key FROM judged_{parent.name} WHERE outcome = 'kept'"
    )
    is_orphan = f"{parent.id_column} NOT IN ({valid_parent_ids})" if parent else "false"
    duplicate_key_conditions = (
        f"{row_key} > min({row_key}) OVER (PARTITION BY fault, {', '.join(key)}) AND {key[0]} IS NOT NULL"
        for key in spec.unique.values()
    )
    return f"""judged_{spec.name} AS (
        SELECT '{spec.name}' AS table_name, {row_key} AS row_key, copies,
            coalesce(fault, if({" OR ".join(duplicate_key_conditions) or "false"}, 'repeated_key', 'kept')) AS outcome
        FROM (
            SELECT *, CASE WHEN {violates_rule} THEN 'broken_rule' WHEN {is_orphan} THEN 'no_parent' END AS fault
            FROM (SELECT *, count(*) AS copies FROM {spec.name} GROUP BY ALL)))"""


REBUILD_OUTCOMES = f"""
WITH {", ".join(map(_validation_cte, TABLES.values()))}
{union_all(f"FROM judged_{name}" for name in TABLES)}"""


def _merged_rows(spec: TableSpec) -> str:
    outcome = "'removed'" if spec is COMPANIES else "'moved'"
    if period := {"company_year": "year", "company_date": "price_date"}.get(
        next(iter(spec.unique), None)
    ):
        outcome = f"""if(EXISTS (
            FROM {spec.name} s JOIN members m USING (company_id)
            WHERE m.group_id = g.group_id AND s.company_id < r.company_id AND s.{period} = r.{period}
        ), 'set_aside', 'moved')"""
    return f"""SELECT DISTINCT '{spec.name}' AS table_name, r.{spec.id_column} AS row_key,
        r.company_id AS old_company_id, group_id AS new_company_id, {outcome} AS outcome
        FROM {spec.name} r JOIN members g USING (company_id) WHERE r.company_id <> group_id"""


MERGED_COMPANY_ROWS = f"WITH members AS ({COMPANY_IDENTITY_GROUPS}) {union_all(map(_merged_rows, _CHECKED_TABLES))}"
