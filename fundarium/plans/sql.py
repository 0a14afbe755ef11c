"""Pieces shared by the ``sql`` modules, which restate jobs in DuckDB SQL so that tests can compare the two."""

COMPANY_DIMENSION = """(
    SELECT company_id, company_name, ticker, sector_name
    FROM (SELECT DISTINCT * FROM companies) LEFT JOIN sectors USING (sector_id))"""


def deduplicate_by_period(table: str, period: str = "year") -> str:
    return f"""(
        SELECT * FROM {table} WHERE company_id IS NOT NULL AND {period} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY company_id, {period} ORDER BY id) = 1)"""


def select_latest_period(table: str, period: str = "year") -> str:
    return f"""(
        SELECT * FROM {deduplicate_by_period(table, period)}
        QUALIFY {period} = max({period}) OVER (PARTITION BY company_id))"""


def join_company_dimension(rows: str) -> str:
    return f"(SELECT * FROM {rows} JOIN {COMPANY_DIMENSION} USING (company_id))"


def round_sql(value: str, places: int = 2, half: float = 0.5) -> str:
    return (
        f"(sign({value}) * floor(abs({value}) * {10**places} + {half}) / {10**places})"
    )


def subtract_one_year(day: str) -> str:
    return f"""CASE WHEN month({day}) = 2 AND day({day}) = 29 THEN make_date(year({day}) - 1, 3, 1)
        ELSE make_date(year({day}) - 1, month({day}), day({day})) END"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
