"""The failure record schema shared by all rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FAILURE_COLUMNS = (
    "rule_id",
    "severity",
    "table_name",
    "column_name",
    "row_identifier",
    "expected",
    "actual",
)


def build_failure_columns(**values: Column | str) -> list[Column]:
    """Build the seven columns of a failure record from string literals or column expressions."""
    return [F.lit(values[name]).alias(name) for name in FAILURE_COLUMNS]


def format_row_identifier(*columns: str, **aliased_columns: str) -> Column:
    """Format columns as 'name=value' pairs that identify a row, e.g. 'company_id=7, year=null'."""
    columns_by_label = {**{name: name for name in columns}, **aliased_columns}
    pair_exprs = (
        f"'{label}=' || coalesce(CAST({name} AS string), 'null')"
        for label, name in columns_by_label.items()
    )
    return F.expr(f"concat_ws(', ', {', '.join(pair_exprs)})")
