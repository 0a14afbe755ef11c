"""Cell lookup by header in sheet rows.

Each row stores its sheet's ``headers`` alongside its own ``cells``, so any number of layouts can
be read in one scan without collecting headers to the driver.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheet and CSV exports use for missing values.
NULL_TOKENS = ("", "N/A", "n/a", "#N/A", "NA", "NULL", "null", "NaN", "nan", "None")

_MISSING_COLUMN_INDEX = 2**31 - 1


def _first_match_index(*positions: Column) -> Column:
    """Return the smallest 1-based position as a 0-based index. 0 (not found) wraps to an out-of-range index."""
    indexes = [
        (position - 1).bitwiseAND(_MISSING_COLUMN_INDEX) for position in positions
    ]
    return (F.least(*indexes) if len(indexes) > 1 else indexes[0]).cast("int")


def find_column_by_name(*names: str) -> Column:
    """Return the 0-based index of the first header that equals one of ``names``."""
    return _first_match_index(*(F.array_position("headers", name) for name in names))


def get_cell_by_header(*names: str) -> Column:
    """Return the cell for the first header that equals one of ``names``, or null if the header or cell is missing."""
    return F.get("cells", find_column_by_name(*names))


def find_column_matching(predicate: Callable[..., Column]) -> Column:
    """Return the 0-based index of the first header matching ``predicate``, which may also take the header's index."""
    return _first_match_index(F.array_position(F.transform("headers", predicate), True))


def get_cell_matching(predicate: Callable[..., Column]) -> Column:
    """Return the cell for the first header matching ``predicate``."""
    return F.get("cells", find_column_matching(predicate))


def names_ticker(header: Column) -> Column:
    """Return whether a header contains 'ticker', ignoring case."""
    return F.lower(header).contains("ticker")


def replace_null_tokens(
    cells: Column | str, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Replace any of ``null_tokens`` in an array of cells with null."""
    return F.transform(cells, lambda cell: F.when(~cell.isin(*null_tokens), cell))
