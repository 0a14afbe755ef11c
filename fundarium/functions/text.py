"""Text cleaning functions. Each accepts any cell and returns null for invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundarium.functions.binding import let

# Whitespace means Unicode whitespace plus the four ASCII separators U+001C..U+001F.
_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{_SPACES}]"
NOT_SPACE = f"[^{_SPACES}]"

_LINE_ENDS = r"\r\n\x85\x{2028}\x{2029}"
_INLINE_SPACE = f"[{SPACE}&&[^{_LINE_ENDS}]]"
# The lookbehind keeps matching linear-time on long runs of spaces not followed by a line break.
_PADDED_LINE_END = rf"(?:(?<!{_INLINE_SPACE}){_INLINE_SPACE}++)?(?:\r\n|[{_LINE_ENDS}]){_INLINE_SPACE}*+"

# Suffixes that data vendors append to a ticker to identify its exchange.
EXCHANGE_SUFFIXES = ("NS", "BO", "NSE", "BSE", "MCX")
MAX_TICKER_LENGTH = 20

# A name is converted to title case if more than this percentage of its letters are uppercase.
UPPERCASE_THRESHOLD_PERCENT = 70


def strip(cell: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(cell, rf"(?s){NOT_SPACE}.*(?<!{SPACE})", 0)


def null_if_empty(text: Column) -> Column:
    """Convert an empty string to null."""
    return let(text, lambda value: F.when(value != "", value))


def _cast_to_string(cell: Column) -> Column:
    """Cast a cell to string. A floating-point NaN becomes null, but the string 'NaN' is preserved."""
    text = cell.cast("string")
    return F.when(~F.typeof(cell).isin("float", "double") | (text != "NaN"), text)


def clean_missing(cell: Column) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return null_if_empty(strip(_cast_to_string(cell)))


def clean_ticker(cell: Column) -> Column:
    """Normalize a ticker to its canonical form: ``' q&z.ns '`` returns ``'Q&Z'``."""
    removal_pattern = rf"\.(?:{'|'.join(EXCHANGE_SUFFIXES)})\z|[^A-Z0-9&-]"
    symbol = F.regexp_replace(
        F.upper(strip(_cast_to_string(cell))), removal_pattern, ""
    )
    canonical = null_if_empty(F.substring(symbol, 1, MAX_TICKER_LENGTH))
    is_canonical = cell.rlike(rf"\A[A-Z0-9&-]{{1,{MAX_TICKER_LENGTH}}}+\z")
    return F.when(is_canonical, cell.cast("string")).otherwise(canonical)


def clean_company_name(cell: Column) -> Column:
    """Normalize a name to one single-spaced line, converting it to title case if it is mostly uppercase."""

    def normalize_case(name: Column) -> Column:
        uppercase_count = F.regexp_count(name, F.lit(r"[\p{L}&&\p{IsUppercase}]"))
        letter_count = F.regexp_count(name, F.lit(r"\p{L}"))
        is_mostly_uppercase = uppercase_count * 100.0 > letter_count * float(
            UPPERCASE_THRESHOLD_PERCENT
        )
        return F.when(is_mostly_uppercase, _title_case(name)).when(name != "", name)

    printable = F.regexp_replace(_cast_to_string(cell), r"[\x00-\x1f\x7f]", "")
    return let(F.trim(F.regexp_replace(printable, f"{SPACE}++", " ")), normalize_case)


def _title_case(text: Column) -> Column:
    """Capitalize every run of letters, including those after '&' and '-', which ``initcap`` would miss."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def clean_text(cell: Column, max_length: int | None = None) -> Column:
    """Remove control characters and extra whitespace from free text, and normalize line endings to LF.

    If ``max_length`` is set, the cleaned result is truncated to that many code points.
    """
    printable = F.regexp_replace(
        _cast_to_string(cell), r"[\x00-\x1f\x7f&&[^\t\n\r]]", ""
    )
    single_spaced = F.regexp_replace(printable, r"[ \t]{2,}+|\t", " ")
    normalized = null_if_empty(
        strip(F.regexp_replace(single_spaced, _PADDED_LINE_END, "\n"))
    )
    is_normalized = _cast_to_string(cell).rlike(r"\A[!-~]++(?: [!-~]++)*+\z")
    cleaned = F.when(is_normalized, cell.cast("string")).otherwise(normalized)
    return cleaned if max_length is None else F.substring(cleaned, 1, max_length)


def clean_url(cell: Column) -> Column:
    """Lowercase a URL's scheme and host. Return null if it lacks an HTTP(S) scheme or a dotted host."""
    label_char = f"[^./{_SPACES}]"

    def normalize(url: Column) -> Column:
        origin, path = (
            F.regexp_extract(url, r"\A([^/]++//[^/]++)([^\n]*+)", group)
            for group in (1, 2)
        )
        return F.when(
            url.rlike(rf"\A(?i:https?)://{label_char}++\.{label_char}"),
            F.concat(F.lower(origin), path),
        )

    return let(strip(cell), normalize)
