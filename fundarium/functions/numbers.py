"""Numeric parsing and consistent rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundarium.functions.binding import let
from fundarium.functions.text import SPACE

# Spark's cast also accepts '12d', '0x1p3', 'inf' and 'nan', so validate against this pattern first.
NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
# Fast path: most cells match these patterns and can be cast directly.
_PLAIN_NUMBER_PATTERN = r"\A-?+\d{1,18}+(?:\.\d*+)?+\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}+(?:\.0*+)?+\z"

# Currency symbols and unit suffixes found in raw amounts. Units are stripped and never scale the amount.
CURRENCY_SYMBOLS = "₹$€£¥"
CURRENCY_UNITS = ("Cr", "Crore", "Lakh", "Mn", "M", "B", "K")

# Every double at or above this value is an integer.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def _extract_number_text(cell: Column) -> Column:
    """Return the trimmed cell if it is a valid decimal number, otherwise ''."""
    return F.regexp_extract(cell, rf"\A{SPACE}*+({NUMBER}){SPACE}*+\z", 1)


def _parse_finite_number(cell: Column) -> Column:
    number = let(
        _extract_number_text(cell), lambda text: F.when(text != "", text.cast("double"))
    )
    return let(number, lambda value: F.when(F.abs(value) < math.inf, value))


def to_number(cell: Column) -> Column:
    """Parse a finite decimal number such as '12.', '.5' or '1E3'. Return null otherwise, including for '1,000'."""
    return F.when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell.cast("double")).otherwise(
        _parse_finite_number(cell)
    )


def to_whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer without rounding. Return null for fractional or out-of-range values."""

    def extract_significant_digits(text: Column) -> Column:
        return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))

    def parse_exact_integer(text: Column) -> Column:
        # A double loses precision above 2^53, so round as a decimal instead. The significant
        # digits are unchanged only if the value had no fractional part.
        in_range = F.abs(text.cast("double")).between(0.5, 1e19)
        rounded = F.when(
            in_range, text.try_cast("decimal(38,0)").try_cast("bigint")
        ).otherwise(0)
        is_lossless = extract_significant_digits(text) == extract_significant_digits(
            rounded.cast("string")
        )
        return F.when((text != "") & is_lossless, rounded)

    integer_part = F.substring_index(cell, ".", 1).cast("bigint")
    return F.when(cell.rlike(_PLAIN_INTEGER_PATTERN), integer_part).otherwise(
        let(_extract_number_text(cell), parse_exact_integer)
    )


def clean_percentage(cell: Column) -> Column:
    """Parse a percentage without rescaling: '23.5 %' returns 23.5 and '0.235' returns 0.235."""
    return to_number(F.replace(F.replace(cell, F.lit(",")), F.lit("%")))


def clean_currency(cell: Column, scale: float = 1.0) -> Column:
    """Parse a currency amount and multiply it by ``scale``: '(₹1,500 Cr)' returns -1500.

    Parentheses around the whole cell and a leading minus each negate the value.
    """
    symbol_pattern = f"[{CURRENCY_SYMBOLS}]"
    unit_pattern = f"(?iu:{'|'.join(CURRENCY_UNITS)})"
    parens_pattern = rf"(?s)\A{SPACE}*+\((.*)\){SPACE}*+\z"
    minus_pattern = rf"\A{SPACE}*+-"

    def get_sign(text: Column, negation_pattern: str) -> Column:
        return F.when(text.rlike(negation_pattern), -1.0).otherwise(1.0)

    amount_text = F.regexp_replace(
        F.regexp_replace(cell, parens_pattern, "$1"), symbol_pattern, ""
    )
    fallback_amount = get_sign(cell, parens_pattern) * let(
        F.regexp_replace(amount_text, rf"{unit_pattern}{SPACE}*+\z|,", ""),
        lambda text: get_sign(text, minus_pattern)
        * _parse_finite_number(F.regexp_replace(text, minus_pattern, "")),
    )
    # Fast path: without parentheses, exponents or unusual whitespace, just strip non-numeric characters.
    is_simple = cell.rlike(
        rf"\A-?+{symbol_pattern}?+ ?+\d[\d,]{{0,30}}+(?:\.\d*+)?+ ?+{unit_pattern}?\z"
    )
    simple_amount = F.regexp_replace(cell, r"[^-.\d]++", "").cast("double")
    return _normalize_negative_zero(
        F.when(is_simple, simple_amount).otherwise(fallback_amount) * scale
    )


def round_half_away(value: Column | str, places: int = 2, half: float = 0.5) -> Column:
    """Round half away from zero, as ``sign(x) * floor(|x| * 10^places + half) / 10^places``.

    Unlike ``round``, which converts through a decimal string, this yields the same double in any engine.
    """
    factor = 10.0**places
    scaled = F.abs(value) * factor + half
    floored = F.when(
        scaled < _DOUBLE_INTEGER_THRESHOLD, F.floor(scaled).cast("double")
    ).otherwise(scaled)
    return _normalize_negative_zero(F.signum(value) * floored / factor)


def round_mean(mean: Column | str) -> Column:
    """Round a mean to two decimal places, with a tolerance for ties that summation order leaves just below a half."""
    return round_half_away(mean, half=0.500001)


def signed_log(value: Column) -> Column:
    """Apply a symmetric log transform: linear near zero and logarithmic for large magnitudes.

    Equivalent to ``asinh``, but avoids Spark returning negative infinity for large negative values.
    """
    return F.signum(value) * F.asinh(F.abs(value))


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
