"""Date and fiscal year parsing, and calendar arithmetic on trading dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundarium.functions.binding import let
from fundarium.functions.numbers import NUMBER
from fundarium.functions.text import SPACE

FIRST_YEAR = 2000
LAST_YEAR = 2100

# Fiscal years end on 31 March.
FISCAL_YEAR_END_MONTH = 3

_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_MONTH_FIRST_DATE = rf"(\d\d?)/(\d\d?)/{_YEAR}"


def to_date(cell: Column) -> Column:
    """Parse a date in yyyy-MM-dd format, with an optional time, or in month/day/year format."""
    # Capture groups of the unmatched format are empty, so one replacement handles both formats.
    # Any other input is reduced to "--".
    date_pattern = (
        rf"(?s)\A(?:{SPACE}*+(?:{_ISO_DATE}|{_MONTH_FIRST_DATE}){SPACE}*+\z|.*+)"
    )
    iso_text = F.regexp_replace(cell, date_pattern, "$1$6-$2$4-$3$5")
    normalized = let(iso_text, lambda text: F.when(text != "--", text))
    return (
        F.when(cell.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), cell.cast("string"))
        .otherwise(normalized)
        .try_cast("date")
    )


def clean_fiscal_year(cell: Column) -> Column:
    """Parse a fiscal year into its end year: 'FY24', '2023-24', 'Mar 2024' and 2024.0 all return 2024."""
    # Supported formats, in order: 'FY24' or '2023-24'; a year embedded in text; a plain number.
    patterns = (
        rf"{SPACE}*+(?:FY|\d{{4}}{SPACE}*+[-/]){SPACE}*+(\d{{2,4}}){SPACE}*+\z",
        rf"(?=[^A-Z]*+[A-Z])(?>.*?(?=\d{{4}}))(20\d\d|{LAST_YEAR}).*+",
        rf"{SPACE}*+({NUMBER}){SPACE}*+\z",
    )
    # Extract the digits of the first matching pattern in one pass. A fiscal year suffix, which
    # may omit the century, goes before the space; any other match goes after it.
    digits = F.regexp_replace(
        F.upper(cell), rf"(?s)\A(?:{'|'.join(patterns)}|.*+)", "$1 $2$3"
    )

    def to_full_year(text: Column) -> Column:
        number = text.cast("double")
        return (
            F.when(text == " ", None)
            .when(text.endswith(" ") & (number < 100), number + 2000)
            .otherwise(number)
        )

    def null_if_out_of_range(year: Column) -> Column:
        return F.when((year >= FIRST_YEAR) & (year < LAST_YEAR + 1), year.cast("int"))

    return let(let(digits, to_full_year), null_if_out_of_range)


def year_earlier(day: Column | str) -> Column:
    """Return the same date one year earlier. 29 February maps to 1 March."""
    return F.date_add(F.add_months(F.trunc(day, "month"), -12), F.dayofmonth(day) - 1)


def fiscal_year_of(day: Column | str) -> Column:
    """Return the fiscal year of a date, identified by the calendar year in which it ends."""
    return F.year(day) + (F.month(day) > FISCAL_YEAR_END_MONTH).cast("int")


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    micros = F.unix_micros(moment)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )
