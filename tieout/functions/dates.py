"""Business-day arithmetic and the custodian's date formats. Holidays are not modelled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    date_sub,
    equal_null,
    floor,
    lit,
    overlay,
    unix_date,
    when,
)

from tieout.functions.text import matches_when_trimmed, strip

MONDAY, FRIDAY = 0, 4
YYYYMMDD_PATTERN = "(?!0000)[0-9]{8}"


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` falls on Monday through Friday."""
    return F.weekday(day) <= FRIDAY


def previous_business_day(day: Column | str) -> Column:
    """Return the date reconciled by a run on ``day``: Friday for a Monday, else the day before."""
    return date_sub(day, when(F.weekday(day) == MONDAY, 3).otherwise(1))


def next_business_day(day: Column | str) -> Column:
    """Return the first weekday after ``day``."""
    weekday = F.weekday(day)
    return date_add(day, when(weekday >= FRIDAY, 7 - weekday).otherwise(1))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, F.weekday(day))


def business_day_index(day: Column | str) -> Column:
    """Return a sequential weekday index, in which Friday and the next Monday are consecutive."""
    return floor(unix_date(week_start(day)) / 7) * 5 + F.weekday(day)


def is_after_day(timestamp: str, day: str) -> Column:
    """Return whether a timestamp falls on a later date than ``day``."""
    return col(timestamp).cast("date") > col(day)


def date_stamp(day: Column | str, short: bool = False) -> Column:
    """Format a date as ``yyyyMMdd`` (output folders), or ``yyMMdd`` (feed file names) if short."""
    return date_format(day, "yyMMdd" if short else "yyyyMMdd")


def format_compact_date(compact_date: Column, separator: str = "-") -> Column:
    """Insert a separator between the year, month and day of a ``yyyyMMdd`` string."""
    separator_col = lit(separator)
    return overlay(overlay(compact_date, separator_col, 7, 0), separator_col, 5, 0)


def parse_compact_date(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` field, returning null for other formats and invalid dates."""
    parsed_date = format_compact_date(strip(text)).try_cast("date")
    return when(matches_when_trimmed(text, YYYYMMDD_PATTERN), parsed_date)


def maturity_match_status(
    custody_maturity: Column | str, book_maturity: Column | str
) -> Column:
    """Return ``OK`` if the maturities are equal or both null, otherwise ``X``."""
    return when(equal_null(custody_maturity, book_maturity), "OK").otherwise("X")
