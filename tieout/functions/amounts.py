"""Exact decimal arithmetic on quantities and money."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace

from tieout.functions.text import matches_when_trimmed

QUANTITY_TYPE = "decimal(28,8)"
MONEY_TYPE = "decimal(38,6)"

# The custodian's number format: empty, or up to 15 digits and 8 decimals, no thousands separator.
QUANTITY_PATTERN = "(?:-?[0-9]{1,15}(?:[,.][0-9]{1,8})?)?"


def is_readable_quantity(text: Column | str) -> Column:
    """Return whether a feed field is blank or a number in the custodian's format."""
    return matches_when_trimmed(text, QUANTITY_PATTERN)


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse a field that passes `is_readable_quantity` as a decimal, or null if it is blank.

    This never raises, because the optimizer may evaluate it before the filter that removes
    malformed lines.
    """
    return replace(text, lit(","), lit(".")).try_cast(QUANTITY_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def sum_quantity(quantity: Column | str) -> Column:
    """Sum quantities exactly, returning null if there are no non-null values.

    Spark widens a sum to precision 38 and would then drop a decimal place when two sums are
    subtracted, hiding a difference of 0.00000001. Casting back to `QUANTITY_TYPE` prevents that.
    """
    return F.sum(quantity).cast(QUANTITY_TYPE)


def total(quantity: Column | str) -> Column:
    """Sum quantities exactly, returning 0 if there are no non-null values."""
    return zero_if_null(sum_quantity(quantity))


def quantity_diff(custody_qty: Column | str, book_qty: Column | str) -> Column:
    """Return the custody quantity minus the book quantity, treating nulls as 0."""
    return (zero_if_null(custody_qty) - zero_if_null(book_qty)).cast(QUANTITY_TYPE)


def notional(unit_price: str, quantity: str) -> Column:
    """Return the face value (price times quantity), rounded half away from zero to six decimals."""
    return (col(unit_price) * col(quantity)).cast(MONEY_TYPE)
