"""Format typed values as display text for the operations desk."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when
from pyspark.sql.types import BooleanType, StringType, StructField

# The operations desk's labels for null, true and false.
MISSING, YES, NO = "NA", "Sim", "Não"
SEPARATOR = ";"


def format_display_value(field: StructField) -> Column:
    """Format a column as text: ISO dates, full decimals, and labels for booleans and nulls."""
    value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        text = when(value, YES).when(~value, NO)
    else:
        # Unlike cast, try_cast never uses scientific notation for decimals, regardless of ANSI mode.
        text = value.try_cast("string")
    return coalesce(text, lit(MISSING))


def format_delimited_line(fields: list[StructField]) -> Column:
    """Concatenate the formatted fields into one delimited line, quoting strings where needed."""
    cells = [
        (
            _quote_if_needed(format_display_value(field))
            if isinstance(field.dataType, StringType)
            else format_display_value(field)
        )
        for field in fields
    ]
    return concat_ws(SEPARATOR, *cells)


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(f'[{SEPARATOR}"\r\n]'), quoted).otherwise(text)
