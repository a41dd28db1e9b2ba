"""Core reconciliation logic: sum custody and book quantities by key and compute the difference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from tieout.functions.amounts import zero_if_null, quantity_diff, sum_quantity, total
from tieout.operators.rows import union_all

# The date comes last because it has low cardinality and Spark sorts on a prefix of the first key.
INSTRUMENT_DAY_KEYS = ("instrument_code", "as_of_date")
HOLDER_DAY_KEYS = ("tax_id", "as_of_date")
POSITION_KEYS = ("tax_id", "instrument_code")
POSITION_DAY_KEYS = (*POSITION_KEYS, "as_of_date")

BREAK_PREDICATE = "diff <> 0"


def totals(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``quantity`` by key, ignoring rows with a null key."""
    valid_df = positions.dropna(subset=list(keys))
    return valid_df.groupBy(*keys).agg(total("quantity").alias("quantity"))


def reconcile(
    custody: DataFrame, book: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``custody_qty``, ``book_qty``, any extra aggregates and ``diff`` for each key.

    A side's total is null if it has no rows, and 0 if all its quantities are null. Rows with a
    null key are ignored. The sides are unioned and aggregated together, which is equivalent to a
    full outer join of their totals, needs only one shuffle of partial sums, and supports streaming.
    """
    unioned = union_all(
        custody.withColumn("custody_qty", zero_if_null("quantity")),
        book.withColumn("book_qty", zero_if_null("quantity")),
    )
    qty_aggs = [sum_quantity(name).alias(name) for name in ("custody_qty", "book_qty")]
    aggregated = (
        unioned.dropna(subset=list(keys)).groupBy(*keys).agg(*qty_aggs, *extra_aggs)
    )
    return with_diff(aggregated)


def with_diff(df: DataFrame) -> DataFrame:
    """Compute ``diff`` from ``custody_qty`` and ``book_qty``."""
    return df.withColumn("diff", quantity_diff("custody_qty", "book_qty"))


def flag_one_sided(comparison: DataFrame) -> DataFrame:
    """Add ``book_only`` and ``custody_only``: present on that side, null or zero on the other."""
    return comparison.withColumns(
        {
            "book_only": isnotnull("book_qty") & (zero_if_null("custody_qty") == 0),
            "custody_only": isnotnull("custody_qty") & (zero_if_null("book_qty") == 0),
        }
    )


def breaks_only(comparison: DataFrame) -> DataFrame:
    """Return the rows that do not reconcile. No tolerance is applied."""
    return comparison.filter(BREAK_PREDICATE)
