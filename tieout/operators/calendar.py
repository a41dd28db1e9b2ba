"""Business calendars and aggregation over runs of consecutive business dates."""

from collections.abc import Iterable, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_set, count, get, lit

from tieout.operators.rows import union_all
from tieout.workspace import checkpoint_with_metric


class Calendar:
    """The distinct business dates of a dataset, in ascending order.

    The calendar has one entry per day regardless of row count, so it is embedded in the query
    plan as a literal and looking up an adjacent date needs no join.
    """

    def __init__(self, dates: Iterable[date]):
        self.dates = sorted(set(dates))

    @classmethod
    def of(cls, *dfs: DataFrame) -> "Calendar":
        """Build a calendar from the distinct ``as_of_date`` values across the DataFrames."""
        dates_df = union_all(*(df.select("as_of_date") for df in dfs)).distinct()
        return cls(row.as_of_date for row in dates_df.collect())

    def widened(self, num_weekdays: int) -> "Calendar":
        """Return a calendar extended by ``num_weekdays`` weekdays before and after each date.

        All existing dates must be weekdays.
        """
        offsets = range(-num_weekdays, num_weekdays + 1)
        return Calendar(
            np.busday_offset(day, n).item() for day in self.dates for n in offsets
        )

    def as_array(self) -> Column:
        """Return all dates as an array literal."""
        return lit([day.isoformat() for day in self.dates]).cast("array<date>")

    def position(self, date_col: str) -> Column:
        """Return the zero-based index of a date in the calendar."""
        return (array_position(self.as_array(), col(date_col)) - 1).cast("int")

    def before(self, date_col: str) -> Column:
        """Return the previous business date, or null for the first date."""
        return get(self.as_array(), self.position(date_col) - 1)

    def after(self, date_col: str) -> Column:
        """Return the next business date, or null for the last date."""
        return get(self.as_array(), self.position(date_col) + 1)


def checkpoint_with_calendar(
    df: DataFrame, keep: Column | str = "true"
) -> tuple[DataFrame, Calendar]:
    """Checkpoint the rows matching ``keep`` and collect the calendar of all rows in one pass."""
    filtered, dates = checkpoint_with_metric(
        df, collect_set(col("as_of_date").cast("string")), keep
    )
    return filtered, Calendar(map(date.fromisoformat, dates))


def aggregate_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: Column, *aggs: Column
) -> DataFrame:
    """Return one row per key and run of consecutive ``position`` values (gaps and islands).

    Each run has ``start_date``, ``end_date``, ``days`` and the given aggregates. The input must
    have at most one row per key and date, so no window partition is larger than the calendar.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("as_of_date"))
    return (
        df.withColumn("run", position - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("as_of_date").alias("start_date"),
            F.max("as_of_date").alias("end_date"),
            count("*").alias("days"),
            *aggs,
        )
        .drop("run")
    )
