"""Convert daily holder snapshots into validity periods (SCD Type 2)."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    lead,
    max_by,
    row_number,
)

from tieout.functions.amounts import QUANTITY_TYPE, total
from tieout.operators.calendar import Calendar, aggregate_consecutive_runs
from tieout.operators.compare import POSITION_KEYS
from tieout.operators.joins import lookup, materialize_dimension
from tieout.plans.feeds.readers import read_holder_positions
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import TableSchema
from tieout.workspace import checkpoint_df, make_unique_path

PERIODS_SCHEMA: TableSchema = {
    **dict.fromkeys(["participant", *POSITION_KEYS], "string"),
    "valid_from": "date",
    "valid_to": "date",
    "days": "bigint",
    "quantity": QUANTITY_TYPE,
}
FILE_DATES_SCHEMA: TableSchema = {
    "participant": "string",
    "as_of_date": "date",
    "next_date": "date",
}


class PositionHistory:
    """Persisted periods of constant custody quantity, with each participant's file dates."""

    def __init__(self, spark: SparkSession, path: str):
        keys = [*POSITION_KEYS, "participant", "valid_from"]
        self.periods = KeyedTable(spark, f"{path}/periods", PERIODS_SCHEMA, keys)
        self.files = KeyedTable(
            spark, f"{path}/files", FILE_DATES_SCHEMA, ["participant", "as_of_date"]
        )

    def rebuild(self, records: DataFrame) -> None:
        """Recompute the history from the holder records and overwrite the stored tables."""
        periods, file_dates = compute_constant_periods(records)
        self.periods.replace(periods)
        self.files.replace(file_dates)

    def as_of(self, dates: Iterable[date]) -> DataFrame:
        """Return the positions as of each date, with the ``file_date`` that last reported them.

        Positions are forward-filled over weekends, missing files and dates after the last file.
        No holder file is read.
        """
        lookup_dates = Calendar(dates).as_array()

        def explode_lookup_dates(
            df: DataFrame, start: Column, end: Column
        ) -> DataFrame:
            # The overlap predicate is pushed down so the scan can skip out-of-range periods.
            overlaps = (start <= array_max(lookup_dates)) & (
                end.isNull() | (end > array_min(lookup_dates))
            )
            dates_in_period = F.filter(
                lookup_dates, lambda day: (start <= day) & (end.isNull() | (end > day))
            )
            return df.filter(overlaps).withColumn(
                "lookup_date", explode(dates_in_period)
            )

        periods = explode_lookup_dates(
            self.periods.read(), col("valid_from"), col("valid_to")
        )
        files = explode_lookup_dates(
            self.files.read(), col("as_of_date"), col("next_date")
        )
        join_keys = ["lookup_date", "participant"]
        return lookup(periods, materialize_dimension(files), join_keys).selectExpr(
            *join_keys,
            *POSITION_KEYS,
            "quantity",
            "valid_from",
            "as_of_date AS file_date",
        )


def compute_constant_periods(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each position's periods of constant quantity and each participant's file dates."""
    # Records with a null key produce no position, but their dates still count towards the calendar.
    daily_totals = checkpoint_df(
        records.groupBy(*POSITION_KEYS, "participant", "as_of_date").agg(
            total("quantity").alias("quantity")
        )
    )
    participant_window = Window.partitionBy("participant").orderBy("as_of_date")
    calendars = (
        daily_totals.select("participant", "as_of_date")
        .distinct()
        .withColumn("day_no", row_number().over(participant_window))
        .withColumn("next_date", lead("as_of_date").over(participant_window))
    )
    indexed_positions = lookup(
        daily_totals.dropna(subset=list(POSITION_KEYS)),
        materialize_dimension(calendars),
        ["participant", "as_of_date"],
    )
    periods = aggregate_consecutive_runs(
        indexed_positions,
        [*POSITION_KEYS, "participant", "quantity"],
        col("day_no"),
        max_by("next_date", "as_of_date").alias("valid_to"),
    )
    return (
        periods.withColumnRenamed("start_date", "valid_from").select(*PERIODS_SCHEMA),
        calendars,
    )


def custody_position_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of constant custody quantity per participant, holder and instrument.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for an open period. Only dates
    on which the participant sent records count, so a missing file does not split a period.
    """
    periods, _ = compute_constant_periods(read_holder_positions(spark, data_dir))
    return periods


def custody_position_as_of(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily custody positions from the first holder file to the last, plus the run date."""
    history = PositionHistory(spark, make_unique_path(spark, "position-history"))
    history.rebuild(read_holder_positions(spark, data_dir))
    file_dates = Calendar.of(history.files.read()).dates or [rules.run_date]
    date_range = (
        file_dates[0] + timedelta(offset)
        for offset in range((file_dates[-1] - file_dates[0]).days + 1)
    )
    return history.as_of([*date_range, rules.run_date])
