"""Incremental daily merges into a keyed table, with rollback when a merged date's input changes.

A batch number is the table's revision followed by the date as ``yyyyMMdd``, so merging a date again
within the same revision is a no-op. A rollback increments the revision.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tieout.operators.calendar import checkpoint_with_calendar
from tieout.sinks.inputs import InputLog
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import empty_table

REVISION_MULTIPLIER = 10**8


def get_batch_number(table: KeyedTable, day: date) -> int:
    """Return the batch number for a date in the table's current revision."""
    return (
        table.last_batch() or 0
    ) // REVISION_MULTIPLIER * REVISION_MULTIPLIER + _date_to_int(day)


def prepare_dates_to_merge(
    table: KeyedTable,
    versions: Mapping[date, int],
    only_dates: Sequence[date] | None = None,
) -> list[date]:
    """Roll back to before the earliest date whose input changed and return the unmerged dates.

    If ``only_dates`` is given, changes to other dates are deferred to a later run. Each step is
    idempotent, so a run can be interrupted at any point. If the rollback target has expired, all
    dates must be merged again.
    """
    input_log = InputLog(table.spark, f"{table.path}/inputs")
    if changed_dates := [
        day
        for day in input_log.changed(versions)
        if only_dates is None or day in only_dates
    ]:
        if table.has_batch(get_batch_number(table, changed_dates[0])):
            _roll_back(table, changed_dates[0])
        input_log.record(versions, changed_dates)
    last_merged_date_key = (table.last_batch() or 0) % REVISION_MULTIPLIER
    return sorted(
        day for day in input_log.versions if _date_to_int(day) > last_merged_date_key
    )


def iter_daily_batches(
    df: DataFrame, keep: Column | str = "true"
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each date in ``df`` in order, along with its rows that match the ``keep`` predicate."""
    filtered_df, calendar = checkpoint_with_calendar(df, keep)
    for day in calendar.dates:
        yield day, filtered_df.filter(col("as_of_date") == day)


def _roll_back(table: KeyedTable, before_date: date) -> None:
    target_batch = next(
        (
            batch
            for batch in table.history()
            if batch % REVISION_MULTIPLIER < _date_to_int(before_date)
        ),
        0,
    )
    snapshot_df = (
        table.read(target_batch)
        if target_batch
        else empty_table(table.spark, table.layout)
    )
    table.replace(
        snapshot_df,
        (table.last_batch() // REVISION_MULTIPLIER + 1) * REVISION_MULTIPLIER
        + target_batch % REVISION_MULTIPLIER,
    )


def _date_to_int(day: date) -> int:
    return int(f"{day:%Y%m%d}")
