"""Incrementally update a stored instrument reconciliation with late-posted lots.

Each row stores its on-time book total. Applying late lots sets the book total to that value plus
all late lots to date, so the update is idempotent and does not re-read any feed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tieout.functions.amounts import QUANTITY_TYPE, zero_if_null
from tieout.functions.dates import is_after_day
from tieout.ledgers import Ledgers
from tieout.operators.compare import (
    INSTRUMENT_DAY_KEYS,
    flag_one_sided,
    totals,
    with_diff,
)
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.inputs import InputLog, compute_input_versions
from tieout.sinks.keyed import KeyedTable
from tieout.sources.feeds import FUND_FEED, OMNIBUS_FEED
from tieout.sources.schemas import TableSchema
from tieout.sources.tables import Source, TableFolder, filter_by_dates
from tieout.workspace import make_unique_path, checkpoint_with_metric

RECONCILIATION_SCHEMA: TableSchema = {
    "as_of_date": "date",
    "instrument_code": "string",
    "custody_qty": QUANTITY_TYPE,
    "book_qty": QUANTITY_TYPE,
    "diff": QUANTITY_TYPE,
    "book_only": "boolean",
    "custody_only": "boolean",
    "on_time_qty": QUANTITY_TYPE,
}


def get_reconciliation_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the reconciliation table, keyed by instrument and date and partitioned by date."""
    return KeyedTable(
        spark,
        path,
        RECONCILIATION_SCHEMA,
        INSTRUMENT_DAY_KEYS,
        partition_by=["as_of_date"],
    )


def store_on_time_state(source: Source, rules: Rules, store: KeyedTable) -> None:
    """Reconcile all custody files against on-time lots and store the dates where either changed."""
    input_log = _get_input_log(store, "on_time")
    versions = compute_input_versions(
        source, [OMNIBUS_FEED, FUND_FEED], _read_lots(source, late=False)
    )
    if changed_dates := input_log.changed(versions):
        comparison = _build_ledgers(
            source, rules, changed_dates, late=False
        ).by_instrument
        updates = comparison.withColumn("on_time_qty", col("book_qty"))
        store.upsert(updates, removed=filter_by_dates(store.read(), changed_dates))
        input_log.record(versions, changed_dates)


def apply_late_postings(source: Source, rules: Rules, store: KeyedTable) -> DataFrame:
    """Upsert the rows changed by late lots and return their before and after values."""
    # Late lots must be reapplied to any date whose on-time state was recomputed.
    input_log = _get_input_log(store, "late")
    on_time_versions = _get_input_log(store, "on_time").versions
    versions = compute_input_versions(source, [], _read_lots(source, late=True))
    versions = {
        day: version ^ on_time_versions.get(day, 0) for day, version in versions.items()
    }
    changed_dates = input_log.changed(versions)
    late_totals = totals(
        _build_ledgers(source, rules, changed_dates, late=True).book_side,
        INSTRUMENT_DAY_KEYS,
    )
    existing_rows = filter_by_dates(store.read(), changed_dates)
    existing_rows = existing_rows.withColumnsRenamed(
        {"book_qty": "book_qty_before", "diff": "diff_before"}
    )
    updates = (
        late_totals.join(existing_rows, list(INSTRUMENT_DAY_KEYS), "left")
        .withColumn(
            "book_qty",
            (zero_if_null("on_time_qty") + col("quantity")).cast(QUANTITY_TYPE),
        )
        .filter("book_qty IS DISTINCT FROM book_qty_before")
    )
    updates, update_count = checkpoint_with_metric(
        flag_one_sided(with_diff(updates)), count("*")
    )
    if update_count:
        store.upsert(updates)
    if changed_dates:
        input_log.record(versions, changed_dates)
    return updates.selectExpr(
        "as_of_date",
        "instrument_code",
        "IF(diff_before IS NULL, 'inserted', 'updated') AS change",
        "book_qty_before",
        "book_qty AS book_qty_after",
        "diff_before",
        "diff AS diff_after",
    )


def rerun_after_late_postings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return instrument reconciliation changes caused by lots posted after their business date."""
    source = TableFolder(spark, data_dir)
    store = get_reconciliation_store(spark, make_unique_path(spark, "reconciliation"))
    store_on_time_state(source, rules, store)
    return apply_late_postings(source, rules, store)


def _get_input_log(store: KeyedTable, name: str) -> InputLog:
    return InputLog(store.spark, f"{store.path}/{name}_inputs")


def _read_lots(
    source: Source, late: bool, dates: Sequence[date] | None = None
) -> DataFrame:
    is_late = is_after_day("posted_at", "as_of_date")
    return source.read("position_history", dates).filter(is_late == late)


def _build_ledgers(
    source: Source, rules: Rules, dates: Sequence[date], late: bool
) -> Ledgers:
    return Ledgers(
        source, rules, dates, position_history=_read_lots(source, late, dates)
    )
