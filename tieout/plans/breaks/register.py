"""Holder break register: a persisted table updated with each day's reconciliation results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.amounts import QUANTITY_TYPE
from tieout.ledgers import Ledgers
from tieout.operators.compare import BREAK_PREDICATE, POSITION_KEYS, POSITION_DAY_KEYS
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.daily import (
    get_batch_number,
    prepare_dates_to_merge,
    iter_daily_batches,
)
from tieout.sinks.inputs import compute_input_versions
from tieout.sinks.keyed import KeyedTable
from tieout.sources.feeds import FUND_FEED, HOLDER_FEED, REGISTRY_FEED
from tieout.sources.schemas import TableSchema
from tieout.workspace import make_unique_path

REGISTER_SCHEMA: TableSchema = {
    "tax_id": "string",
    "instrument_code": "string",
    "status": "string",
    "first_date": "date",
    "last_date": "date",
    "closed_date": "date",
    "days_broken": "bigint",
    "times_opened": "bigint",
    "last_diff": QUANTITY_TYPE,
}


def get_break_register(spark: SparkSession, path: str) -> KeyedTable:
    """Return the register table, with one row per holder and instrument that ever had a break."""
    return KeyedTable(spark, path, REGISTER_SCHEMA, POSITION_KEYS)


def merge_breaks(register: KeyedTable, breaks: DataFrame, as_of_date: date) -> None:
    """Open, update or reopen entries with a break on ``as_of_date``; close all other open entries.

    Entries that stay closed are not rewritten. Merging an already merged date is a no-op.
    """
    date_literal = f"DATE '{as_of_date}'"
    affected_entries = (
        register.read()
        .join(breaks.select(*POSITION_KEYS, "diff"), list(POSITION_KEYS), "full")
        .selectExpr("*", "diff IS NOT NULL AS broken", "status <=> 'open' AS was_open")
        .filter("broken OR was_open")
    )
    updates = affected_entries.selectExpr(
        *POSITION_KEYS,
        "IF(broken, 'open', 'closed') AS status",
        f"coalesce(first_date, {date_literal}) AS first_date",
        f"IF(broken, {date_literal}, last_date) AS last_date",
        f"IF(broken, NULL, {date_literal}) AS closed_date",
        "zeroifnull(days_broken) + int(broken) AS days_broken",
        "zeroifnull(times_opened) + int(NOT was_open) AS times_opened",
        "coalesce(diff, last_diff) AS last_diff",
    )
    register.upsert(updates, get_batch_number(register, as_of_date))


def update_break_register(ledgers: Ledgers, path: str) -> DataFrame:
    """Merge unprocessed business dates into the register in date order, and return the register.

    If a file or lot arrives for an already merged date, that date and all later ones are
    reprocessed.
    """
    register = get_break_register(ledgers.spark, path)
    versions = compute_input_versions(
        ledgers.source, [FUND_FEED, HOLDER_FEED, REGISTRY_FEED], ledgers.history
    )
    if dates := prepare_dates_to_merge(register, versions, ledgers.dates):
        comparison = Ledgers(ledgers.source, ledgers.rules, dates).by_holder
        for as_of_date, breaks in iter_daily_batches(
            comparison.select(*POSITION_DAY_KEYS, "diff"), keep=BREAK_PREDICATE
        ):
            merge_breaks(register, breaks, as_of_date)
    return register.read()


def break_register_upsert(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the register with daily upserts, tracking each break's dates and occurrence count."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    return update_break_register(ledgers, make_unique_path(spark, "break-register"))
