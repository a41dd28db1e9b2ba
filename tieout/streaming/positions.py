"""Streaming custody and book totals, updated incrementally as files and postings arrive.

The totals are stored in tables rather than in Spark's state store. Stateful streams run without
adaptive query execution, so the upstream joins could not split partitions skewed by a widely held
security. Without a watermark, the state would also grow by a full book snapshot every day.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout.functions.amounts import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    notional,
    zero_if_null,
    sum_quantity,
    total,
)
from tieout.functions.dates import is_after_day
from tieout.ledgers import Ledgers
from tieout.operators.calendar import Calendar, checkpoint_with_calendar
from tieout.operators.compare import (
    INSTRUMENT_DAY_KEYS,
    breaks_only,
    reconcile,
    with_diff,
)
from tieout.operators.joins import lookup
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.keyed import KeyedTable
from tieout.streaming.job import UpsertJob
from tieout.workspace import checkpoint_df


class InstrumentDifferences(UpsertJob):
    """Maintains a table of instrument breaks, deleting each once custody and book match."""

    layout = {
        "as_of_date": "date",
        "instrument_code": "string",
        "custody_qty": QUANTITY_TYPE,
        "book_qty": QUANTITY_TYPE,
        "diff": QUANTITY_TYPE,
    }
    keys = INSTRUMENT_DAY_KEYS

    @property
    def totals(self) -> KeyedTable:
        """Custody and book totals for all instruments, including those that currently match."""
        return replace(
            self.table, path=f"{self.folder}/totals", partition_by=["as_of_date"]
        )

    def changes(self) -> DataFrame:
        streams = {
            table: self.source.stream(table)
            for table in ("omnibus_lines", "fund_lines")
        }
        custody_df = Ledgers(self.source, self.rules, **streams).account_positions
        lots_df = self.source.stream("position_history").drop(
            "maturity_date", "posted_at"
        )
        return union_all(custody_df.select(*INSTRUMENT_DAY_KEYS, "quantity"), lots_df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, calendar = checkpoint_with_calendar(
            batch_df.groupBy(*INSTRUMENT_DAY_KEYS, "client_id", "security_id").agg(
                total("quantity").alias("quantity")
            )
        )
        book_df = Ledgers(self.source, self.rules).in_scope(
            incoming_df.drop("instrument_code")
        )
        increments_df = checkpoint_df(
            reconcile(incoming_df.filter("security_id IS NULL"), book_df, self.keys)
        )
        totals_df = (
            union_all(
                increments_df, _read_rows_for_keys(self.totals, increments_df, calendar)
            )
            .groupBy(*self.keys)
            .agg(
                *(
                    sum_quantity(col_name).alias(col_name)
                    for col_name in ("custody_qty", "book_qty")
                )
            )
        )
        self.totals.upsert(with_diff(totals_df), batch_id)
        # Re-read the stored totals: after a restart, they may have already included this batch.
        updated_df = _read_rows_for_keys(self.totals, increments_df, calendar)
        resolved_df = _read_rows_for_keys(
            self.table, updated_df.filter("diff = 0"), calendar
        )
        self.table.upsert(breaks_only(updated_df), batch_id, removed=resolved_df)


class BookHoldings(UpsertJob):
    """Maintains daily lot counts and notional value per client, without applying scope rules."""

    layout = {
        "as_of_date": "date",
        "client_id": "bigint",
        "lots": "bigint",
        "late_lots": "bigint",
        "unvalued_lots": "bigint",
        "notional": MONEY_TYPE,
        "last_posted_at": "timestamp_ntz",
    }
    keys = ("client_id", "as_of_date")
    partition_by = ("as_of_date",)

    def changes(self) -> DataFrame:
        return self.source.stream("position_history").drop("maturity_date")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        prices_df = self.source.read("securities").select("security_id", "unit_price")
        lot_notional = notional("unit_price", "quantity")
        lots_df = lookup(batch_df, prices_df, ["security_id"]).select(
            *self.keys,
            lit(1).alias("lots"),
            is_after_day("posted_at", "as_of_date").cast("int").alias("late_lots"),
            lot_notional.isNull().cast("int").alias("unvalued_lots"),
            zero_if_null(lot_notional).alias("notional"),
            col("posted_at").alias("last_posted_at"),
        )
        increments_df, calendar = checkpoint_with_calendar(self._add_up(lots_df))
        existing_df = _read_rows_for_keys(self.table, increments_df, calendar)
        self.table.upsert(self._add_up(union_all(increments_df, existing_df)), batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sum_cols = ("lots", "late_lots", "unvalued_lots", "notional")
        return df.groupBy(*self.keys).agg(
            *(F.sum(col_name).alias(col_name) for col_name in sum_cols),
            F.max("last_posted_at").alias("last_posted_at"),
        )


def _read_rows_for_keys(
    table: KeyedTable, keys_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the table rows whose keys are in ``keys_df``, reading only the calendar's dates."""
    existing_df = table.read().filter(col("as_of_date").isin(calendar.dates))
    return existing_df.join(keys_df, list(table.keys), "left_semi")


def stream_reconcile_instruments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the custody and book streams and return the resulting instrument breaks."""
    return InstrumentDifferences.replay(spark, data_dir, rules)


def stream_book_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the postings stream and return daily book value and late lot counts per client."""
    return BookHoldings.replay(spark, data_dir)
