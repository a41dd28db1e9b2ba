"""Streaming jobs over the custodian's files, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    max_by,
    sequence,
    when,
)

from tieout.errors import SplitFileError
from tieout.functions.amounts import QUANTITY_TYPE, total
from tieout.functions.dates import is_weekday, next_business_day, business_day_index
from tieout.operators.calendar import (
    aggregate_consecutive_runs,
    checkpoint_with_calendar,
)
from tieout.operators.compare import POSITION_KEYS, totals
from tieout.operators.custody import own_account_positions
from tieout.operators.joins import semi_join, lookup
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.keyed import KeyedTable
from tieout.sources.feeds import (
    FUND_FEED,
    HOLDER_FEED,
    OMNIBUS_FEED,
    REGISTRY_FEED,
    read_records,
    with_file_metadata,
)
from tieout.sources.tables import filter_by_dates
from tieout.streaming.job import UpsertJob
from tieout.workspace import checkpoint_df

# The feeds that each segment requires before it can be reconciled.
SEGMENTS = {
    "managed": {"positions_at": OMNIBUS_FEED, "companion_at": HOLDER_FEED},
    "fund": {"positions_at": FUND_FEED, "companion_at": REGISTRY_FEED},
}
PARKING_KEY_COLUMNS = ("instrument_code", "account")


class FeedReadiness(UpsertJob):
    """Tracks the arrival times of both required files per segment, participant and date."""

    layout = {
        "segment": "string",
        "participant": "string",
        "as_of_date": "date",
        "positions_at": "timestamp_ntz",
        "companion_at": "timestamp_ntz",
        "ready_at": "timestamp_ntz",
        "line_count": "bigint",
    }
    keys = ("participant", "segment", "as_of_date")

    def changes(self) -> DataFrame:
        lines_df = union_all(
            *(
                with_file_metadata(self.source.stream(feed.table), feed).selectExpr(
                    f"'{segment}' AS segment",
                    "participant",
                    "as_of_date",
                    f"received_at AS {arrival_column}",
                )
                for segment, feeds in SEGMENTS.items()
                for arrival_column, feed in feeds.items()
            )
        )
        arrivals_df = lines_df.groupBy(*self.keys).agg(
            F.max("positions_at").alias("positions_at"),
            F.max("companion_at").alias("companion_at"),
            count("*").alias("line_count"),
        )
        has_both_files = isnotnull("positions_at") & isnotnull("companion_at")
        latest_arrival = greatest("positions_at", "companion_at")
        return arrivals_df.withColumn("ready_at", when(has_both_files, latest_arrival))


class LatestCustody(UpsertJob):
    """Maintains each position as of the latest date on which it was reported.

    Headers and trailers are identified by position, so a file that reappears in a later
    micro-batch raises `SplitFileError`.
    """

    layout = {
        "participant": "string",
        "tax_id": "string",
        "instrument_code": "string",
        "as_of_date": "date",
        "quantity": QUANTITY_TYPE,
    }
    keys = (*POSITION_KEYS, "participant")
    newest_by = ("as_of_date",)

    @property
    def latest_dates(self) -> KeyedTable:
        """Each participant's latest date, stored separately to avoid rewriting stale positions daily."""
        schema = {"participant": "string", "latest_date": "date"}
        path = f"{self.folder}/latest_dates"
        return KeyedTable(
            self.spark, path, schema, ["participant"], newest_by=["latest_date"]
        )

    def changes(self) -> DataFrame:
        return self.source.stream(HOLDER_FEED.table)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._claim_files(batch_df, batch_id)
        daily_totals_df = checkpoint_df(
            read_records(batch_df, HOLDER_FEED)
            .groupBy(*self.keys, "as_of_date")
            .agg(total("quantity").alias("quantity"))
        )
        latest_dates_df = daily_totals_df.groupBy("participant").agg(
            F.max("as_of_date").alias("latest_date")
        )
        positions_df = (
            daily_totals_df.dropna(subset=list(POSITION_KEYS))
            .groupBy(*self.keys)
            .agg(
                F.max("as_of_date").alias("as_of_date"),
                max_by("quantity", "as_of_date").alias("quantity"),
            )
        )
        self.latest_dates.upsert(latest_dates_df, batch_id)
        self.table.upsert(positions_df, batch_id)

    def result(self) -> DataFrame:
        positions_df = lookup(
            self.table.read(), self.latest_dates.read(), ["participant"]
        )
        return positions_df.selectExpr(
            *self.layout, "as_of_date = latest_date AS is_current"
        )

    def _claim_files(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = {"file_name": "string"}
        seen_files = KeyedTable(
            self.spark, f"{self.folder}/files", schema, ["file_name"]
        )
        if not seen_files.has_batch(batch_id):
            file_names_df = checkpoint_df(
                with_file_metadata(batch_df.select("file_name").distinct(), HOLDER_FEED)
            )
            if duplicate := semi_join(
                seen_files.read(), file_names_df, ["file_name"]
            ).first():
                raise SplitFileError(
                    f"{duplicate.file_name} came in two batches; it must come whole"
                )
            seen_files.upsert(file_names_df, batch_id)


class OwnAccountAlerts(UpsertJob):
    """Maintains daily balances of the firm's own account and recomputes alerts when they change.

    Whether a day is part of an alert depends only on the two weekdays before and after it. Each
    micro-batch therefore reads only the balances within that window of its own dates, and
    reconstructs all other days from the stored alerts.
    """

    layout = {
        "account": "string",
        "instrument_code": "string",
        "start_date": "date",
        "alert_date": "date",
        "last_date": "date",
        "days": "bigint",
        "last_quantity": QUANTITY_TYPE,
    }
    keys = (*PARKING_KEY_COLUMNS, "start_date")

    @property
    def balances(self) -> KeyedTable:
        schema = {
            **dict.fromkeys(PARKING_KEY_COLUMNS, "string"),
            "as_of_date": "date",
            "quantity": QUANTITY_TYPE,
        }
        path = f"{self.folder}/balances"
        keys = [*PARKING_KEY_COLUMNS, "as_of_date"]
        return KeyedTable(self.spark, path, schema, keys, partition_by=["as_of_date"])

    def changes(self) -> DataFrame:
        omnibus_df = read_records(self.source.stream(OMNIBUS_FEED.table), OMNIBUS_FEED)
        own_account_df = own_account_positions(omnibus_df, self.rules).filter(
            is_weekday("as_of_date")
        )
        return totals(own_account_df, self.balances.keys)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df, calendar = checkpoint_with_calendar(batch_df)
        self.balances.upsert(changed_df, batch_id)
        date_window = calendar.widened(2)
        balances_df = semi_join(
            filter_by_dates(self.balances.read(), date_window.dates),
            changed_df,
            PARKING_KEY_COLUMNS,
        )

        alert_weekdays = F.filter(sequence("start_date", "last_date"), is_weekday)
        overlapping_alerts_df = self.table.read().filter(
            arrays_overlap(alert_weekdays, date_window.as_array())
        )
        affected_alerts_df = semi_join(
            overlapping_alerts_df, changed_df, PARKING_KEY_COLUMNS
        )
        # Outside the window, only an alert's last day can end a run, so only its quantity matters.
        outside_window_df = affected_alerts_df.select(
            *PARKING_KEY_COLUMNS,
            explode(array_except(alert_weekdays, date_window.as_array())).alias(
                "as_of_date"
            ),
            col("last_quantity").alias("quantity"),
        )
        self.table.upsert(
            detect_parking_alerts(union_all(balances_df, outside_window_df)),
            batch_id,
            removed=affected_alerts_df,
        )


def detect_parking_alerts(balances_df: DataFrame) -> DataFrame:
    """Find runs of three or more consecutive weekdays with a positive balance, alerting on the third."""
    runs_df = aggregate_consecutive_runs(
        balances_df.filter("quantity > 0"),
        PARKING_KEY_COLUMNS,
        business_day_index("as_of_date"),
        max_by("quantity", "as_of_date").alias("last_quantity"),
    )
    return (
        runs_df.filter("days >= 3")
        .withColumn("alert_date", next_business_day(next_business_day("start_date")))
        .withColumnRenamed("end_date", "last_date")
    )


def stream_feed_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each participant's pair of daily files was complete and ready to reconcile."""
    return FeedReadiness.replay(spark, data_dir)


def stream_latest_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's latest custody position. Late files never overwrite newer data."""
    return LatestCustody.replay(spark, data_dir)


def stream_own_account_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return instruments held in the firm's own account for three or more consecutive weekdays."""
    return OwnAccountAlerts.replay(spark, data_dir, rules)
