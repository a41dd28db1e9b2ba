"""Streaming jobs that forward fund-processing requests and monitor their volume and retries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    sha2,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tieout.functions.messages import body_bytes, encode_message, message_length
from tieout.operators.calendar import checkpoint_with_calendar
from tieout.operators.joins import semi_join
from tieout.operators.rows import union_all
from tieout.sinks.partitions import read_table_or_empty
from tieout.sources.tables import filter_by_dates
from tieout.streaming.job import StreamJob, UpsertJob

TRAFFIC_WINDOW = "5 minutes"
BURST_GAP_SECONDS = 300


class RequestForwarder(StreamJob):
    """Appends one Base64 message per request to ``folder/outbox``, exactly once."""

    layout = {"request_id": "bigint", "message": "string"}

    def writer(self) -> DataStreamWriter:
        requests_df = self.source.stream("fund_requests")
        messages_df = requests_df.select(
            "request_id", encode_message("body").alias("message")
        )
        return messages_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/outbox"
        )

    def result(self) -> DataFrame:
        return read_table_or_empty(self.spark, f"{self.folder}/outbox", self.layout)


class RequestTraffic(UpsertJob):
    """Aggregates request counts and sizes over five-minute tumbling windows on ``received_at``."""

    layout = {
        "window_start": "timestamp_ntz",
        "requests": "bigint",
        "empty_requests": "bigint",
        "body_bytes": "bigint",
        "max_message_bytes": "bigint",
    }
    keys = ("window_start",)

    def changes(self) -> DataFrame:
        body_size = length(body_bytes("body"))
        return (
            self.source.stream("fund_requests")
            .groupBy(window("received_at", TRAFFIC_WINDOW))
            .agg(
                count("*").alias("requests"),
                count_if(body_size == 0).alias("empty_requests"),
                F.sum(body_size).alias("body_bytes"),
                F.max(message_length("body")).alias("max_message_bytes"),
            )
            .withColumn("window_start", col("window.start"))
        )


class RequestRetries(UpsertJob):
    """Sessionizes requests with identical bodies into bursts to detect retries.

    Single requests are also stored, since a duplicate may arrive late. Stored bursts are split at
    midnight and partitioned by date, so each micro-batch reads only the dates of its requests.
    """

    layout = {
        "as_of_date": "date",
        "body_hash": "string",
        "first_request_id": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "requests": "bigint",
        "body_bytes": "bigint",
    }
    keys = ("body_hash", "first_request_id", "as_of_date")
    partition_by = ("as_of_date",)

    def changes(self) -> DataFrame:
        body = body_bytes("body")
        return self.source.stream("fund_requests").select(
            sha2(body, 256).alias("body_hash"),
            col("request_id").alias("first_request_id"),
            col("received_at").alias("first_at"),
            col("received_at").alias("last_at"),
            lit(1).alias("requests"),
            length(body).alias("body_bytes"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Identical requests in one tumbling window of BURST_GAP_SECONDS always share a burst.
        # Pre-aggregating leaves at most one row per body and window, regardless of request volume.
        window_start = window("first_at", f"{BURST_GAP_SECONDS} seconds")["start"]
        incoming_df, calendar = checkpoint_with_calendar(
            _aggregate_bursts(batch_df.withColumn("burst", window_start), ["body_hash"])
        )
        merge_keys = ["body_hash", "as_of_date"]
        existing_df = semi_join(
            filter_by_dates(self.table.read(), calendar.dates), incoming_df, merge_keys
        )
        self.table.upsert(
            merge_bursts(union_all(existing_df, incoming_df), merge_keys),
            batch_id,
            removed=existing_df,
        )

    def result(self) -> DataFrame:
        bursts_df = merge_bursts(self.table.read(), ["body_hash"]).filter(
            "requests > 1"
        )
        return bursts_df.select(*self.layout).drop("body_hash", "as_of_date")


def merge_bursts(bursts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bursts with the same keys that overlap or are at most ``BURST_GAP_SECONDS`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_at", "first_request_id")
    prev_max_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("first_at") > prev_max_end + lit(
        timedelta(seconds=BURST_GAP_SECONDS)
    )
    flagged_df = bursts_df.withColumn("starts_anew", is_new_burst)
    return _aggregate_bursts(
        flagged_df.withColumn("burst", count_if("starts_anew").over(window_spec)), keys
    )


def _aggregate_bursts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys, "body_bytes", "burst")
        .agg(
            expr(
                "min(struct(first_at, first_request_id)).first_request_id AS first_request_id"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
        )
        .withColumn("as_of_date", to_date("first_at"))
        .drop("burst")
    )


def forward_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every request, unparsed, as a Base64 message and return the outbox."""
    return RequestForwarder.replay(spark, data_dir)


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and sizes per five-minute event-time window, including late data."""
    return RequestTraffic.replay(spark, data_dir)


def stream_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of identical requests at most five minutes apart, which reprocess a fund."""
    return RequestRetries.replay(spark, data_dir)
