"""Ingest the custodian's text files into typed tables that downstream jobs can read instead."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_count

from tieout.functions.amounts import QUANTITY_TYPE, total
from tieout.operators.rows import union_all
from tieout.sinks.keyed import KeyedTable
from tieout.sinks.partitions import read_table_or_empty, replace_partitions
from tieout.sources.feed_folder import FeedFile, Inbox, read_lines
from tieout.sources.feeds import (
    FEEDS,
    Feed,
    select_valid_records,
    parse_lines,
    get_record_schema,
    rejected,
)
from tieout.sources.schemas import TableSchema, create_literal_df
from tieout.sources.tables import Source, filter_by_dates
from tieout.workspace import checkpoint_df, run_in_parallel, staged

ACCENTED_LETTER_PATTERN = "[À-ÿ]"

# A feed has one file per date and participant, so a partition holds exactly one file's rows.
FILE_PARTITION_COLUMNS = ("as_of_date", "participant")
FILE_SCHEMA: TableSchema = {
    "feed": "string",
    "file_name": "string",
    "as_of_date": "date",
    "participant": "string",
}
REJECTS_SCHEMA: TableSchema = {
    **FILE_SCHEMA,
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}
FILE_LISTING_SCHEMA: TableSchema = {**FILE_SCHEMA, "version": "bigint"}
CONTROL_TOTALS_SCHEMA: TableSchema = {
    "records": "bigint",
    "rejected": "bigint",
    "total_quantity": QUANTITY_TYPE,
    "accented_chars": "bigint",
}


def ingest_feeds(
    inbox: Inbox,
    output_dir: str,
    dates: Sequence[date] | None = None,
    participants: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest inbox files with valid names, parsing each once, and return control totals per file.

    Valid records are written to ``output_dir/{feed}`` and rejected lines to
    ``output_dir/quarantine``. Control totals are written last, to ``output_dir/files``. Reloading
    a file replaces its rows in all three. ``accented_chars`` helps detect encoding mismatches.
    """
    spark = inbox.spark

    def parse_feed(feed: Feed) -> _ParsedFeed:
        files = inbox.files(feed, dates, participants)
        lines = read_lines(spark, files, inbox.settings_of(feed).encoding)
        parsed = staged(parse_lines(lines, inbox.named(feed)), "parsed")
        return _ParsedFeed(feed, files, lines, parsed)

    deliveries = run_in_parallel(spark, *(partial(parse_feed, feed) for feed in FEEDS))
    control_totals, *_ = run_in_parallel(
        spark,
        lambda: checkpoint_df(_compute_control_totals(spark, deliveries)),
        partial(_write_rejects, deliveries, output_dir),
        *(partial(_write_records, delivery, output_dir) for delivery in deliveries),
    )
    get_loaded_files_table(spark, output_dir).upsert(control_totals)
    return control_totals.select(
        "feed", "file_name", "as_of_date", *CONTROL_TOTALS_SCHEMA
    )


def get_loaded_files_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of loaded files, with one row of control totals per file."""
    return KeyedTable(
        spark,
        f"{output_dir}/files",
        FILE_LISTING_SCHEMA | CONTROL_TOTALS_SCHEMA,
        ["feed", *FILE_PARTITION_COLUMNS],
    )


@dataclass(frozen=True)
class IngestedFeedSource(Source):
    """A source that reads feeds from the `ingest_feeds` output and other tables from ``books``."""

    books: Source
    path: str

    stores_parsed_feeds = True

    @property
    def spark(self) -> SparkSession:
        return self.books.spark

    def read(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        return self.books.read(table, dates)

    def check(self, table: str) -> None:
        self.books.check(table)

    def parsed(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        records = read_table_or_empty(
            self.spark, f"{self.path}/{feed.name}", get_record_schema(feed)
        )
        rejects = read_table_or_empty(
            self.spark, f"{self.path}/quarantine", REJECTS_SCHEMA
        )
        feed_rejects = rejects.filter(col("feed") == feed.name).drop("feed")
        return filter_by_dates(union_all(records, feed_rejects), dates)

    def deliveries(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        files = get_loaded_files_table(self.spark, self.path).read()
        return filter_by_dates(files.filter(col("feed") == feed.name), dates)


class _ParsedFeed(NamedTuple):
    feed: Feed
    files: list[FeedFile]
    lines: DataFrame
    parsed: DataFrame


def _write_records(delivery: _ParsedFeed, output_dir: str) -> None:
    feed, files, _, parsed = delivery
    partitions = [(file.as_of_date, file.participant) for file in files]
    replace_partitions(
        select_valid_records(parsed),
        f"{output_dir}/{feed.name}",
        FILE_PARTITION_COLUMNS,
        partitions,
    )


def _write_rejects(deliveries: Sequence[_ParsedFeed], output_dir: str) -> None:
    rejects = union_all(
        *(rejected(delivery.parsed, delivery.feed) for delivery in deliveries)
    )
    partitions = [
        (feed, day, participant)
        for feed, _, day, participant, _ in _build_file_listing(deliveries)
    ]
    replace_partitions(
        rejects,
        f"{output_dir}/quarantine",
        ["feed", *FILE_PARTITION_COLUMNS],
        partitions,
    )


def _compute_control_totals(
    spark: SparkSession, deliveries: Sequence[_ParsedFeed]
) -> DataFrame:
    feed_dfs = []
    accent_count = regexp_count("line_text", lit(ACCENTED_LETTER_PATTERN)).alias(
        "accents"
    )
    for feed, _, lines, parsed in deliveries:
        combined = union_all(lines.select("file_name", accent_count), parsed)
        feed_dfs.append(combined.withColumn("feed", lit(feed.name)))
    return (
        union_all(*feed_dfs)
        .withColumn("quantity", expr("IF(reason IS NULL, quantity, NULL)"))
        .groupBy("feed", "file_name")
        .agg(
            (count("line_no") - count("reason")).alias("records"),
            count("reason").alias("rejected"),
            total("quantity").alias("total_quantity"),
            F.sum("accents").alias("accented_chars"),
        )
        .join(
            create_literal_df(
                spark, _build_file_listing(deliveries), FILE_LISTING_SCHEMA
            ),
            ["feed", "file_name"],
        )
    )


def _build_file_listing(deliveries: Sequence[_ParsedFeed]) -> list[tuple]:
    return [
        (delivery.feed.name, file.name, file.as_of_date, file.participant, file.version)
        for delivery in deliveries
        for file in delivery.files
    ]
