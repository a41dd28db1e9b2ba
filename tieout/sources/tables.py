"""Read the input tables from Parquet, in batch or as streams."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tieout.files import is_file, escape_glob
from tieout.sources.feeds import (
    FEEDS,
    Feed,
    summarize_delivered_files,
    filter_lines_by_dates,
    parse_lines,
)
from tieout.sources.schemas import TABLE_SCHEMAS, validate_schema, to_ddl


class Source(Protocol):
    """Interface for reading the input tables with their declared schemas."""

    spark: SparkSession
    # True if `parsed` just reads already parsed tables, so materializing its result saves no work.
    stores_parsed_feeds: bool = False

    def read(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Read a table, filtering it to the given business dates if it is date-based."""

    def check(self, table: str) -> None:
        """Raise if the stored table does not match its declared schema."""

    def named(self, feed: Feed) -> Feed:
        """Return the feed with the file name suffix used by this source."""
        return feed

    def parsed(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        """Return a feed's lines as parsed by `parse_lines`."""
        return parse_lines(self.read(feed.table, dates), self.named(feed))

    def deliveries(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the ``as_of_date``, ``participant`` and ``version`` of each validly named feed file.

        The version is a number that changes when the file is redelivered.
        """
        files_df = summarize_delivered_files(self.read(feed.table, dates), feed)
        return files_df.withColumn("version", xxhash64("line_count", "received_at"))


def filter_by_dates(df: DataFrame, dates: Sequence[date] | None) -> DataFrame:
    """Keep rows whose ``as_of_date`` is in ``dates``, or all rows if ``dates`` is None."""
    return df if dates is None else df.filter(col("as_of_date").isin(list(dates)))


def filter_table_by_dates(
    df: DataFrame, table: str, dates: Sequence[date] | None
) -> DataFrame:
    """Filter a date-based table to the given business dates. Other tables apply to all dates."""
    if dates is None:
        return df
    for feed in FEEDS:
        if feed.table == table:
            return filter_lines_by_dates(df, feed, dates)
    return filter_by_dates(df, dates) if "as_of_date" in TABLE_SCHEMAS[table] else df


@dataclass(frozen=True)
class TableFolder(Source):
    """A source backed by a folder with one ``{table}.parquet`` file or directory per table.

    ``files_per_batch`` limits the number of new files a stream reads per micro-batch.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        df = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self._location(table)
        )
        return filter_table_by_dates(df, table, dates)

    def check(self, table: str) -> None:
        validate_schema(self.spark.read.parquet(self._location(table)), table)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a file stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if is_file(self.spark, f"{self.path}/{table}.parquet"):
            # The file stream source rejects a single file's path but accepts a glob that matches it.
            return reader.parquet(f"{escape_glob(self.path)}/{{{table}.parquet}}")
        return reader.parquet(self._location(table))

    def _location(self, table: str) -> str:
        return f"{escape_glob(self.path)}/{table}.parquet"
