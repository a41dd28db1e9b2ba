"""Read the custodian's text files as numbered lines."""

import codecs
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    decode,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    translate,
    when,
)

from tieout.errors import MissingFeedError
from tieout.files import list_entries, escape_glob
from tieout.operators.joins import lookup, materialize_dimension
from tieout.operators.rows import union_all
from tieout.sources.feeds import FEEDS, Feed
from tieout.sources.schemas import (
    FEED_LINES_SCHEMA,
    conform_types,
    empty_table,
    create_literal_df,
)
from tieout.sources.tables import Source
from tieout.workspace import staged

LATIN_1 = "ISO-8859-1"


@dataclass(frozen=True)
class FeedFile:
    """Metadata for a file whose name matches its feed's naming pattern."""

    path: str
    name: str
    size: int
    participant: str
    as_of_date: date
    version: int


@dataclass(frozen=True)
class FeedSettings:
    """Location and delivery settings for one feed's files.

    Attributes:
        folder: The feed's folder. Defaults to the subfolder named after the feed.
        ending: The file name suffix after the participant and date. Defaults to the feed's own.
        encoding: Any single-byte encoding supported by Python.
        participants: Participants required to send a file every day. By default, one file from
            any participant is enough.
    """

    folder: str | None = None
    ending: str | None = None
    encoding: str = LATIN_1
    participants: Sequence[str] | None = None


def list_feed_files(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    dates: Sequence[date] | None = None,
    participants: Sequence[str] | None = None,
) -> list[FeedFile]:
    """List a feed's validly named files in a folder, optionally filtered by date and participant."""
    files = []
    pattern = f"{'[0-9]' * 5}_{'[0-9]' * 6}_{escape_glob(feed.ending)}"
    for entry in list_entries(spark, folder, pattern):
        participant, date_str, _ = entry.name.split("_", 2)
        try:
            file_date = date.fromisoformat(f"20{date_str}")
        except ValueError:
            continue
        is_requested_date = dates is None or file_date in dates
        if is_requested_date and (participants is None or participant in participants):
            version = entry.modified << 20 ^ entry.size
            files.append(
                FeedFile(
                    entry.path, entry.name, entry.size, participant, file_date, version
                )
            )
    return files


def scan_dated_feed(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    dates: Sequence[date] | None = None,
    participants: Sequence[str] | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read the lines of a feed's files, selected by name. Raise if a requested date has no file."""
    files = list_feed_files(spark, folder, feed, dates, participants)
    if missing_dates := set(dates or ()) - {file.as_of_date for file in files}:
        raise MissingFeedError(
            f"no {feed.name} file for {min(missing_dates)} in {folder}"
        )
    return read_lines(spark, files, encoding)


def read_lines(
    spark: SparkSession, files: Sequence[FeedFile], encoding: str
) -> DataFrame:
    """Decode single-byte encoded files into lines, numbered from 1 within each file.

    Large files are read as parallel splits. Line numbers are computed by offsetting each line's
    position in its split by the line counts of the preceding splits. ``received_at`` is the file's
    modification time. An empty file yields one blank line so that it still counts as delivered.
    Both LF and CRLF line endings are supported.
    """
    dfs = [empty_table(spark, FEED_LINES_SCHEMA)]
    if paths := [escape_glob(file.path) for file in files if file.size]:
        dfs.append(_number_lines(spark.read.text(paths, lineSep="\n"), encoding))
    if empty_file_names := [file.name for file in files if not file.size]:
        empty_files_df = spark.range(1).select(
            explode(lit(empty_file_names)).alias("file_name")
        )
        dfs.append(
            empty_files_df.selectExpr("file_name", "1 AS line_no", "'' AS line_text")
        )
    return conform_types(union_all(*dfs), FEED_LINES_SCHEMA)


def build_latin_1_translation(encoding: str) -> dict[str, str]:
    """Map Latin-1 characters to those of ``encoding`` for each byte that the two decode differently."""
    decoded = {
        chr(byte): bytes([byte]).decode(encoding, "ignore") for byte in range(256)
    }
    if "".join(decoded.values()).isascii():
        raise ValueError(f"{encoding} is no single-byte encoding with accented letters")
    return {
        latin_char: char
        for latin_char, char in decoded.items()
        if char not in ("", latin_char)
    }


@dataclass(frozen=True)
class Inbox:
    """The custodian's files, with each feed in ``path/{feed name}`` unless ``settings`` overrides it."""

    spark: SparkSession
    path: str
    settings: Mapping[str, FeedSettings] = field(default_factory=dict)

    def settings_of(self, feed: Feed) -> FeedSettings:
        """Return the feed's settings with defaults applied."""
        overrides = self.settings.get(feed.name, FeedSettings())
        folder = overrides.folder or f"{self.path}/{feed.name}"
        return replace(overrides, folder=folder, ending=overrides.ending or feed.ending)

    def named(self, feed: Feed) -> Feed:
        return replace(feed, ending=self.settings_of(feed).ending)

    def files(
        self,
        feed: Feed,
        dates: Sequence[date] | None,
        participants: Sequence[str] | None = None,
    ) -> list[FeedFile]:
        folder = self.settings_of(feed).folder
        return list_feed_files(
            self.spark, folder, self.named(feed), dates, participants
        )

    def lines(self, feed: Feed, dates: Sequence[date] | None) -> DataFrame:
        return read_lines(
            self.spark, self.files(feed, dates), self.settings_of(feed).encoding
        )


@dataclass(frozen=True)
class FeedFolders(Source):
    """A source that reads the feeds from an `Inbox` and other tables from ``books``."""

    books: Source
    path: str
    settings: Mapping[str, FeedSettings] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.books.spark

    @property
    def inbox(self) -> Inbox:
        return Inbox(self.spark, self.path, self.settings)

    def read(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        for feed in FEEDS:
            if feed.table == table:
                return self.inbox.lines(feed, dates)
        return self.books.read(table, dates)

    def check(self, table: str) -> None:
        if all(feed.table != table for feed in FEEDS):
            self.books.check(table)

    def named(self, feed: Feed) -> Feed:
        return self.inbox.named(feed)

    def deliveries(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        files = self.inbox.files(feed, dates)
        rows = [(file.as_of_date, file.participant, file.version) for file in files]
        schema = {"as_of_date": "date", "participant": "string", "version": "bigint"}
        return create_literal_df(self.spark, rows, schema)


def _number_lines(text_df: DataFrame, encoding: str) -> DataFrame:
    split_keys = ["split_start", "file_name"]
    # The text reader returns each line's bytes without validation, so they can be decoded later.
    raw_df = text_df.select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        monotonically_increasing_id().alias("row_id"),
        (octet_length("value") + 1).alias("size"),
        col("value").cast("binary").alias("raw"),
    )
    raw_without_cr = expr("substring(raw, 1, length(raw) - int(endswith(raw, X'0D')))")
    lines_df = staged(
        raw_df.withColumn("raw", _decode_text(raw_without_cr, encoding)), "lines"
    )

    running_window = Window.partitionBy("file_name").orderBy("split_start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_line_count = F.sum("lines").over(running_window) - col("lines")
    # The reader strips a leading UTF-8 BOM and nothing else, so missing bytes indicate a BOM.
    is_bom_stripped = F.sum("size").over(file_window) < col("file_size")
    offsets_df = (
        lines_df.groupBy(*split_keys, "file_size")
        .agg(
            *map(
                expr,
                ["count(*) AS lines", "min(row_id) AS first_id", "sum(size) AS size"],
            )
        )
        .withColumn("line_offset", preceding_line_count + 1 - col("first_id"))
        .select(*split_keys, "line_offset", is_bom_stripped.alias("lost_mark"))
    )
    line_no = col("row_id") + col("line_offset")
    bom_prefix = when(
        col("lost_mark") & (line_no == 1), _decode_text(lit(codecs.BOM_UTF8), encoding)
    )
    return lookup(
        lines_df, materialize_dimension(offsets_df), split_keys, "inner"
    ).select(
        "file_name",
        line_no.alias("line_no"),
        concat_ws("", bom_prefix, "raw").alias("line_text"),
        "received_at",
    )


def _decode_text(raw_bytes: Column, encoding: str) -> Column:
    """Decode as Latin-1 and translate differing characters, as Spark supports only a few encodings."""
    text = decode(raw_bytes, LATIN_1)
    translation = build_latin_1_translation(encoding)
    if translation:
        return translate(text, "".join(translation), "".join(translation.values()))
    return text
