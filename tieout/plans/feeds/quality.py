"""Data quality checks on custodian feeds: validity, completeness and cross-feed consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat_ws,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tieout.functions.dates import (
    date_stamp,
    is_after_day,
    is_weekday,
    next_business_day,
)
from tieout.ledgers import Ledgers
from tieout.operators.calendar import checkpoint_with_calendar
from tieout.operators.compare import INSTRUMENT_DAY_KEYS, breaks_only, reconcile
from tieout.operators.custody import is_own_account
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.partitions import read_table_or_empty, replace_partitions
from tieout.sources.feeds import FEEDS, summarize_delivered_files
from tieout.sources.schemas import TableSchema
from tieout.sources.tables import Source, TableFolder
from tieout.workspace import make_unique_path

QUARANTINE_SCHEMA: TableSchema = {
    "feed": "string",
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}


def write_quarantine(ledgers: Ledgers, path: str) -> DataFrame:
    """Overwrite the quarantine table, partitioned by feed, with all rejected lines; return it."""
    rejected_lines = ledgers.rejected_lines.select(*QUARANTINE_SCHEMA)
    replace_partitions(rejected_lines, path, ["feed"], [(feed.name,) for feed in FEEDS])
    return read_table_or_empty(ledgers.spark, path, QUARANTINE_SCHEMA)


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed lines and return them with their rejection reason.

    The reason is the first of ``bad_file_name``, ``field_count`` and ``bad_quantity`` to apply.
    Blank lines, headers and trailers are not treated as errors.
    """
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    return write_quarantine(ledgers, make_unique_path(spark, "quarantine"))


def deliveries(source: Source) -> DataFrame:
    """Return one row per validly named file in any feed, with its line count and arrival time."""
    return union_all(
        *(
            summarize_delivered_files(source.read(feed.table), feed).withColumn(
                "ending", lit(feed.ending)
            )
            for feed in FEEDS
        )
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expected daily file as ``on_time``, ``late`` for its run, or ``missing``.

    A participant that has ever sent a feed is expected to send it for every weekday between the
    earliest and latest dates across all files.
    """
    files, calendar = checkpoint_with_calendar(deliveries(TableFolder(spark, data_dir)))
    dates = calendar.as_array()
    expected_files = (
        files.select("feed", "participant", "ending")
        .distinct()
        .withColumn("as_of_date", explode(sequence(array_min(dates), array_max(dates))))
        .filter(is_weekday("as_of_date"))
        .withColumn("run_date", next_business_day("as_of_date"))
    )
    file_name = concat_ws(
        "_", "participant", date_stamp("as_of_date", short=True), "ending"
    )
    status = (
        when(isnull("line_count"), "missing")
        .when(is_after_day("received_at", "run_date"), "late")
        .otherwise("on_time")
    )
    join_keys = ["feed", "participant", "as_of_date"]
    return expected_files.join(
        files.select(*join_keys, "line_count", "received_at"), join_keys, "left"
    ).select(
        *join_keys,
        file_name.alias("file_name"),
        "run_date",
        zeroifnull("line_count").alias("line_count"),
        "received_at",
        status.alias("status"),
    )


def omnibus_vs_holders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return breaks between a participant's omnibus accounts and its summed holder positions."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    comparison = reconcile(
        ledgers.omnibus_positions.filter(~is_own_account(rules)),
        ledgers.holder_positions,
        [*INSTRUMENT_DAY_KEYS, "participant"],
        count_distinct("tax_id").alias("holders"),
    )
    return breaks_only(comparison).selectExpr(
        "as_of_date",
        "participant",
        "instrument_code",
        "custody_qty AS omnibus_qty",
        "book_qty AS holder_qty",
        "diff",
        "holders",
    )
