"""Column transformation steps. Each returns its input alongside the derived values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, when

from tieout.functions import amounts, dates, text
from tieout.ledgers import Ledgers
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.feeds import FIELD_SEPARATOR, OMNIBUS_FEED
from tieout.sources.tables import TableFolder


def previous_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lots per posting date and add the business date that a run on that date covers."""
    history_df = TableFolder(spark, data_dir).read("position_history")
    daily_counts_df = history_df.groupBy(
        col("posted_at").cast("date").alias("run_date")
    ).count()
    return daily_counts_df.withColumn(
        "business_date", dates.previous_business_day("run_date")
    )


def date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lots per book date and add the date stamps used in output and feed file names."""
    daily_counts_df = (
        TableFolder(spark, data_dir)
        .read("position_history")
        .groupBy("as_of_date")
        .count()
    )
    return daily_counts_df.withColumns(
        {
            "output_stamp": dates.date_stamp("as_of_date"),
            "feed_stamp": dates.date_stamp("as_of_date", short=True),
        }
    )


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each omnibus line's raw quantity, whether it is parseable, and the parsed value."""
    is_parseable = amounts.is_readable_quantity("field")
    return _read_omnibus_field(spark, data_dir, "quantity").withColumns(
        {
            "readable": is_parseable,
            "quantity": when(is_parseable, amounts.parse_decimal_comma("field")),
        }
    )


def format_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each omnibus line's maturity date and format it with hyphens and with slashes."""
    parsed_date = dates.parse_compact_date("field")
    date_text = text.strip("field")
    return _read_omnibus_field(spark, data_dir, "maturity_date").withColumns(
        {
            "maturity_date": parsed_date,
            "with_hyphens": when(
                parsed_date.isNotNull(), dates.format_compact_date(date_text)
            ),
            "with_slashes": when(
                parsed_date.isNotNull(), dates.format_compact_date(date_text, "/")
            ),
        }
    )


def normalize_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's raw and normalized tax id."""
    persons_df = TableFolder(spark, data_dir).read("persons")
    return persons_df.select(
        "person_id", "tax_id", text.normalize_tax_id("tax_id").alias("compared")
    )


def clean_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's raw code and its normalized form, with and without ``#``."""
    securities_df = TableFolder(spark, data_dir).read("securities")
    return securities_df.select(
        "security_id",
        "instrument_code",
        text.clean_code("instrument_code").alias("compared"),
        text.clean_code("instrument_code", drop_hash=True).alias("unmarked"),
    )


def short_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's description and the short name shown in reports."""
    securities_df = TableFolder(spark, data_dir).read("securities")
    short_name = text.short_description("description").alias("short_name")
    return securities_df.select("security_id", "description", short_name)


def quantity_diff(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily custody and book totals and their difference, which is the sum of all breaks."""
    comparison_df = Ledgers.open(spark, data_dir, rules).by_instrument
    daily_totals_df = comparison_df.groupBy("as_of_date").agg(
        *(
            amounts.sum_quantity(column).alias(column)
            for column in ("custody_qty", "book_qty")
        )
    )
    return daily_totals_df.withColumn(
        "diff", amounts.quantity_diff("custody_qty", "book_qty")
    )


def notional(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each book position with its notional (face) value."""
    return Ledgers.open(spark, data_dir, rules).book_positions.select(
        "as_of_date",
        "client_id",
        "security_id",
        "quantity",
        "unit_price",
        amounts.notional("unit_price", "quantity").alias("notional"),
    )


def _read_omnibus_field(
    spark: SparkSession, data_dir: str, field_name: str
) -> DataFrame:
    field = get(split("line_text", FIELD_SEPARATOR), OMNIBUS_FEED.fields[field_name])
    lines_df = TableFolder(spark, data_dir).read(OMNIBUS_FEED.table)
    return lines_df.select("file_name", "line_no", field.alias("field"))
