"""Read custodian feed lines as typed records.

Only files with valid names are read. Blank lines are skipped, fields are trimmed, and empty fields
and invalid dates become null. With ``strict``, a malformed line fails the read instead of being
dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.custody import LINE_ORDER, fund_identities
from tieout.operators.joins import flag_matching_keys
from tieout.sources.feeds import (
    FUND_FEED,
    HOLDER_FEED,
    OMNIBUS_FEED,
    REGISTRY_FEED,
    Feed,
    read_records,
)
from tieout.sources.tables import TableFolder


def read_omnibus_positions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the positions of the omnibus accounts and the firm's own account, one row per line."""
    return _read_feed_records(spark, data_dir, OMNIBUS_FEED, strict)


def read_fund_positions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read fund account positions, each with its fund's short name."""
    return _read_feed_records(spark, data_dir, FUND_FEED, strict)


def read_holder_positions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read holder positions, skipping headers and trailers and normalising tax ids."""
    return _read_feed_records(spark, data_dir, HOLDER_FEED, strict)


def read_fund_registry(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the fund registry; ``kept`` flags the record used to identify each fund on each date."""
    return flag_retained_records(
        _read_feed_records(spark, data_dir, REGISTRY_FEED, strict)
    ).select("file_name", "line_no", "as_of_date", *REGISTRY_FEED.fields, "kept")


def flag_retained_records(registry: DataFrame) -> DataFrame:
    """Add the ``kept`` flag. ``registry`` must include all files for the dates it covers."""
    return flag_matching_keys(registry, fund_identities(registry), LINE_ORDER, "kept")


def _read_feed_records(
    spark: SparkSession, data_dir: str, feed: Feed, strict: bool
) -> DataFrame:
    return read_records(TableFolder(spark, data_dir).read(feed.table), feed, strict)
