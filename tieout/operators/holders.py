"""Resolve position holders to persons, clients and the names reported by the custodian."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, isnotnull, lit

from tieout.functions.text import normalize_tax_id, trimmed
from tieout.operators.calendar import Calendar
from tieout.operators.compare import HOLDER_DAY_KEYS
from tieout.operators.instruments import FILE_ORDER
from tieout.operators.joins import (
    drop_listed,
    lookup,
    materialize_dimension,
    bloom_prefilter,
)
from tieout.operators.rows import first_non_null, union_all, union_sources
from tieout.rules import Rules


def clean_persons(persons: DataFrame) -> DataFrame:
    """Return each person's ``client_id``, trimmed ``holder_name`` and normalised ``tax_id``."""
    return persons.select(
        col("person_id").alias("client_id"),
        trimmed("person_name").alias("holder_name"),
        normalize_tax_id("tax_id").alias("tax_id"),
    )


def client_directory(clients: DataFrame, persons: DataFrame, rules: Rules) -> DataFrame:
    """Inner-join clients to persons, adding the tax id and the ``is_fund``/``is_active`` flags."""
    has_active_status = col("status").eqNullSafe(rules.active_status)
    in_fund_group = (
        col("processing_group").isin(list(rules.fund_groups)).eqNullSafe(True)
    )
    return clients.join(persons, "client_id").select(
        "client_id",
        trimmed("client_name").alias("client_name"),
        "tax_id",
        (has_active_status & in_fund_group).alias("is_fund"),
        (has_active_status & isnotnull("tax_id")).alias("is_active"),
    )


def custody_names(holders: DataFrame, fund_holdings: DataFrame) -> DataFrame:
    """Return the first non-null holder name per tax id and date.

    The holder files take precedence over the fund registry. Rows with a null tax id are kept
    because their dates still count as business dates.
    """
    unioned = union_sources(
        holders, fund_holdings.withColumnRenamed("fund_name", "holder_name")
    )
    name_agg = first_non_null("holder_name", FILE_ORDER).alias("holder_name")
    return unioned.groupBy(*HOLDER_DAY_KEYS).agg(name_agg)


def get_holder_clients(
    positions: DataFrame, directory: DataFrame, calendar: Calendar
) -> DataFrame:
    """List clients per tax id and date: those with positions (``in_book``) and all active funds."""
    funds = directory.filter("is_fund").withColumn(
        "as_of_date", explode(calendar.as_array())
    )
    return _flag_clients(positions, funds)


def clients_of(df: DataFrame, book: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute `get_holder_clients` for the tax ids and dates in ``df``.

    The result may be incomplete for other keys, so do not use it to look them up.
    """
    holder_keys = df.select(*HOLDER_DAY_KEYS).distinct()
    funds = lookup(directory.filter("is_fund"), holder_keys, ["tax_id"], "inner")
    return _flag_clients(bloom_prefilter(book, df, HOLDER_DAY_KEYS), funds)


def _flag_clients(positions: DataFrame, funds: DataFrame) -> DataFrame:
    return (
        union_all(positions.withColumn("in_book", lit(True)), funds)
        .groupBy("client_id", *HOLDER_DAY_KEYS)
        .agg(*((count(flag) > 0).alias(flag) for flag in ("in_book", "is_fund")))
    )


def join_holders(clients: DataFrame, names: DataFrame) -> DataFrame:
    """Full-outer-join clients to their custody names, keeping holders that have no client.

    Implemented as a left join plus an anti join because Spark cannot split a skewed key in a full
    outer join.
    """
    return union_all(
        lookup(clients, names, HOLDER_DAY_KEYS),
        drop_listed(names, clients, HOLDER_DAY_KEYS),
    )


def join_break_holders(
    breaks: DataFrame, clients: DataFrame, names: DataFrame
) -> DataFrame:
    """Compute `join_holders` for the holders in ``breaks``.

    Assumes that each holder appears in ``clients``, ``names`` or both.
    """
    with_names = lookup(
        breaks.select(*HOLDER_DAY_KEYS).distinct(), names, HOLDER_DAY_KEYS
    )
    return lookup(with_names, clients, HOLDER_DAY_KEYS)


def keep_active_holders(holders: DataFrame, directory: DataFrame) -> DataFrame:
    """Keep tax ids with an active client, adding the lowest such id as ``active_client_id``."""
    active_clients = (
        directory.filter("is_active")
        .groupBy("tax_id")
        .agg(F.min("client_id").alias("active_client_id"))
    )
    return lookup(holders, materialize_dimension(active_clients), ["tax_id"], "inner")


def backfill_client_id(active_holders: DataFrame) -> DataFrame:
    """Fill the null ``client_id`` of each custody-only holder with its lowest active client id."""
    filled = active_holders.withColumn(
        "client_id", coalesce("client_id", "active_client_id")
    )
    return filled.drop("active_client_id")


def enrich_holders(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add client and holder name. Each row is duplicated in full for every client of its tax id."""
    return lookup(df, dimension, HOLDER_DAY_KEYS)


def exclude_fund_clients(df: DataFrame) -> DataFrame:
    """Drop the enriched rows of active funds, keeping rows without a client."""
    return df.filter("is_fund IS NOT TRUE")


def find_fund_only_holders(persons: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the tax ids whose persons are all active funds.

    `exclude_fund_clients` drops every row for these tax ids.
    """
    funds = directory.filter("is_fund")
    non_funds = drop_listed(
        bloom_prefilter(persons, funds, ["tax_id"]), funds, ["client_id", "tax_id"]
    )
    return drop_listed(funds.select("tax_id").distinct(), non_funds, ["tax_id"])


def backfill_holder_name(df: DataFrame, persons: DataFrame) -> DataFrame:
    """Fill a null ``holder_name`` from the books for clients that hold a position on that date."""
    book_names = persons.selectExpr("client_id", "holder_name AS book_name")
    return (
        lookup(df, materialize_dimension(book_names), ["client_id"])
        .withColumn(
            "holder_name", expr("coalesce(holder_name, IF(in_book, book_name, NULL))")
        )
        .drop("book_name")
    )
