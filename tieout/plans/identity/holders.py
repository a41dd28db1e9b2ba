"""Custody holders that are missing from the books or recorded there under a different name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    levenshtein,
    max_by,
    unix_date,
)

from tieout.functions.amounts import total
from tieout.functions.text import fold_name
from tieout.ledgers import Ledgers
from tieout.operators.custody import LINE_ORDER
from tieout.operators.joins import drop_listed, lookup, materialize_dimension
from tieout.operators.rows import evaluate_once, first_non_null
from tieout.operators.similarity import join_similar_names
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import staged


def unmatched_holders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return custody holders that match no active client, with their latest position totals.

    ``status`` is ``inactive_client``, ``person_only`` or ``unknown``.
    """
    ledgers = Ledgers.open(spark, data_dir, rules)
    clients = ledgers.directory.select("client_id", "is_active")
    holder_status = (
        ledgers.persons.join(clients, "client_id", "left")
        .groupBy("tax_id")
        .agg(expr("""
                CASE bool_or(is_active) WHEN true THEN 'active'
                                        WHEN false THEN 'inactive_client'
                                        ELSE 'person_only' END AS status
            """))
    )
    daily_totals = (
        lookup(
            ledgers.holder_positions, materialize_dimension(holder_status), ["tax_id"]
        )
        .fillna({"status": "unknown"})
        .filter("tax_id IS NOT NULL AND status <> 'active'")
        .groupBy("tax_id", "status", "as_of_date")
        .agg(
            first_non_null("holder_name", LINE_ORDER).alias("holder_name"),
            count_distinct("instrument_code").alias("instruments"),
            total("quantity").alias("quantity"),
        )
    )
    return daily_totals.groupBy("tax_id", "status").agg(
        first_non_null("holder_name", [_latest_first_sort_key()]).alias("holder_name"),
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
        max_by("instruments", "as_of_date").alias("instruments"),
        max_by("quantity", "as_of_date").alias("quantity"),
    )


def holder_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons whose custody and book names differ, ignoring case, accents and punctuation."""
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    # A holder's name repeats on every line, so pre-aggregate before normalizing names.
    name_counts = (
        ledgers.holder_positions.groupBy("tax_id", "holder_name")
        .count()
        .select("*", evaluate_once(custody_name=fold_name("holder_name")))
        .groupBy("tax_id", "custody_name")
        .agg(F.sum("count").alias("line_count"))
    )
    return (
        lookup(_select_book_names(ledgers), name_counts, ["tax_id"], "inner")
        .filter("custody_name <> book_name")
        .select(
            "person_id",
            "custody_name",
            "tax_id",
            "book_name",
            levenshtein("custody_name", "book_name").alias("distance"),
            "line_count",
        )
    )


def match_holders_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match custody holders whose tax id is not in the books to persons by name.

    ``similarity`` is the exact trigram similarity. Only pairs scoring at least 0.7 are returned.
    """
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    named_positions = ledgers.holder_positions.filter(
        "tax_id IS NOT NULL AND holder_name IS NOT NULL"
    )
    latest_name = first_non_null("holder_name", [_latest_first_sort_key(), *LINE_ORDER])
    unknown_holders = staged(
        named_positions.groupBy("tax_id")
        .agg(latest_name.alias("holder_name"))
        .transform(drop_listed, ledgers.persons, ["tax_id"])
        .select("tax_id", fold_name("holder_name").alias("custody_name"))
    )
    persons = _select_book_names(ledgers).drop("tax_id")
    pairs = join_similar_names(unknown_holders, persons, "custody_name", "book_name")
    candidates = lookup(unknown_holders, pairs, ["custody_name"], "inner")
    return lookup(persons, candidates, ["book_name"], "inner").select(
        "tax_id", "person_id", "similarity"
    )


def _select_book_names(ledgers: Ledgers) -> DataFrame:
    book_name = evaluate_once(book_name=fold_name("holder_name"))
    return ledgers.persons.select(
        col("client_id").alias("person_id"), "tax_id", book_name
    )


def _latest_first_sort_key() -> Column:
    return -unix_date("as_of_date")
