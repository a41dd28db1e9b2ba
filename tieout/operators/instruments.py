"""Instrument reference data and terms from the books and the custodian."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tieout.functions.text import clean_code, short_description, trimmed
from tieout.operators.compare import INSTRUMENT_DAY_KEYS, flag_one_sided, reconcile
from tieout.operators.joins import lookup, materialize_dimension
from tieout.operators.rows import dedupe_first, first_non_null
from tieout.rules import Rules

FILE_ORDER = ("source_rank", "file_name", "line_no")
BOOK_ORDER = ("client_id", "security_id", "book_maturity_date")


def clean_securities(securities: DataFrame) -> DataFrame:
    """Trim instrument codes and cast the issue and maturity timestamps to dates."""
    return securities.withColumns(
        {
            "instrument_code": clean_code("instrument_code"),
            "issue_date": col("issue_date").cast("date"),
            "maturity_date": col("maturity_date").cast("date"),
        }
    )


def instrument_master(securities: DataFrame, types: DataFrame) -> DataFrame:
    """Add each security's trimmed ``instrument_type``, or null if the type is unknown."""
    type_names = types.select(
        "type_id", trimmed("instrument_type").alias("instrument_type")
    )
    return securities.join(type_names, "type_id", "left")


def live_instruments(master: DataFrame, rules: Rules) -> DataFrame:
    """Return non-government securities that have a code and type and mature after the run date."""
    live = master.filter(
        "instrument_code IS NOT NULL AND instrument_type IS NOT NULL"
    ).filter(col("maturity_date") > rules.run_date)
    if rules.government_type_marks:
        government_pattern = "|".join(map(re.escape, rules.government_type_marks))
        live = live.filter(~col("instrument_type").rlike(f"(?i){government_pattern}"))
    return live


def get_codes_by_type(live: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the distinct codes of live securities with one of the given types."""
    filtered = live.filter(col("instrument_type").isin(list(types)))
    return filtered.select("instrument_code").distinct()


def exclude_instruments(rows: DataFrame, excluded_codes: DataFrame) -> DataFrame:
    """Drop the rows whose instrument code is in ``excluded_codes``."""
    return lookup(rows, excluded_codes, ["instrument_code"], "left_anti")


def attach_master_type(rows: DataFrame, live: DataFrame) -> DataFrame:
    """Add ``instrument_type`` from each code's lowest-id live security, or null if it has none."""
    types = live.select("instrument_code", "security_id", "instrument_type")
    type_by_code = dedupe_first(types, ["instrument_code"], ["security_id"]).drop(
        "security_id"
    )
    return lookup(rows, materialize_dimension(type_by_code), ["instrument_code"])


def compare_instruments(custody: DataFrame, book: DataFrame) -> DataFrame:
    """Reconcile totals by date and code, adding the first non-null value of each instrument term.

    Custody rows are ordered by file and book positions by client. Totals and terms share one
    aggregation, and Spark prunes any columns that are unused downstream. Descriptions can be
    kilobytes long, so only ``described_id`` is selected, for `attach_short_name` to resolve.
    """
    term_aggs = [*_custody_term_aggs(), *_book_term_aggs()]
    return flag_one_sided(
        reconcile(custody, _select_book_columns(book), INSTRUMENT_DAY_KEYS, *term_aggs)
    )


def aggregate_custody_terms(custody: DataFrame) -> DataFrame:
    """Aggregate only the custody-side terms of `compare_instruments`."""
    valid_df = custody.filter("instrument_code IS NOT NULL")
    return valid_df.groupBy(*INSTRUMENT_DAY_KEYS).agg(*_custody_term_aggs())


def aggregate_book_terms(book: DataFrame) -> DataFrame:
    """Aggregate only the book-side terms of `compare_instruments`."""
    return (
        _select_book_columns(book).groupBy(*INSTRUMENT_DAY_KEYS).agg(*_book_term_aggs())
    )


def _custody_term_aggs() -> list[Column]:
    return [
        first_non_null("instrument_type", FILE_ORDER).alias("custody_type"),
        first_non_null("issue_date", FILE_ORDER).alias("custody_issue_date"),
        first_non_null("maturity_date", FILE_ORDER).alias("custody_maturity_date"),
    ]


def _book_term_aggs() -> list[Column]:
    columns = ("described_id", "book_maturity_date")
    return [first_non_null(name, BOOK_ORDER).alias(name) for name in columns]


def _select_book_columns(book: DataFrame) -> DataFrame:
    return book.selectExpr(
        *INSTRUMENT_DAY_KEYS,
        "quantity",
        "client_id",
        "security_id",
        "maturity_date AS book_maturity_date",
        "IF(has_description, security_id, NULL) AS described_id",
    )


def attach_short_name(rows: DataFrame, securities: DataFrame) -> DataFrame:
    """Replace ``described_id`` with ``short_name``, that security's shortened description."""
    short_names = securities.select(
        col("security_id").alias("described_id"),
        short_description("description").alias("short_name"),
    )
    return lookup(rows, short_names, ["described_id"]).drop("described_id")


def enrich_instruments(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join the instrument terms by instrument code and date."""
    return lookup(rows, dimension, INSTRUMENT_DAY_KEYS)
