"""Daily dimensions and static data mismatches between custody and the books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tieout.functions.dates import maturity_match_status
from tieout.ledgers import Ledgers
from tieout.operators.compare import POSITION_KEYS
from tieout.operators.instruments import enrich_instruments
from tieout.operators.joins import lookup
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules

TERM_COLUMNS = ("instrument_type", "issue_date", "maturity_date")


def instrument_dimension(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the custody type and dates and the book short name and maturity, per date and code."""
    return Ledgers.open(spark, data_dir, rules).instrument_dimension


def holder_dimension(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the clients and the custodian's holder name for each date and active tax id."""
    holders = Ledgers.open(spark, data_dir, rules).holder_dimension
    return holders.select("as_of_date", "tax_id", "client_id", "holder_name")


def maturity_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether custody and book maturities match for each fund break: ``OK`` or ``X``."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage("book_side", "parsed_funds")
    maturity_cols = ("custody_maturity_date", "book_maturity_date")
    return enrich_instruments(
        ledgers.fund_break_list, ledgers.instrument_dimension
    ).select(
        "as_of_date",
        *POSITION_KEYS,
        *maturity_cols,
        maturity_match_status(*maturity_cols).alias("verdict"),
    )


def instrument_term_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities whose type, issue date or maturity differs from what the custodian reports.

    Returns one row per security, attribute and mismatched value, with its line count and the
    first and last dates it was reported.
    """
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    term_counts = (
        union_all(ledgers.omnibus_positions, ledgers.fund_positions)
        .groupBy("instrument_code", *TERM_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            F.min("as_of_date").alias("first_date"),
            F.max("as_of_date").alias("last_date"),
        )
    )
    custody_terms = (
        _unpivot_terms(term_counts, "custody_value")
        .groupBy("instrument_code", "attribute", "custody_value")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    book_terms = _unpivot_terms(ledgers.master, "book_value")
    return (
        lookup(book_terms, custody_terms, ["instrument_code", "attribute"], "inner")
        .filter("custody_value <> book_value")
        .select(
            "security_id",
            "attribute",
            "custody_value",
            "book_value",
            "instrument_code",
            "line_count",
            "first_date",
            "last_date",
        )
    )


def _unpivot_terms(df: DataFrame, value_col: str) -> DataFrame:
    stack_args = ", ".join(f"'{term}', string({term})" for term in TERM_COLUMNS)
    unpivoted = df.selectExpr(
        "*", f"stack({len(TERM_COLUMNS)}, {stack_args}) AS (attribute, {value_col})"
    )
    return unpivoted.filter(f"{value_col} IS NOT NULL").drop(*TERM_COLUMNS)
