"""Book-side inputs to the reconciliation, and a summary of what its scope rules exclude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from tieout.functions.amounts import total
from tieout.ledgers import Ledgers
from tieout.operators.book import holdings_by_security
from tieout.operators.instruments import get_codes_by_type
from tieout.operators.joins import flag_matching_keys, lookup
from tieout.rules import DEFAULT_RULES, Rules


def live_instruments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return securities with a code and type maturing after the run date, bar government bonds."""
    return Ledgers.open(spark, data_dir, rules).live.select(
        "security_id",
        "instrument_code",
        "instrument_type",
        "description",
        "issue_date",
        "maturity_date",
    )


def client_directory(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each client's tax ID and whether it is an active fund or an active holder."""
    return Ledgers.open(spark, data_dir, rules).directory


def book_positions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the in-scope lots by date, client, security and maturity.

    Unknown securities and persons, blank and generic codes, excluded clients, and the codes of
    live securities of an excluded type are out of scope.
    """
    return Ledgers.open(spark, data_dir, rules).book_positions.select(
        "as_of_date",
        "client_id",
        "security_id",
        "maturity_date",
        "instrument_code",
        "description",
        "holder_name",
        "tax_id",
        "quantity",
    )


def scope_exclusions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize what each scope rule excludes per date. Every lot has exactly one outcome."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    excluded_type_codes_df = get_codes_by_type(ledgers.live, rules.excluded_book_types)
    code = col("instrument_code")
    code_exclusion_reason = when(code.isNull(), "blank_code").when(
        code.isin(list(rules.excluded_codes)), "excluded_code"
    )
    securities_df = flag_matching_keys(
        ledgers.securities, excluded_type_codes_df, ["instrument_code"], "by_type"
    ).select("security_id", code_exclusion_reason.alias("code_fault"), "by_type")
    clients_df = flag_matching_keys(
        ledgers.persons.select("client_id"),
        ledgers.table("excluded_clients"),
        ["client_id"],
        "by_client",
    )
    holdings_df = lookup(
        holdings_by_security(ledgers.history), clients_df, ["client_id"]
    )
    holdings_df = lookup(holdings_df, securities_df, ["security_id"])
    outcome = expr("""
        CASE WHEN by_type IS NULL THEN 'unknown_security'
             WHEN by_client IS NULL THEN 'unknown_person'
             WHEN code_fault IS NOT NULL THEN code_fault
             WHEN by_client THEN 'excluded_client'
             WHEN by_type THEN 'excluded_type'
             ELSE 'in_scope' END
    """)
    return holdings_df.groupBy("as_of_date", outcome.alias("outcome")).agg(
        F.sum("lots").alias("lots"),
        count_distinct("client_id").alias("client_count"),
        count_distinct("security_id").alias("security_count"),
        total("quantity").alias("quantity"),
    )
