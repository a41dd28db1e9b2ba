"""Steps that filter rows to the reconciliation scope."""

from pyspark.sql import DataFrame, SparkSession

from tieout.ledgers import Ledgers
from tieout.operators import book, compare, custody, instruments
from tieout.operators.joins import lookup
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.tables import TableFolder

LOT_COLUMNS = ("as_of_date", "client_id", "security_id", "quantity")
COMPARISON_COLUMNS = (
    "as_of_date",
    "instrument_code",
    "custody_qty",
    "book_qty",
    "diff",
)


def fund_clients(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active clients in a fund processing group."""
    directory_df = Ledgers.open(spark, data_dir, rules).directory
    return directory_df.filter("is_fund").select("client_id", "tax_id")


def active_clients(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active clients that have a tax id."""
    directory_df = Ledgers.open(spark, data_dir, rules).directory
    return directory_df.filter("is_active").select("client_id", "client_name", "tax_id")


def position_snapshot(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the lots on the run's business date whose security has a non-generic code."""
    ledgers = Ledgers(TableFolder(spark, data_dir), rules, [rules.business_date])
    securities_df = book.exclude_generic_codes(ledgers.securities, rules)
    return lookup(ledgers.history, securities_df, ["security_id"], "inner").select(
        *LOT_COLUMNS, "instrument_code"
    )


def exclude_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lots except those of clients that use another custodian."""
    source = TableFolder(spark, data_dir)
    lots_df = book.exclude_clients(
        source.read("position_history"), source.read("excluded_clients")
    )
    return lots_df.select(*LOT_COLUMNS)


def exclude_instrument_type(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return lots of known securities, dropping codes used by live securities of excluded types."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    excluded_codes = instruments.get_codes_by_type(
        ledgers.live, rules.excluded_book_types
    )
    securities_df = instruments.exclude_instruments(ledgers.securities, excluded_codes)
    return lookup(ledgers.history, securities_df, ["security_id"], "inner").select(
        *LOT_COLUMNS, "instrument_code"
    )


def exclude_fund_shares(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the holder records excluding fund shares. Records of unknown type are kept."""
    return Ledgers.open(spark, data_dir, rules).managed_holdings


def own_account_positions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the source records of the own-account report, with file name and line number."""
    omnibus_df = Ledgers.open(spark, data_dir, rules).omnibus_positions
    return custody.own_account_positions(omnibus_df, rules)


def restrict_to_custody_funds(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the book positions in scope for the fund comparison."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    in_scope_df = custody.restrict_to_custody_funds(
        ledgers.book_side, ledgers.fund_holdings
    )
    return in_scope_df.select(*LOT_COLUMNS, "tax_id", "instrument_code")


def book_only(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the instruments in the books whose custody total is missing or zero."""
    return (
        Ledgers.open(spark, data_dir, rules)
        .by_instrument.filter("book_only")
        .select(*COMPARISON_COLUMNS)
    )


def custody_only(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the instruments at the custodian whose book total is missing or zero."""
    return (
        Ledgers.open(spark, data_dir, rules)
        .by_instrument.filter("custody_only")
        .select(*COMPARISON_COLUMNS)
    )


def breaks_only(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the instruments whose custody and book totals differ, with zero tolerance."""
    return compare.breaks_only(
        Ledgers.open(spark, data_dir, rules).by_instrument
    ).select(*COMPARISON_COLUMNS)
