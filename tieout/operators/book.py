"""Aggregate raw book lots into positions and filter them to the reconciliation scope."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tieout.functions.amounts import total
from tieout.operators.instruments import get_codes_by_type, exclude_instruments
from tieout.operators.joins import lookup
from tieout.rules import Rules


def sum_book_lots(history: DataFrame) -> DataFrame:
    """Sum the quantity by date, client, security and lot-level maturity date."""
    maturity = col("maturity_date").cast("date").alias("maturity_date")
    return history.groupBy("as_of_date", "client_id", "security_id", maturity).agg(
        total("quantity").alias("quantity")
    )


def holdings_by_security(history: DataFrame) -> DataFrame:
    """Return the lot count, total quantity and earliest maturity per date, client and security."""
    return history.groupBy("as_of_date", "client_id", "security_id").agg(
        count("*").alias("lots"),
        total("quantity").alias("quantity"),
        F.min("maturity_date").cast("date").alias("first_maturity_date"),
    )


def exclude_generic_codes(securities: DataFrame, rules: Rules) -> DataFrame:
    """Drop securities with a null code or one of the generic government codes."""
    code = col("instrument_code")
    return securities.filter(code.isNotNull() & ~code.isin(list(rules.excluded_codes)))


def exclude_clients(df: DataFrame, excluded_clients: DataFrame) -> DataFrame:
    """Drop the rows of clients that use another custodian."""
    return df.join(excluded_clients, "client_id", "left_anti")


def filter_securities_in_scope(
    securities: DataFrame, live: DataFrame, rules: Rules
) -> DataFrame:
    """Return the securities in scope for reconciliation, with their code, description and price."""
    eligible = exclude_generic_codes(securities, rules)
    return exclude_instruments(
        eligible, get_codes_by_type(live, rules.excluded_book_types)
    ).select("security_id", "instrument_code", "description", "unit_price")


def filter_and_enrich_positions(
    positions: DataFrame,
    owners: DataFrame,
    securities: DataFrame,
    owners_last: bool = False,
) -> DataFrame:
    """Inner-join positions to the given owners and securities, adding the columns of both.

    Scope filters run on the two dimensions, once per client and security instead of once per lot.
    Securities are joined last so that their descriptions are never shuffled with the positions.
    If there are no descriptions, set ``owners_last`` to avoid shuffling the tax ids instead.
    """
    if owners_last:
        with_securities = lookup(positions, securities, ["security_id"], "inner")
        return lookup(with_securities, owners, ["client_id"], "inner")
    with_owners = lookup(positions, owners, ["client_id"], "inner")
    return lookup(with_owners, securities, ["security_id"], "inner")
