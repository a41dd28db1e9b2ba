"""Schemas and final transformations for the five exception reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from tieout.functions.amounts import MONEY_TYPE, QUANTITY_TYPE, notional
from tieout.operators.compare import HOLDER_DAY_KEYS, INSTRUMENT_DAY_KEYS
from tieout.operators.custody import exclude_fund_shares, own_account_positions
from tieout.operators.holders import backfill_holder_name, enrich_holders
from tieout.operators.instruments import (
    attach_master_type,
    attach_short_name,
    enrich_instruments,
)
from tieout.operators.joins import (
    flag_matching_keys,
    semi_join,
    lookup,
    bloom_prefilter,
)
from tieout.rules import Rules
from tieout.sources.schemas import TableSchema

REPORT_SCHEMAS: dict[str, TableSchema] = {
    "fund_breaks": {
        "as_of_date": "date",
        "instrument_code": "string",
        "holder_name": "string",
        "client_id": "bigint",
        "short_name": "string",
        "custody_issue_date": "date",
        "custody_maturity_date": "date",
        "book_maturity_date": "date",
        "custody_qty": QUANTITY_TYPE,
        "book_qty": QUANTITY_TYPE,
        "diff": QUANTITY_TYPE,
    },
    "managed_breaks": {
        "as_of_date": "date",
        "instrument_code": "string",
        "client_id": "bigint",
        "holder_name": "string",
        "instrument_type": "string",
        "short_name": "string",
        "custody_issue_date": "date",
        "custody_maturity_date": "date",
        "book_maturity_date": "date",
        "book_qty": QUANTITY_TYPE,
        "custody_qty": QUANTITY_TYPE,
        "diff": QUANTITY_TYPE,
    },
    "own_account_report": {
        "as_of_date": "date",
        "account": "string",
        "instrument_type": "string",
        "instrument_code": "string",
        "issue_date": "date",
        "maturity_date": "date",
        "quantity": QUANTITY_TYPE,
    },
    "missing_at_custodian": {
        "as_of_date": "date",
        "instrument_code": "string",
        "short_name": "string",
        "in_managed_breaks": "boolean",
        "in_fund_breaks": "boolean",
        "book_qty": QUANTITY_TYPE,
        "security_id": "bigint",
        "issue_date": "date",
        "maturity_date": "date",
        "unit_price": QUANTITY_TYPE,
        "notional": MONEY_TYPE,
    },
    "missing_in_book": {
        "as_of_date": "date",
        "instrument_code": "string",
        "instrument_type": "string",
        "issue_date": "date",
        "maturity_date": "date",
    },
}


def shape_report(df: DataFrame, report_name: str) -> DataFrame:
    """Select the report's columns in schema order."""
    return df.selectExpr(*REPORT_SCHEMAS[report_name])


def order_report(report_df: DataFrame) -> DataFrame:
    """Sort by date and code, breaking ties on the other columns for a deterministic order."""
    leading_cols = ["as_of_date", "instrument_code"]
    return report_df.orderBy(
        *map(asc_nulls_last, dict.fromkeys(leading_cols + report_df.columns))
    )


def fund_breaks(
    breaks_df: DataFrame, holders_df: DataFrame, instruments_df: DataFrame, rules: Rules
) -> DataFrame:
    """Enrich fund breaks. A fund with several clients appears once, under the lowest client ID."""
    min_client_df = holders_df.groupBy(*HOLDER_DAY_KEYS, "holder_name").agg(
        F.min("client_id").alias("client_id")
    )
    enriched_df = enrich_instruments(
        enrich_holders(breaks_df, min_client_df), instruments_df
    )
    return shape_report(
        exclude_fund_shares(enriched_df, rules, "custody_type"), "fund_breaks"
    )


def managed_breaks(
    breaks_df: DataFrame,
    persons_df: DataFrame,
    instruments_df: DataFrame,
    live_securities_df: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Enrich managed portfolio breaks, using the book instrument type, not the custodian's."""
    typed_df = exclude_fund_shares(
        attach_master_type(breaks_df, live_securities_df), rules
    )
    enriched_df = enrich_instruments(
        backfill_holder_name(typed_df, persons_df), instruments_df
    )
    return shape_report(enriched_df, "managed_breaks")


def own_account_report(omnibus_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the own-account rows as reported by the custodian, without aggregation."""
    return shape_report(own_account_positions(omnibus_df, rules), "own_account_report")


def break_membership_flags(
    df: DataFrame, managed_breaks_df: DataFrame, fund_breaks_df: DataFrame
) -> DataFrame:
    """Flag whether each row's instrument occurs in that day's managed and fund breaks."""
    df = flag_matching_keys(
        df, managed_breaks_df, INSTRUMENT_DAY_KEYS, "in_managed_breaks"
    )
    return flag_matching_keys(df, fund_breaks_df, INSTRUMENT_DAY_KEYS, "in_fund_breaks")


def attach_unit_price(df: DataFrame, securities_df: DataFrame) -> DataFrame:
    """Join each row to every security with its code and value ``book_qty`` at that unit price."""
    terms_df = securities_df.select(
        "instrument_code", "security_id", "issue_date", "maturity_date", "unit_price"
    )
    priced_df = lookup(df, terms_df, ["instrument_code"], "inner")
    return priced_df.withColumn("notional", notional("unit_price", "book_qty"))


def keep_held_securities(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Keep securities with at least one lot that day, regardless of its client or quantity."""
    return semi_join(df, history_df, ["security_id", "as_of_date"])


def missing_at_custodian(
    flagged_df: DataFrame, securities_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Value the flagged book-only codes, once per held security. Don't sum across securities."""
    priced_df = attach_unit_price(
        attach_short_name(flagged_df, securities_df), securities_df
    )
    lots_df = bloom_prefilter(
        history_df,
        bloom_prefilter(securities_df, flagged_df, ["instrument_code"]),
        ["security_id"],
    )
    return shape_report(
        keep_held_securities(priced_df, lots_df), "missing_at_custodian"
    )


def missing_in_book(custody_only_df: DataFrame, rules: Rules) -> DataFrame:
    """Report the custody-only codes with the custodian's instrument type and dates."""
    renamed_df = custody_only_df.withColumnsRenamed(
        {
            "custody_type": "instrument_type",
            "custody_issue_date": "issue_date",
            "custody_maturity_date": "maturity_date",
        }
    )
    return shape_report(exclude_fund_shares(renamed_df, rules), "missing_in_book")
