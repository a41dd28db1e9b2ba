"""Steps that enrich report rows with holder and instrument attributes."""

from pyspark.sql import DataFrame, SparkSession

from tieout.ledgers import Ledgers
from tieout.operators import custody, holders, instruments, reports
from tieout.operators.compare import INSTRUMENT_DAY_KEYS, POSITION_KEYS, breaks_only
from tieout.plans.reports.exceptions import HOLDER_INPUTS
from tieout.rules import DEFAULT_RULES, Rules

HOLDER_COLUMNS = ("as_of_date", "tax_id", "client_id", "holder_name")
HOLDER_BREAK_COLUMNS = (*HOLDER_COLUMNS, "instrument_code", "diff")
BOOK_ONLY_COLUMNS = ("as_of_date", "instrument_code", "book_qty")
PRICED_COLUMNS = (*BOOK_ONLY_COLUMNS, "security_id", "unit_price", "notional")


def instrument_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, code and type of each security with a non-null instrument type."""
    master_df = Ledgers.open(spark, data_dir, DEFAULT_RULES).master
    with_type_df = master_df.filter("instrument_type IS NOT NULL")
    return with_type_df.select("security_id", "instrument_code", "instrument_type")


def attach_fund_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tax id and fund name by short name for all fund records, fund shares included."""
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    enriched_df = custody.attach_fund_identity(
        ledgers.fund_positions, ledgers.fund_identities
    )
    return enriched_df.select(
        *custody.LINE_ORDER, "fund_short_name", "tax_id", "fund_name"
    )


def enrich_instruments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each instrument break with the instrument's custody and book attributes."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage("by_instrument")
    dimension_df = ledgers.instrument_dimension
    breaks_df = breaks_only(ledgers.by_instrument).select(*INSTRUMENT_DAY_KEYS, "diff")
    return instruments.enrich_instruments(breaks_df, dimension_df).select(
        *dimension_df.columns, "diff"
    )


def attach_master_type(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the book instrument type to each difference between the holder feed and the books."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    with_type_df = instruments.attach_master_type(
        ledgers.managed_differences, ledgers.live
    )
    return with_type_df.select("as_of_date", *POSITION_KEYS, "diff", "instrument_type")


def keep_active_holders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active holders per date. Custody-only holders still have a null client id."""
    return _get_active_holders(spark, data_dir, rules).select(*HOLDER_COLUMNS)


def backfill_client_id(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the custody-only holders with their client ids backfilled."""
    unmatched_df = _get_active_holders(spark, data_dir, rules).filter(
        "client_id IS NULL"
    )
    return holders.backfill_client_id(unmatched_df).select(*HOLDER_COLUMNS)


def enrich_holders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join holder feed vs. book differences to the holder dimension, one row per matched client."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage(*HOLDER_INPUTS)
    enriched_df = holders.enrich_holders(
        ledgers.managed_differences, ledgers.holder_dimension
    )
    return enriched_df.select(*HOLDER_BREAK_COLUMNS)


def exclude_fund_clients(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return managed portfolio breaks: holder feed vs. book differences, excluding fund clients."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage(*HOLDER_INPUTS)
    return ledgers.managed_break_list.select(*HOLDER_BREAK_COLUMNS)


def backfill_holder_name(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the managed breaks that lack a custody holder name, backfilled from the books."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage(*HOLDER_INPUTS)
    missing_name_df = ledgers.managed_break_list.filter("holder_name IS NULL")
    return holders.backfill_holder_name(missing_name_df, ledgers.persons).select(
        *HOLDER_BREAK_COLUMNS
    )


def break_membership_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each book-only instrument appears in that date's managed and fund breaks."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage(*HOLDER_INPUTS)
    flagged_df = reports.break_membership_flags(
        ledgers.by_instrument.filter("book_only"),
        ledgers.managed_break_list,
        ledgers.fund_break_list,
    )
    return flagged_df.select(*BOOK_ONLY_COLUMNS, "in_managed_breaks", "in_fund_breaks")


def attach_unit_price(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add unit price and notional to book-only instruments, one row per security with that code."""
    return _price_book_only_positions(Ledgers.open(spark, data_dir, rules)).select(
        *PRICED_COLUMNS
    )


def keep_held_securities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter the priced book-only instruments to securities held on that date."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    return reports.keep_held_securities(
        _price_book_only_positions(ledgers), ledgers.history
    ).select(*PRICED_COLUMNS)


def _get_active_holders(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    ledgers = Ledgers.open(spark, data_dir, rules)
    return holders.keep_active_holders(ledgers.holder_pairs, ledgers.directory)


def _price_book_only_positions(ledgers: Ledgers) -> DataFrame:
    return reports.attach_unit_price(
        ledgers.by_instrument.filter("book_only"), ledgers.securities
    )
