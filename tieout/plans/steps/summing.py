"""Steps that union, aggregate and deduplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.ledgers import Ledgers
from tieout.operators import book, rows
from tieout.operators.compare import (
    HOLDER_DAY_KEYS,
    INSTRUMENT_DAY_KEYS,
    POSITION_DAY_KEYS,
    totals,
)
from tieout.operators.custody import LINE_ORDER, exclude_fund_shares
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.tables import TableFolder


def sum_book_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all lots by date, client, security and maturity, before any scope filters."""
    return book.sum_book_lots(TableFolder(spark, data_dir).read("position_history"))


def holdings_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum all lots by date, client and security."""
    return book.holdings_by_security(
        TableFolder(spark, data_dir).read("position_history")
    )


def union_sources(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the omnibus and fund records into one custody dataset, ranked by source."""
    return Ledgers.open(spark, data_dir, rules).account_positions.select(
        "source_rank", *LINE_ORDER, "as_of_date", "instrument_code", "quantity"
    )


def totals_by_instrument(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily totals per instrument for each source: omnibus feed, fund feed and books."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    return _totals_per_source(
        INSTRUMENT_DAY_KEYS,
        omnibus=ledgers.omnibus_positions,
        fund=exclude_fund_shares(ledgers.fund_positions, rules),
        book=ledgers.book_side,
    )


def merge_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily custody totals per instrument across the omnibus and fund feeds."""
    return totals(
        Ledgers.open(spark, data_dir, rules).account_positions, INSTRUMENT_DAY_KEYS
    )


def totals_by_holder(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily totals per position for each source: holder feed, fund feed and books."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    return _totals_per_source(
        POSITION_DAY_KEYS,
        holder=ledgers.managed_holdings,
        fund=ledgers.fund_holdings,
        book=ledgers.book_side,
    )


def first_non_null(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first non-null name in the custody files per date and tax id."""
    return Ledgers.open(spark, data_dir, rules).custody_names.filter(
        "tax_id IS NOT NULL"
    )


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by date and tax id, keeping the entire first record."""
    registry_df = Ledgers.open(spark, data_dir, DEFAULT_RULES).registry
    return rows.dedupe_first(registry_df, HOLDER_DAY_KEYS, LINE_ORDER)


def distinct_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct clients that hold an in-scope position on each date, with tax ids."""
    return Ledgers.open(spark, data_dir, rules).holding_clients


def _totals_per_source(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("source"), *keys, "quantity")
        for name, df in sources.items()
    )
    return totals(rows.union_all(*tagged_dfs), ["source", *keys])
