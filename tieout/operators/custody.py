"""Scope filters and fund identity lookups for custodian records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, equal_null, lit

from tieout.operators.compare import HOLDER_DAY_KEYS
from tieout.operators.joins import lookup, materialize_dimension, bloom_prefilter
from tieout.operators.rows import dedupe_first, union_sources
from tieout.rules import Rules

FUND_NAME_DAY_KEYS = ("fund_short_name", "as_of_date")
LINE_ORDER = ("file_name", "line_no")


def exclude_fund_shares(
    df: DataFrame, rules: Rules, type_col: str = "instrument_type"
) -> DataFrame:
    """Drop fund shares, keeping rows with a null type."""
    return df.filter(~col(type_col).eqNullSafe(rules.fund_share_type))


def is_own_account(rules: Rules) -> Column:
    """Check whether an omnibus record is in the firm's own account (false for a null account)."""
    return equal_null("account", concat("participant", lit(rules.own_account_suffix)))


def own_account_positions(omnibus: DataFrame, rules: Rules) -> DataFrame:
    """Return the positions in the firm's own account, excluding fund shares."""
    return exclude_fund_shares(omnibus.filter(is_own_account(rules)), rules)


def account_positions(omnibus: DataFrame, funds: DataFrame, rules: Rules) -> DataFrame:
    """Build the custody side of the instrument-level reconciliation.

    Unions all omnibus records, followed by the fund records other than fund shares.
    """
    return union_sources(omnibus, exclude_fund_shares(funds, rules))


def fund_identities(registry: DataFrame) -> DataFrame:
    """Deduplicate each day's registry by tax id and then by short name, keeping the first record.

    Both keys are then unique per day, so registry duplicates cannot fan out a join to positions.
    """
    return dedupe_first(
        dedupe_first(registry, HOLDER_DAY_KEYS, LINE_ORDER),
        FUND_NAME_DAY_KEYS,
        LINE_ORDER,
    )


def attach_fund_identity(
    positions: DataFrame,
    identities: DataFrame,
    columns: Sequence[str] = ("tax_id", "fund_name"),
) -> DataFrame:
    """Left-join ``columns`` from the same day's registry, keeping unregistered funds."""
    funds = identities.select(*FUND_NAME_DAY_KEYS, *columns)
    return lookup(positions, funds, FUND_NAME_DAY_KEYS)


def restrict_to_custody_funds(book: DataFrame, fund_holdings: DataFrame) -> DataFrame:
    """Filter book positions to funds that have at least one custodian record on the same day."""
    fund_keys = materialize_dimension(fund_holdings.select(*HOLDER_DAY_KEYS).distinct())
    return lookup(
        bloom_prefilter(book, fund_keys, HOLDER_DAY_KEYS),
        fund_keys,
        HOLDER_DAY_KEYS,
        "left_semi",
    )
