"""Build the five exception reports, individually or together.

Exceptions are rare, so each report first finds them with simple sums and only then looks up names
and instrument terms from the matching input rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.ledgers import PARSED_FEEDS, Ledgers
from tieout.operators import holders, instruments, reports
from tieout.operators.compare import (
    HOLDER_DAY_KEYS,
    INSTRUMENT_DAY_KEYS,
    POSITION_DAY_KEYS,
    breaks_only,
    reconcile,
    totals,
)
from tieout.operators.custody import restrict_to_custody_funds
from tieout.operators.joins import lookup, materialize_dimension, bloom_prefilter
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import run_in_parallel, staged

# Upstream inputs shared by the break lists and the dimensions.
HOLDER_INPUTS = ("book_side", "fund_holdings", "parsed_holders")
BREAK_INPUTS = ("book_side", "directory", "parsed_funds", "fund_identities")
ALL_INPUTS = ("book_side", "directory", *PARSED_FEEDS)


def build_all_reports(ledgers: Ledgers) -> dict[str, DataFrame]:
    """Return the five reports by name, parsing each feed and enriching each exception only once."""
    rules = ledgers.rules
    ledgers.stage(*ALL_INPUTS).stage("fund_identities").stage("fund_side")
    ledgers.stage("one_sided", "fund_break_list", "portfolio_differences")
    fund_diffs = ledgers.fund_break_list
    portfolio_diffs = ledgers.portfolio_differences
    breaks = union_all(fund_diffs, portfolio_diffs)
    holder_dim, terms = run_in_parallel(
        ledgers.spark,
        lambda: staged(ledgers.holders_of(breaks), "holders"),
        lambda: staged(
            ledgers.instruments_of(union_all(breaks, ledgers.one_sided)), "terms"
        ),
    )
    instrument_dim = ledgers.described(terms)
    managed_diffs = _enrich_and_exclude_funds(portfolio_diffs, holder_dim)
    fund_holder_dim = bloom_prefilter(holder_dim, fund_diffs, HOLDER_DAY_KEYS)
    fund_instrument_dim = ledgers.described(
        bloom_prefilter(terms, fund_diffs, INSTRUMENT_DAY_KEYS)
    )
    book_only = terms.filter("book_only")
    book_only_diffs = bloom_prefilter(portfolio_diffs, book_only, INSTRUMENT_DAY_KEYS)
    flagged = reports.break_membership_flags(
        book_only,
        _enrich_and_exclude_funds(
            book_only_diffs,
            bloom_prefilter(holder_dim, book_only_diffs, HOLDER_DAY_KEYS),
        ),
        fund_diffs,
    )
    return {
        "fund_breaks": reports.fund_breaks(
            fund_diffs, fund_holder_dim, fund_instrument_dim, rules
        ),
        "managed_breaks": reports.managed_breaks(
            managed_diffs, ledgers.persons, instrument_dim, ledgers.live, rules
        ),
        "own_account_report": reports.own_account_report(
            ledgers.omnibus_positions, rules
        ),
        "missing_at_custodian": reports.missing_at_custodian(
            flagged, ledgers.securities, ledgers.history
        ),
        "missing_in_book": reports.missing_in_book(terms.filter("custody_only"), rules),
    }


def _enrich_and_exclude_funds(differences: DataFrame, clients: DataFrame) -> DataFrame:
    return holders.exclude_fund_clients(holders.enrich_holders(differences, clients))


def fund_breaks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return quantity mismatches per fund and instrument, with fund and instrument details."""
    ledgers = (
        Ledgers.open(spark, data_dir, rules).stage(*BREAK_INPUTS).stage("fund_side")
    )
    breaks = ledgers.stage("fund_break_list").fund_break_list
    instrument_dim = ledgers.described(ledgers.instruments_of(breaks))
    return reports.fund_breaks(
        breaks, ledgers.holders_of(breaks), instrument_dim, rules
    )


def managed_breaks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return quantity mismatches per managed portfolio and instrument, with their details.

    A holder's full quantities repeat for each of its portfolios, so summing rows double-counts.
    """
    ledgers = Ledgers.open(spark, data_dir, rules).stage(
        *BREAK_INPUTS, "parsed_holders"
    )
    portfolio_diffs = ledgers.stage("portfolio_differences").portfolio_differences
    breaks = _enrich_and_exclude_funds(
        portfolio_diffs, ledgers.holders_of(portfolio_diffs)
    )
    instrument_dim = ledgers.described(ledgers.instruments_of(portfolio_diffs))
    return reports.managed_breaks(
        breaks, ledgers.persons, instrument_dim, ledgers.live, rules
    )


def own_account_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return positions left in the firm's own custody account, excluding fund shares."""
    return reports.own_account_report(
        Ledgers.open(spark, data_dir, rules).omnibus_positions, rules
    )


def missing_at_custodian(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return book-only instruments with their valuations and break list membership flags."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage("book_side", "parsed_funds")
    book_only, fund_holdings, managed_holdings = run_in_parallel(
        spark,
        lambda: staged(ledgers.one_sided.filter("book_only"), "book_only"),
        lambda: ledgers.fund_holdings,
        lambda: ledgers.managed_holdings,
    )
    filter_book_only = partial(
        lookup, dimension=book_only, keys=INSTRUMENT_DAY_KEYS, how="left_semi"
    )
    book = filter_book_only(ledgers.book_side)
    by_fund = reconcile(
        filter_book_only(fund_holdings),
        restrict_to_custody_funds(book, fund_holdings),
        POSITION_DAY_KEYS,
    )
    portfolio_diffs = staged(
        breaks_only(
            reconcile(filter_book_only(managed_holdings), book, POSITION_DAY_KEYS)
        )
    )
    flagged = reports.break_membership_flags(
        lookup(book_only, instruments.aggregate_book_terms(book), INSTRUMENT_DAY_KEYS),
        _enrich_and_exclude_funds(portfolio_diffs, ledgers.clients_of(portfolio_diffs)),
        breaks_only(by_fund),
    )
    return reports.missing_at_custodian(flagged, ledgers.securities, ledgers.history)


def missing_in_book(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return custody instruments whose book total is missing or zero, excluding fund shares."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    book_keys = (
        totals(ledgers.book_side, INSTRUMENT_DAY_KEYS)
        .filter("quantity <> 0")
        .drop("quantity")
    )
    custody_only = lookup(
        ledgers.account_positions,
        materialize_dimension(book_keys),
        INSTRUMENT_DAY_KEYS,
        "left_anti",
    )
    return reports.missing_in_book(
        instruments.aggregate_custody_terms(custody_only), rules
    )
