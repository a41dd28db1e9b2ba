"""Derived reconciliation tables and the dependencies between them."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import book, custody, holders, instruments
from tieout.operators.calendar import Calendar
from tieout.operators.compare import (
    HOLDER_DAY_KEYS,
    INSTRUMENT_DAY_KEYS,
    POSITION_DAY_KEYS,
    breaks_only,
    reconcile,
)
from tieout.operators.joins import (
    semi_join,
    lookup,
    materialize_dimension,
    bloom_prefilter,
)
from tieout.operators.rows import union_all
from tieout.rules import Rules
from tieout.sources.feeds import (
    FUND_FEED,
    HOLDER_FEED,
    OMNIBUS_FEED,
    REGISTRY_FEED,
    Feed,
    select_valid_records,
    parse_lines,
    rejected,
)
from tieout.sources.tables import Source, TableFolder
from tieout.workspace import run_in_parallel, staged

PARSED_FEEDS = {
    "parsed_omnibus": OMNIBUS_FEED,
    "parsed_funds": FUND_FEED,
    "parsed_holders": HOLDER_FEED,
    "parsed_registry": REGISTRY_FEED,
}


class Ledgers:
    """Book and custody sides of a reconciliation, for all business dates or the given ones.

    Each table is a DataFrame built lazily on first access, so a job reads only the inputs it
    needs. ``tables`` overrides inputs by name, for example with a subset or a stream.
    """

    def __init__(
        self,
        source: Source,
        rules: Rules,
        dates: Sequence[date] | None = None,
        **tables: DataFrame,
    ):
        self.spark = source.spark
        self.source = source
        self.rules = rules
        self.dates = dates
        self._tables = tables
        self._staged = {
            name
            for name, feed in PARSED_FEEDS.items()
            if source.stores_parsed_feeds and feed.table not in tables
        }

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, rules: Rules) -> "Ledgers":
        """Create ledgers for all dates from a directory of Parquet tables."""
        return cls(TableFolder(spark, data_dir), rules)

    def table(self, name: str) -> DataFrame:
        """Return a raw input table by name."""
        if name not in self._tables:
            self._tables[name] = self.source.read(name, self.dates)
        return self._tables[name]

    def stage(self, *names: str) -> "Ledgers":
        """Materialize the named attributes in parallel so downstream steps can reuse them.

        Stage an attribute before accessing any that depend on it.
        """
        run_in_parallel(self.spark, *(partial(self._stage, name) for name in names))
        return self

    def _stage(self, name: str) -> None:
        if name not in self._staged:
            setattr(self, name, staged(getattr(self, name), name))
            self._staged.add(name)

    def _together(self, *names: str) -> list[DataFrame]:
        """Build the named attributes in parallel, since some must look up file headers first."""
        return run_in_parallel(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def _parsed(self, feed: Feed) -> DataFrame:
        if feed.table in self._tables:
            return parse_lines(self._tables[feed.table], self.source.named(feed))
        return self.source.parsed(feed, self.dates)

    # Book side

    @cached_property
    def history(self) -> DataFrame:
        """Raw lot-level position history."""
        return self.table("position_history")

    @cached_property
    def securities(self) -> DataFrame:
        """All securities, cleaned."""
        return instruments.clean_securities(self.table("securities"))

    @cached_property
    def master(self) -> DataFrame:
        """All securities with their type names."""
        return instruments.instrument_master(
            self.securities, self.table("security_types")
        )

    @cached_property
    def live(self) -> DataFrame:
        """Unmatured, non-government securities."""
        return instruments.live_instruments(self.master, self.rules)

    @cached_property
    def fund_share_codes(self) -> DataFrame:
        """Instrument codes classified as live fund shares on the book side."""
        return materialize_dimension(
            instruments.get_codes_by_type(self.live, [self.rules.fund_share_type])
        )

    @cached_property
    def persons(self) -> DataFrame:
        """All persons, cleaned."""
        return holders.clean_persons(self.table("persons"))

    @cached_property
    def directory(self) -> DataFrame:
        """Clients with their tax ids and flags."""
        return holders.client_directory(
            self.table("book_clients"), self.persons, self.rules
        )

    @cached_property
    def owners(self) -> DataFrame:
        """Persons in scope for reconciliation."""
        return book.exclude_clients(self.persons, self.table("excluded_clients"))

    @cached_property
    def scoped_securities(self) -> DataFrame:
        """Securities in scope for reconciliation."""
        return book.filter_securities_in_scope(self.securities, self.live, self.rules)

    def in_scope(self, positions_df: DataFrame) -> DataFrame:
        """Filter raw or aggregated lots by the scope rules and add holder and instrument keys."""
        return book.filter_and_enrich_positions(
            positions_df, self.owners, self.scoped_securities
        )

    @cached_property
    def book_positions(self) -> DataFrame:
        """In-scope positions with names, descriptions and prices."""
        return self.in_scope(book.sum_book_lots(self.history))

    @cached_property
    def book_side(self) -> DataFrame:
        """In-scope positions without long text columns, used as the book side of all comparisons."""
        owners_df = materialize_dimension(self.owners.select("client_id", "tax_id"))
        securities_df = self.scoped_securities.selectExpr(
            "security_id",
            "instrument_code",
            "description IS NOT NULL AS has_description",
        )
        lot_totals_df = book.sum_book_lots(self.history)
        detail_columns = (
            "client_id",
            "security_id",
            "maturity_date",
            "quantity",
            "has_description",
        )
        positions_df = book.filter_and_enrich_positions(
            lot_totals_df, owners_df, securities_df, owners_last=True
        )
        return positions_df.select(*POSITION_DAY_KEYS, *detail_columns)

    # Custodian feeds

    @cached_property
    def parsed_omnibus(self) -> DataFrame:
        """Parsed omnibus feed, including rejected lines."""
        return self._parsed(OMNIBUS_FEED)

    @cached_property
    def parsed_funds(self) -> DataFrame:
        """Parsed fund feed, including rejected lines."""
        return self._parsed(FUND_FEED)

    @cached_property
    def parsed_holders(self) -> DataFrame:
        """Parsed holder feed, including rejected lines."""
        return self._parsed(HOLDER_FEED)

    @cached_property
    def parsed_registry(self) -> DataFrame:
        """Parsed registry feed, including rejected lines."""
        return self._parsed(REGISTRY_FEED)

    @cached_property
    def rejected_lines(self) -> DataFrame:
        """Rejected lines from all four feeds."""
        parsed_dfs = self._together(
            "parsed_omnibus", "parsed_funds", "parsed_holders", "parsed_registry"
        )
        return union_all(
            *map(
                rejected,
                parsed_dfs,
                (OMNIBUS_FEED, FUND_FEED, HOLDER_FEED, REGISTRY_FEED),
            )
        )

    @cached_property
    def omnibus_positions(self) -> DataFrame:
        """Valid position records for omnibus and proprietary accounts."""
        return select_valid_records(self.parsed_omnibus)

    @cached_property
    def fund_positions(self) -> DataFrame:
        """Valid position records for fund accounts."""
        return select_valid_records(self.parsed_funds)

    @cached_property
    def holder_positions(self) -> DataFrame:
        """Valid position records for the underlying holders of omnibus accounts."""
        return select_valid_records(self.parsed_holders)

    @cached_property
    def registry(self) -> DataFrame:
        """All valid fund registry records."""
        return select_valid_records(self.parsed_registry).drop("participant")

    @cached_property
    def fund_identities(self) -> DataFrame:
        """Registry records deduplicated to one per fund and date."""
        return custody.fund_identities(self.registry)

    @cached_property
    def fund_holdings(self) -> DataFrame:
        """Fund positions enriched with tax ids, excluding fund shares."""
        identities_df = materialize_dimension(
            self.fund_identities.drop("file_name", "line_no", "account")
        )
        positions_df = custody.exclude_fund_shares(self.fund_positions, self.rules)
        return custody.attach_fund_identity(positions_df, identities_df)

    @cached_property
    def fund_side(self) -> DataFrame:
        """Custody side of the fund comparison: `fund_holdings` without names or instrument terms."""
        identities_df = materialize_dimension(
            self.fund_identities.select(*custody.FUND_NAME_DAY_KEYS, "tax_id")
        )
        positions_df = custody.exclude_fund_shares(self.fund_positions, self.rules)
        enriched_df = custody.attach_fund_identity(
            positions_df, identities_df, ["tax_id"]
        )
        return enriched_df.select(*POSITION_DAY_KEYS, "quantity")

    @cached_property
    def managed_holdings(self) -> DataFrame:
        """Holder positions, excluding fund shares."""
        return custody.exclude_fund_shares(self.holder_positions, self.rules)

    @cached_property
    def custody_holdings(self) -> DataFrame:
        """Holder-level custody positions for both funds and managed portfolios."""
        holdings_dfs = self._together("fund_holdings", "managed_holdings")
        return union_all(
            *(df.select(*POSITION_DAY_KEYS, "quantity") for df in holdings_dfs)
        )

    @cached_property
    def account_positions(self) -> DataFrame:
        """Custody side of the instrument-level comparison."""
        return custody.account_positions(
            self.omnibus_positions, self.fund_positions, self.rules
        )

    # Comparisons

    @cached_property
    def by_instrument(self) -> DataFrame:
        """Custody-to-book comparison by date and instrument, with each side's instrument terms."""
        return instruments.compare_instruments(self.account_positions, self.book_side)

    @cached_property
    def one_sided(self) -> DataFrame:
        """Instruments missing from one side. Omits the terms, whose aggregation requires a sort."""
        flags_df = self.by_instrument.select(
            *INSTRUMENT_DAY_KEYS, "book_qty", "book_only", "custody_only"
        )
        return flags_df.filter("book_only OR custody_only")

    @cached_property
    def by_fund(self) -> DataFrame:
        """Fund feed reconciled against the book positions of the funds it reports."""
        fund_book_df = custody.restrict_to_custody_funds(self.book_side, self.fund_side)
        return reconcile(self.fund_side, fund_book_df, POSITION_DAY_KEYS)

    @cached_property
    def by_managed(self) -> DataFrame:
        """Holder feed reconciled against the full book, including funds."""
        return reconcile(self.managed_holdings, self.book_side, POSITION_DAY_KEYS)

    @cached_property
    def by_holder(self) -> DataFrame:
        """All holders reconciled against the book, excluding `fund_share_codes`."""
        *side_dfs, codes_df = self._together(
            "custody_holdings", "book_side", "fund_share_codes"
        )
        return instruments.exclude_instruments(
            reconcile(*side_dfs, POSITION_DAY_KEYS), codes_df
        )

    # Dimensions and break lists

    @cached_property
    def instrument_dimension(self) -> DataFrame:
        """Book and custody terms for each instrument and date."""
        return self.described(self.by_instrument)

    def described(self, comparison_df: DataFrame) -> DataFrame:
        """Build the instrument dimension from the given rows of `by_instrument`."""
        return instruments.attach_short_name(comparison_df, self.securities).select(
            "as_of_date",
            "instrument_code",
            "custody_type",
            "custody_issue_date",
            "custody_maturity_date",
            "short_name",
            "book_maturity_date",
        )

    @cached_property
    def custody_names(self) -> DataFrame:
        """Holder names reported by the custodian, by date and tax id."""
        return holders.custody_names(
            *self._together("holder_positions", "fund_holdings")
        )

    @cached_property
    def holding_clients(self) -> DataFrame:
        """Distinct clients with an in-scope position on each date."""
        return self.book_side.select("as_of_date", "tax_id", "client_id").distinct()

    @cached_property
    def holder_pairs(self) -> DataFrame:
        """Clients and custody names by date and tax id, including inactive holders."""
        self.stage("holding_clients", "custody_names")
        calendar = Calendar.of(self.holding_clients, self.custody_names)
        clients_df = holders.get_holder_clients(
            self.holding_clients, self.directory, calendar
        )
        return holders.join_holders(clients_df, self.custody_names)

    @cached_property
    def holder_dimension(self) -> DataFrame:
        """Clients and custody names by date and tax id, for active holders only."""
        active_df = holders.keep_active_holders(self.holder_pairs, self.directory)
        return holders.backfill_client_id(active_df)

    @cached_property
    def fund_break_list(self) -> DataFrame:
        """Fund positions that do not reconcile."""
        return breaks_only(self.by_fund)

    @cached_property
    def managed_differences(self) -> DataFrame:
        """Positions that differ between the holder feed and the full book."""
        return breaks_only(self.by_managed)

    @cached_property
    def portfolio_differences(self) -> DataFrame:
        """`managed_differences` excluding fund-only holders.

        The holder feed never lists funds, so without this early filter every fund position would
        be flagged as a break and labelled, only to be dropped later.
        """
        funds_df = materialize_dimension(
            holders.find_fund_only_holders(self.persons, self.directory)
        )
        side_dfs = self.managed_holdings, self.book_side
        managed_dfs = (lookup(df, funds_df, ["tax_id"], "left_anti") for df in side_dfs)
        return breaks_only(reconcile(*managed_dfs, POSITION_DAY_KEYS))

    @cached_property
    def managed_break_list(self) -> DataFrame:
        """Breaks per client, excluding funds because the holder feed never lists them."""
        enriched_df = holders.enrich_holders(
            self.managed_differences, self.holder_dimension
        )
        return holders.exclude_fund_clients(enriched_df)

    # The same dimensions for a small set of materialized rows, built from prefiltered inputs

    def instruments_of(self, keys_df: DataFrame) -> DataFrame:
        """Return `by_instrument` for the codes and dates in ``keys_df``, plus any false positives."""
        side_dfs = self.account_positions, self.book_side
        filtered_dfs = (
            bloom_prefilter(df, keys_df, INSTRUMENT_DAY_KEYS) for df in side_dfs
        )
        return instruments.compare_instruments(*filtered_dfs)

    def clients_of(self, keys_df: DataFrame) -> DataFrame:
        """Return clients with positions and active funds for the tax ids and dates in ``keys_df``."""
        return holders.clients_of(keys_df, self.book_side, self.directory)

    def holders_of(self, breaks_df: DataFrame) -> DataFrame:
        """Return `holder_dimension` for the tax ids and dates in ``breaks_df``."""
        # All of a fund's holdings take their name from its single registry record for the date.
        identities_df = bloom_prefilter(
            self.fund_identities, breaks_df, HOLDER_DAY_KEYS
        )
        funds_df = semi_join(identities_df, self.fund_side, HOLDER_DAY_KEYS)
        names_df = holders.custody_names(
            bloom_prefilter(self.holder_positions, breaks_df, HOLDER_DAY_KEYS), funds_df
        )
        pairs_df = holders.join_break_holders(
            breaks_df, self.clients_of(breaks_df), names_df
        )
        return holders.backfill_client_id(
            holders.keep_active_holders(pairs_df, self.directory)
        )
