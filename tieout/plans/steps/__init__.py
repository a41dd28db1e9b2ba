"""Standalone queries for each step of the daily job, used to trace row-level lineage."""

from tieout.plans.steps.handling import (
    conform_types,
    display_labels,
    export_table,
    order_report,
    read_book_table,
    shape_report,
    write_reports,
)
from tieout.plans.steps.labelling import (
    attach_fund_identity,
    attach_master_type,
    attach_unit_price,
    backfill_client_id,
    backfill_holder_name,
    break_membership_flags,
    enrich_holders,
    enrich_instruments,
    exclude_fund_clients,
    instrument_master,
    keep_active_holders,
    keep_held_securities,
)
from tieout.plans.steps.scoping import (
    active_clients,
    book_only,
    breaks_only,
    custody_only,
    exclude_clients,
    exclude_fund_shares,
    exclude_instrument_type,
    fund_clients,
    own_account_positions,
    position_snapshot,
    restrict_to_custody_funds,
)
from tieout.plans.steps.summing import (
    dedupe_first,
    distinct_rows,
    first_non_null,
    holdings_by_security,
    merge_totals,
    sum_book_lots,
    totals_by_holder,
    totals_by_instrument,
    union_sources,
)
from tieout.plans.steps.values import (
    clean_code,
    date_stamp,
    format_compact_date,
    normalize_tax_id,
    notional,
    parse_decimal_comma,
    previous_business_day,
    quantity_diff,
    short_description,
)

__all__ = [
    "active_clients",
    "attach_fund_identity",
    "attach_master_type",
    "attach_unit_price",
    "backfill_client_id",
    "backfill_holder_name",
    "book_only",
    "break_membership_flags",
    "breaks_only",
    "clean_code",
    "conform_types",
    "custody_only",
    "date_stamp",
    "dedupe_first",
    "display_labels",
    "distinct_rows",
    "enrich_holders",
    "enrich_instruments",
    "exclude_clients",
    "exclude_fund_clients",
    "exclude_fund_shares",
    "exclude_instrument_type",
    "export_table",
    "first_non_null",
    "format_compact_date",
    "fund_clients",
    "holdings_by_security",
    "instrument_master",
    "keep_active_holders",
    "keep_held_securities",
    "merge_totals",
    "normalize_tax_id",
    "notional",
    "order_report",
    "own_account_positions",
    "parse_decimal_comma",
    "position_snapshot",
    "previous_business_day",
    "quantity_diff",
    "read_book_table",
    "restrict_to_custody_funds",
    "shape_report",
    "short_description",
    "sum_book_lots",
    "totals_by_holder",
    "totals_by_instrument",
    "union_sources",
    "write_reports",
]
