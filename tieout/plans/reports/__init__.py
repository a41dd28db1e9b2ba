"""The five exception reports, and the jobs that write them."""

from tieout.plans.reports.backfill import reconciliation_backfill
from tieout.plans.reports.daily import daily_reconciliation
from tieout.plans.reports.exceptions import (
    fund_breaks,
    managed_breaks,
    missing_at_custodian,
    missing_in_book,
    own_account_report,
)
from tieout.plans.reports.sheets import publish_report_sheets

__all__ = [
    "daily_reconciliation",
    "fund_breaks",
    "managed_breaks",
    "missing_at_custodian",
    "missing_in_book",
    "own_account_report",
    "publish_report_sheets",
    "reconciliation_backfill",
]
