"""Custody-to-book reconciliation of quantities, movements and static data."""

from tieout.plans.comparisons.late_postings import rerun_after_late_postings
from tieout.plans.comparisons.quantities import (
    reconcile_funds,
    reconcile_holders,
    reconcile_instruments,
    reconcile_managed,
    reconcile_movements,
    reconcile_without_hash_marks,
)
from tieout.plans.comparisons.terms import (
    holder_dimension,
    instrument_dimension,
    instrument_term_mismatches,
    maturity_check,
)

__all__ = [
    "holder_dimension",
    "instrument_dimension",
    "instrument_term_mismatches",
    "maturity_check",
    "reconcile_funds",
    "reconcile_holders",
    "reconcile_instruments",
    "reconcile_managed",
    "reconcile_movements",
    "reconcile_without_hash_marks",
    "rerun_after_late_postings",
]
