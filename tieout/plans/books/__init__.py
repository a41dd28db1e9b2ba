"""Queries on the firm's books: in-scope positions, audits, valuations, snapshots and exports."""

from tieout.plans.books.audit import ambiguous_instrument_codes, book_integrity_audit
from tieout.plans.books.positions import (
    book_positions,
    client_directory,
    live_instruments,
    scope_exclusions,
)
from tieout.plans.books.storage import export_book_positions, load_book_snapshot
from tieout.plans.books.valuation import client_maturity_ladder, confirmation_sample

__all__ = [
    "ambiguous_instrument_codes",
    "book_integrity_audit",
    "book_positions",
    "client_directory",
    "client_maturity_ladder",
    "confirmation_sample",
    "export_book_positions",
    "live_instruments",
    "load_book_snapshot",
    "scope_exclusions",
]
