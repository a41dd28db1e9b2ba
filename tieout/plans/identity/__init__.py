"""Entity resolution for holders and instruments identified differently in book and custody data."""

from tieout.plans.identity.codes import miscoded_instrument_pairs
from tieout.plans.identity.holders import (
    holder_name_mismatches,
    match_holders_by_name,
    unmatched_holders,
)

__all__ = [
    "holder_name_mismatches",
    "match_holders_by_name",
    "miscoded_instrument_pairs",
    "unmatched_holders",
]
