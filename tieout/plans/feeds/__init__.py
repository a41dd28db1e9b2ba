"""Readers, ingestion and data quality checks for custodian feeds."""

from tieout.plans.feeds.intervals import (
    custody_position_as_of,
    custody_position_intervals,
)
from tieout.plans.feeds.quality import (
    feed_completeness,
    omnibus_vs_holders,
    quarantine_feed_lines,
)
from tieout.plans.feeds.readers import (
    read_fund_positions,
    read_fund_registry,
    read_holder_positions,
    read_omnibus_positions,
)

__all__ = [
    "custody_position_as_of",
    "custody_position_intervals",
    "feed_completeness",
    "omnibus_vs_holders",
    "quarantine_feed_lines",
    "read_fund_positions",
    "read_fund_registry",
    "read_holder_positions",
    "read_omnibus_positions",
]
