"""Approximate aggregations based on sketches."""

from tieout.plans.estimates.sketches import (
    approx_distinct_holders,
    approx_position_overlap,
    approx_position_quantiles,
)

__all__ = [
    "approx_distinct_holders",
    "approx_position_overlap",
    "approx_position_quantiles",
]
