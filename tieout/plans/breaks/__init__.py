"""Break management: tracking, root cause analysis and prioritisation."""

from tieout.plans.breaks.causes import (
    break_attribution,
    break_causes,
    explain_breaks_by_lots,
)
from tieout.plans.breaks.register import break_register_upsert
from tieout.plans.breaks.tracking import (
    break_episodes,
    break_roll_forward,
    match_rate_scorecard,
)
from tieout.plans.breaks.worklists import (
    break_cases,
    largest_valued_breaks,
    reallocation_proposals,
)

__all__ = [
    "break_attribution",
    "break_cases",
    "break_causes",
    "break_episodes",
    "break_register_upsert",
    "break_roll_forward",
    "explain_breaks_by_lots",
    "largest_valued_breaks",
    "match_rate_scorecard",
    "reallocation_proposals",
]
