"""Models trained on book data and reconciliation breaks."""

from tieout.plans.models.anomalies import score_position_anomalies
from tieout.plans.models.instrument_types import classify_instrument_type
from tieout.plans.models.persistence import predict_break_persistence

__all__ = [
    "classify_instrument_type",
    "predict_break_persistence",
    "score_position_anomalies",
]
