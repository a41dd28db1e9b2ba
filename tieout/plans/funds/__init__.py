"""Fund holdings and the custodian's fund registry."""

from tieout.plans.funds.holdings import (
    fund_holdings,
    funds_without_custody,
    unregistered_funds,
)
from tieout.plans.funds.registry import (
    fund_identity_clusters,
    fund_registry_history,
    registry_conflicts,
)

__all__ = [
    "fund_holdings",
    "fund_identity_clusters",
    "fund_registry_history",
    "funds_without_custody",
    "registry_conflicts",
    "unregistered_funds",
]
