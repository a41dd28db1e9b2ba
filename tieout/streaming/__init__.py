"""Structured Streaming jobs. Each also has a named query that replays a folder of tables."""

from tieout.streaming.custody import (
    stream_feed_readiness,
    stream_latest_custody,
    stream_own_account_alerts,
)
from tieout.streaming.positions import (
    stream_book_holdings,
    stream_reconcile_instruments,
)
from tieout.streaming.requests import (
    forward_requests,
    stream_request_retries,
    stream_request_traffic,
)

__all__ = [
    "forward_requests",
    "stream_book_holdings",
    "stream_feed_readiness",
    "stream_latest_custody",
    "stream_own_account_alerts",
    "stream_reconcile_instruments",
    "stream_request_retries",
    "stream_request_traffic",
]
