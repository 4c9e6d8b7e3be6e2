"""Streaming tables that are updated incrementally as claim files arrive.

Each table converges to exactly what its batch counterpart computes from all the files, regardless
of arrival order, micro-batch boundaries or restarts.
"""

from coverlake.streaming.feed import ClaimFeed
from coverlake.streaming.tables import (
    alert_table,
    monthly_claims_table,
    start_loss_ratio_alerts,
    start_monthly_claims,
    start_silver_claims,
)

__all__ = [
    "ClaimFeed",
    "alert_table",
    "monthly_claims_table",
    "start_loss_ratio_alerts",
    "start_monthly_claims",
    "start_silver_claims",
]
