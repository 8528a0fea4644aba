"""Clickstream sessionization, key-based deduplication and JSON document ingestion on Spark."""

from clickmill.operators.dedup import dedup_by_key
from clickmill.operators.history import nth_clicks, with_gaps, with_rank
from clickmill.operators.session_rule import SessionRule
from clickmill.operators.sessions import (
    daily_activity,
    minute_activity,
    roll_up_sessions,
    sessionize,
)

__all__ = [
    "SessionRule",
    "daily_activity",
    "dedup_by_key",
    "minute_activity",
    "nth_clicks",
    "roll_up_sessions",
    "sessionize",
    "with_gaps",
    "with_rank",
]
