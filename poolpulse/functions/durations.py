"""Time arithmetic in integer microseconds, so that duration comparisons are exact.

Timestamps are timezone-naive and interpreted as UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

HOUR = 3_600_000_000
DAY = 24 * HOUR
WEEK = 7 * DAY
MONTH = 30 * DAY


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds from `start` to `end`; negative when `end` is earlier."""
    return f"CAST(CAST(({end}) - ({start}) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def micros_to_months(micros: str) -> str:
    """Convert microseconds to fractional 30-day months."""
    return f"(({micros}) / {MONTH}D)"


def micros_to_nanos(micros: str) -> str:
    """Convert microseconds to nanoseconds, as a double because centuries would overflow a long."""
    return f"(({micros}) * 1000D)"


def month_start(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its calendar month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def calendar_week(timestamp: str) -> str:
    """Truncate `timestamp` to the Monday on or before it."""
    return f"trunc(CAST({timestamp} AS DATE), 'week')"
