"""Date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from tractwise.functions.sql import literal


def microseconds(duration: timedelta) -> str:
    """Convert a duration to a SQL literal in microseconds."""
    return literal(duration // timedelta(microseconds=1))


def period_offset(timestamp: str, duration: timedelta) -> str:
    """Return the timestamp's offset in microseconds within its tumbling window of ``duration``."""
    return f"pmod(unix_micros({timestamp}), {microseconds(duration)})"


def period_number(timestamp: str, duration: timedelta) -> str:
    """Return the index of the timestamp's tumbling window. Window 0 starts at the Unix epoch."""
    window_start = f"unix_micros({timestamp}) - {period_offset(timestamp, duration)}"
    return f"(({window_start}) div {microseconds(duration)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, timedelta(days=1))}))"
