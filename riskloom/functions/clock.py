"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def micros_between(start: str, end: str) -> str:
    """Return SQL for ``end - start`` in microseconds; negative if ``end`` precedes ``start``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal for a timezone-aware datetime."""
    return f"timestamp_micros({(dt - EPOCH) // MICROSECOND}L)"


def utc_date(dt: datetime) -> date:
    """Return the UTC date of a timezone-aware datetime."""
    return dt.astimezone(UTC).date()


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND
