"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime, timezone

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Compute the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return f"CAST(({end}) - ({start}) AS DECIMAL(18, 6))"


def ntz_to_utc(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return f"timestamp_seconds({seconds_between(EPOCH, timestamp_ntz)})"


def as_zoneless(instant: str) -> str:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return f"({EPOCH} + CAST(unix_micros({instant}) * 0.000001 AS INTERVAL SECOND))"


def start_of_hour(timestamp_ntz: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return f"(CAST(CAST({timestamp_ntz} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp_ntz})))"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Call once per job so that all rows share a timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
