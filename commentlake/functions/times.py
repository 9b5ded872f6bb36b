"""Timestamp parsing and formatting in UTC, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

RECENCY_WINDOW = timedelta(days=1)

_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z?\z"
)


def parse_time(text: str) -> str:
    """Parse ``2026-03-05T17:02:11``, with optional fractional seconds and ``Z``, as a UTC timestamp; otherwise null."""
    return f"if({text} RLIKE r'{_ISO_TIME}', try_cast(concat(trim(TRAILING 'Z' FROM {text}), 'Z') AS timestamp), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp in UTC, truncated to seconds: ``2026-03-05 17:02:11``."""
    return f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({timestamp})))"


def format_filename_timestamp(timestamp: str) -> str:
    """Format a timestamp in UTC for use in file names: ``20260305_170211``."""
    return f"translate({format_utc_timestamp(timestamp)}, ' -:', '_')"


def time_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal. A naive ``dt`` is treated as UTC."""
    return f"TIMESTAMP '{dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()}'"


def is_recent(timestamp: str, as_of: datetime) -> str:
    """Check whether a timestamp is less than a day before ``as_of``. Later timestamps also count as recent."""
    return f"({timestamp} > {time_literal(as_of - RECENCY_WINDOW)})"
