"""Timestamp helpers. Values are timezone-naive, so results never depend on the session timezone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = datetime.max

_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?\z"
)


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return ``now``, defaulting to the current local time.

    Jobs call this once so that all output tables and retried tasks use the same timestamp.
    """
    return now or datetime.now()


def resolve_utc_time(now: datetime | None = None) -> datetime:
    """Return ``now`` (default: the current time) as naive UTC. Naive input is assumed to be UTC."""
    now = now or datetime.now(UTC)
    return now.astimezone(UTC).replace(tzinfo=None) if now.tzinfo else now


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def parse_timestamp(col_name: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with up to seven fractional digits, truncating to microseconds.

    Returns null for any other format and for invalid dates or times.
    """
    return F.when(
        F.col(col_name).rlike(_TIMESTAMP_PATTERN),
        F.col(col_name).try_cast("timestamp_ntz"),
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a string with six fractional digits.

    Avoids ``date_format``, which converts via the session timezone and shifts times in a DST gap.
    """
    timestamp_str = (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
    ).cast("string")
    microseconds = F.rpad(F.substring(timestamp_str, 21, 6), 6, "0")
    return F.concat(F.substring(timestamp_str, 1, 19), F.lit("."), microseconds)
