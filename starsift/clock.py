"""Run timestamp helpers."""

from datetime import UTC, datetime


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_file_timestamp(timestamp: datetime) -> str:
    """Format a run timestamp for use in processed and archived file names."""
    return timestamp.strftime("%Y%m%d_%H%M%S")
