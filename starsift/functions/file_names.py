"""Naming conventions for raw, processed and archived files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
)

EXTENSION = ".csv"
_PROCESSED_NAME_PATTERN = r"(?s)^processed_(.*)_[0-9]{8}_[0-9]{6}\.csv\z"


def is_export(file_name: Column) -> Column:
    """Return whether a landed file should be ingested. Case-sensitive; excludes '.csv.tmp'."""
    return file_name.endswith(EXTENSION)


def processed_name(file_name: Column | str, timestamp: str) -> Column:
    """Convert 'a.csv' to 'processed_a_<timestamp>.csv'."""
    stem = left(file_name, length(file_name) - len(EXTENSION))
    return concat(lit("processed_"), stem, lit(f"_{timestamp}{EXTENSION}"))


def export_name(file_name: Column) -> Column:
    """Extract the source export name from a processed file name, or null if it doesn't match."""
    source = concat(
        regexp_extract(file_name, _PROCESSED_NAME_PATTERN, 1), lit(EXTENSION)
    )
    return when(file_name.rlike(_PROCESSED_NAME_PATTERN), source)


def archive_name(file_name: Column | str, timestamp: str) -> Column:
    """Convert 'a.csv' to '<timestamp>_a.csv'."""
    return concat(lit(f"{timestamp}_"), file_name)


def basename(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)
