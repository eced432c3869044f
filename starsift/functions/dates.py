"""Date parsing and formatting for exports. The input format is detected per value."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The years fully covered by nanosecond timestamps. Years outside this range are typos and would
# break downstream readers that use such timestamps.
FIRST_YEAR = 1678
LAST_YEAR = 2261

ISO_DAY = r"\d{4}-\d\d-\d\d"
ISO_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_PATTERN = rf"^{ISO_DAY}(?:[T ]{ISO_TIME}Z?)?\z"
_OFFSET_PATTERN = rf"^{ISO_DAY}[T ]{ISO_TIME}[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)\z"
_MONTH_NAME_PATTERN = r"^[A-Za-z]+ \d\d?, \d{4}\z"


def parse_timestamp(raw: str) -> Column:
    """Read '2024-03-05', '2024-03-05T10:20:30.5+07:00' or 'March 5, 2024' as a UTC time.

    Any other form, an impossible date and a year out of range give null.
    """
    text = f"trim({raw})"
    in_range = f"BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    # The cast keeps the wall-clock time and ignores the UTC offset, so subtract it explicitly.
    return expr(f"""
        CASE
            WHEN left({text}, 4) {in_range} THEN
                try_cast({text} AS timestamp_ntz) - CASE
                    WHEN {text} RLIKE r'{_UTC_PATTERN}' THEN INTERVAL '0:00' HOUR TO MINUTE
                    WHEN {text} RLIKE r'{_OFFSET_PATTERN}'
                        THEN try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)
                END
            WHEN substr({text}, -4) {in_range} AND {text} RLIKE r'{_MONTH_NAME_PATTERN}' THEN
                CAST(try_to_date({text}, 'MMMM d, yyyy') AS timestamp_ntz)
        END
    """)


def truncate_to_seconds(ts_col: str) -> Column:
    """Truncate a timestamp to whole seconds.

    `date_trunc` would use the session time zone and shift timestamps within a DST transition.
    Fractional seconds are the same in every time zone.
    """
    micros = f"pmod(unix_micros(CAST({ts_col} AS timestamp_ltz)), 1000000)"
    return expr(f"{ts_col} - {micros} * INTERVAL 1 MICROSECOND")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(date({ts_col}) AS timestamp_ntz) + hour({ts_col}) * INTERVAL 1 HOUR"
    )


def format_month(ts_col: str) -> Column:
    """Format a timestamp as year and month, e.g. '2024-03'."""
    return expr(f"substring_index(string(date({ts_col})), '-', 2)")


def format_iso_seconds(ts_col: str) -> Column:
    """The time as text without a fraction, like '2024-03-05T10:20:30'."""
    return expr(f"replace(substring_index(string({ts_col}), '.', 1), ' ', 'T')")
