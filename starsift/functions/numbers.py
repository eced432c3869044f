"""Numeric parsing of free text. Invalid input never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

# Spark's casts also accept 'NaN', '1d', '0x1p3' or tabs, so validate the text first.
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def extract_first_integer(text: str) -> Column:
    """Extract the first ASCII digit sequence as a bigint; return null on no match or overflow."""
    return expr(rf"try_cast(regexp_substr({text}, r'\d+') AS bigint)")


def first_number_or_zero(text: str) -> Column:
    """The number in 'Rated 4 out of 5 stars' or '12 reviews'; 0 stands for none."""
    return coalesce(extract_first_integer(text), lit(0))


def strict_int(text: str) -> Column:
    """Parse a signed 32-bit integer; return null for anything else, including '4.0'."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS int) END"
    )


def strict_double(text: str) -> Column:
    """Parse a finite decimal as a double; return null for anything else, e.g. '0,73' or 'NaN'."""
    value = f"try_cast({text} AS double)"
    is_finite = f"abs({value}) < double('infinity')"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite} THEN {value} END"
    )


def nan_to_null(value: str) -> Column:
    """Replace NaN with null so it fails comparisons. Spark sorts NaN above every number."""
    return expr(f"nanvl({value}, NULL)")


def total(value: Column | str) -> Column:
    """Sum over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
