"""Format processed reviews as fully quoted CSV records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    expr,
    lit,
    replace,
    transform,
    when,
    xxhash64,
)

from starsift.functions.arrays import matching_condition_names, null_if_absent
from starsift.functions.csv_text import column_name
from starsift.operators.joins import broadcast_if_small
from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.scratch import stage

_EMPTY_STRING_ARRAY_SQL = "CAST(array() AS array<string>)"


@dataclass(frozen=True)
class FileLayouts:
    """The `file_name`, `absent_columns`, `extra_columns` and `records` of `count` files."""

    files: DataFrame
    count: int


def file_layouts(df: DataFrame) -> FileLayouts:
    """Compute each file's layout. A column is absent from a file if all of its rows lack it."""
    absent_conditions = {
        c: f"every(array_contains(absent_columns, '{c}') IS TRUE)"
        for c in REVIEW_SCHEMA
    }
    files = df.groupBy("file_name").agg(
        F.count("*").alias("records"),
        matching_condition_names(absent_conditions).alias("absent_columns"),
        expr(f"{_EMPTY_STRING_ARRAY_SQL} AS extra_columns"),
    )
    files, totals = stage(files, "layouts", count=F.count("*"))
    return FileLayouts(files, **totals)


def with_layout(df: DataFrame, layouts: FileLayouts) -> DataFrame:
    """Join each row to the `absent_columns` and `extra_columns` of its file."""
    if "extra_values" not in df.columns:
        df = df.withColumn("extra_values", expr(_EMPTY_STRING_ARRAY_SQL))
    files = layouts.files.select("file_name", "absent_columns", "extra_columns")
    return df.drop("absent_columns").join(
        broadcast_if_small(files, layouts.count), "file_name"
    )


def header_line() -> Column:
    """Build a file's CSV header, omitting `absent_columns` and appending `extra_columns`.

    An extra column that would collide with a review column when read gets the prefix 'extra_'.
    """

    def prefix_if_reserved(header: Column) -> Column:
        return concat_ws(
            "", when(column_name(header).isin(*REVIEW_SCHEMA), "extra_"), header
        )

    extra_headers = transform(
        transform("extra_columns", prefix_if_reserved), _quote_field
    )
    return concat_ws(
        ",",
        *(_quote_if_present(name, lit(name)) for name in REVIEW_SCHEMA),
        extra_headers,
    )


def record_line() -> Column:
    """Format an all-string row as CSV, omitting `absent_columns` and appending `extra_values`."""
    extra_fields = transform("extra_values", _quote_field)
    return concat_ws(
        ",",
        *(_quote_if_present(name, col(name)) for name in REVIEW_SCHEMA),
        extra_fields,
    )


def csv_lines(df: DataFrame, layouts: FileLayouts) -> DataFrame:
    """Return a `csv_line` for every row, plus each file's header as line 0."""
    records = with_layout(df, layouts).select(
        "file_name", "line_no", record_line().alias("csv_line")
    )
    return records.union(layouts.files.select("file_name", lit(0), header_line()))


def find_mismatched_files(written: DataFrame, read_back: DataFrame) -> DataFrame:
    """Return each `file_name` whose rows differ between the inputs. Null and empty compare equal.

    Sums of row hashes are compared, so each side shuffles one row per file and task.
    """
    values = [null_if_absent(name, f"coalesce({name}, '')") for name in REVIEW_SCHEMA]
    row_hash = xxhash64(*values).cast("decimal(20)")
    return (
        written.select("file_name", row_hash.alias("share"))
        .union(read_back.select("file_name", -row_hash))
        .groupBy("file_name")
        .agg(F.sum("share").alias("balance"))
        .where("balance != 0")
        .select("file_name")
    )


def _quote_if_present(name: str, value: Column) -> Column:
    return when(array_contains("absent_columns", name), None).otherwise(
        _quote_field(value)
    )


def _quote_field(value: Column) -> Column:
    # Few values contain a quote, and `contains` checks for one several times faster than `replace`.
    quote = lit('"')
    escaped = when(value.contains('"'), replace(value, quote, lit('""'))).otherwise(
        value
    )
    return concat_ws("", quote, escaped, quote)
