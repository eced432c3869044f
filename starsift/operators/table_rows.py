"""Validation of processed reviews and conversion to the review table schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starsift.functions.dates import parse_timestamp, truncate_to_seconds
from starsift.functions.numbers import strict_double, strict_int
from starsift.functions.text import full_review, null_to_empty
from starsift.operators.dedup import keep_first
from starsift.operators.joins import broadcast_if_small
from starsift.schemas import DATE_COLUMNS, REVIEW_SCHEMA

INT32_MAX = 2**31 - 1

_COUNTS = ("review_count", "rating")
_NON_NULLABLE_COLUMNS = ("reviewer_name", "review_title", "review_text")
_NUMERIC_PARSERS = {
    "review_count": strict_int,
    "rating": strict_int,
    "sentiment_label": strict_int,
    "polarity_score": strict_double,
}


def exceeds_table_types() -> Column:
    """Check whether a transformed review overflows the table's integer columns. Never null."""
    return greatest(*_COUNTS, lit(0)) > INT32_MAX


def to_table_types(reviews: DataFrame) -> DataFrame:
    """Convert typed reviews to the table's types: 32-bit counts, whole seconds, non-null text."""
    return reviews.withColumns(
        {name: null_to_empty(name) for name in _NON_NULLABLE_COLUMNS}
        | {name: col(name).try_cast("int") for name in _COUNTS}
        | {name: truncate_to_seconds(name) for name in DATE_COLUMNS}
    )


def get_latest_records(reviews: DataFrame) -> DataFrame:
    """Drop reviews that overflow the table's types, then keep the last per id by file name."""
    return keep_first(reviews.where(~exceeds_table_types()), ["id"], desc("file_name"))


def get_latest_table_rows(reviews: DataFrame) -> DataFrame:
    """Return the result of `get_latest_records` in the review table schema."""
    # Rebuild `full_review` after deduplication to avoid shuffling a second copy of the text.
    latest_reviews = get_latest_records(reviews).withColumn(
        "full_review", full_review()
    )
    return to_table_types(latest_reviews).select(*REVIEW_SCHEMA)


def find_scoring_differences(
    old_reviews: DataFrame, new_reviews: DataFrame
) -> DataFrame:
    """Find ids whose latest record or score differs between two transforms of the same records."""

    def get_latest_scores(reviews: DataFrame, alias: str) -> DataFrame:
        score_struct = struct("row_id", "polarity_score", "sentiment_label")
        return get_latest_records(reviews).select("id", score_struct.alias(alias))

    return (
        get_latest_scores(old_reviews, "old")
        .join(get_latest_scores(new_reviews, "new"), "id", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "id",
            """CASE
                WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old.sentiment_label != new.sentiment_label THEN 'relabelled'
                WHEN old.row_id != new.row_id THEN 'replaced'
                ELSE 'rescored'
            END AS outcome""",
            "old.row_id AS old_row_id",
            "new.row_id AS new_row_id",
            "old.polarity_score AS old_score",
            "new.polarity_score AS new_score",
        )
    )


def is_valid_record() -> Column:
    """Check that a string-typed record has an id and that its non-null numeric fields parse."""
    parse_checks = [
        isnull(name) | isnotnull(parse(name))
        for name, parse in _NUMERIC_PARSERS.items()
    ]
    return reduce(operator.and_, parse_checks, isnotnull("id"))


def prepare_rows(records: DataFrame) -> DataFrame:
    """Convert string-typed records to the table's types and add `is_valid`.

    Unparseable values become null. A malformed number invalidates the row; a malformed date
    does not.
    """
    typed_records = records.withColumns(
        {name: parse(name) for name, parse in _NUMERIC_PARSERS.items()}
        | {name: parse_timestamp(name) for name in DATE_COLUMNS}
        | {"is_valid": is_valid_record()}
    )
    return to_table_types(typed_records)


def validate_files(records: DataFrame) -> DataFrame:
    """Return `records`, `invalid_rows`, `first_invalid_line`, `loaded` and `reason` per file.

    A file loads only if all its rows are valid; otherwise `reason` describes the failure. A row
    with a `read_error` is always invalid because it has no id.
    """
    invalid_line = when(~is_valid_record(), col("line_no")).alias("invalid_line")
    error = (
        col("read_error")
        if "read_error" in records.columns
        else lit(None).cast("string")
    )
    invalid_rows_message = format_string(
        "invalid_rows: %d, the first in line %d", "invalid_rows", "first_invalid_line"
    )
    reason = coalesce(concat(lit("unreadable: "), "error"), invalid_rows_message)
    return (
        records.select("file_name", invalid_line, error.alias("error"))
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count("invalid_line").alias("invalid_rows"),
            F.min("invalid_line").alias("first_invalid_line"),
            F.min("error").alias("error"),
        )
        .withColumn("loaded", col("invalid_rows") == 0)
        .withColumn("reason", when(~col("loaded"), reason))
        .drop("error")
    )


def exclude_failed_files(
    df: DataFrame, failed_files: DataFrame, num_failed: int
) -> DataFrame:
    """Drop all rows from the `num_failed` failed files, so each file loads fully or not at all."""
    return df.join(
        broadcast_if_small(failed_files.select("file_name"), num_failed),
        "file_name",
        "left_anti",
    )
