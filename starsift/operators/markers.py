"""Run markers: JSON documents that record each load's timestamp, record count and files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    pmod,
    posexplode_outer,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsift.functions.dates import ISO_DAY, ISO_TIME
from starsift.functions.file_names import export_name, basename
from starsift.functions.numbers import strict_double
from starsift.operators.columns import with_column_once

# Approximate maximum number of files per marker page.
FILES_PER_PAGE = 10_000

# Fields are read as variants, since Spark would otherwise coerce "12" to 12 and 12 to "12".
_MARKER_FIELDS = "processed_at: variant, total_records: variant, page_records: variant, files: variant"
_ENVELOPE_SCHEMA = f"marker struct<{_MARKER_FIELDS}>, whole boolean"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_markers(markers: DataFrame) -> DataFrame:
    """Parse markers into `marker_id`, `files`, `processed_at`, `total_records` and `page_records`.

    A marker is readable if its `files` is a non-empty array of strings; unreadable markers get
    nulls. A malformed timestamp or count becomes null without invalidating the marker.
    """
    # The parser tolerates truncated input and trailing text. Only a single complete JSON value is
    # valid both before another object member and as the sole element of an array.
    is_single_value = json_array_length(concat(lit("["), "marker_json", lit("]"))) == 1
    envelope = concat(lit('{"marker":'), "marker_json", lit(',"whole":true}'))
    parsed_envelope = when(
        is_single_value, from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed = with_column_once(markers, "parsed", parsed_envelope)

    files = _extract_field("files", "ARRAY<STRING>")
    is_readable = col("parsed.whole") & forall(files, isnotnull)
    processed_at = _extract_field("processed_at", "STRING")
    is_iso_timestamp = processed_at.rlike(rf"^(?!0000){ISO_DAY}T{ISO_TIME}\z")
    return parsed.select(
        "marker_id",
        when(is_readable, files).alias("files"),
        when(
            is_readable & is_iso_timestamp, processed_at.try_cast("timestamp_ntz")
        ).alias("processed_at"),
        *(
            when(is_readable, _extract_field(name, "BIGINT")).alias(name)
            for name in ("total_records", "page_records")
        ),
    )


def _extract_field(name: str, kind: str) -> Column:
    value = col(f"parsed.marker.{name}")
    return when(schema_of_variant(value) == kind, value.try_cast(kind))


def marker_files(markers: DataFrame) -> DataFrame:
    """Return one row per listed path, and one with `file_no` 0 for each unreadable marker."""
    exploded = parse_markers(markers).select(
        "*", posexplode_outer("files").alias("place", "path")
    )
    return exploded.select(
        "marker_id",
        coalesce(col("place") + 1, lit(0)).alias("file_no"),
        isnotnull("path").alias("readable"),
        "path",
        basename("path").alias("file_name"),
        "processed_at",
        "total_records",
    )


def get_listed_files(markers: DataFrame) -> DataFrame:
    """Return the distinct `file_name` of the processed files listed in readable markers."""
    return marker_files(markers).where("readable").select("file_name").distinct()


def get_completed_exports(markers: DataFrame) -> DataFrame:
    """Return the distinct `file_name` of the exports whose processed file is listed in a marker."""
    exports = marker_files(markers).select(
        export_name(col("file_name")).alias("file_name")
    )
    return exports.dropna().distinct()


def get_listed_reviews(processed: DataFrame, listed_files: DataFrame) -> DataFrame:
    """Return the training columns of the listed files' records, with invalid numbers as null."""
    numeric_columns = [
        strict_double(name).alias(name)
        for name in ("rating", "polarity_score", "sentiment_label")
    ]
    records = processed.join(listed_files, "file_name", "left_semi")
    return records.select("file_name", "line_no", "full_review", *numeric_columns)


def reconcile_markers(markers: DataFrame, processed: DataFrame) -> DataFrame:
    """Reconcile each readable marker's files and record count with the actual processed records.

    For a marker page, the expected count covers only the files on that page.
    """
    status = (
        when(col("files_found") < col("files_listed"), "files_missing")
        .when(isnull("total_records"), "no_total")
        .when(col("total_records") != col("records_found"), "total_differs")
        .otherwise("ok")
    )
    return (
        parse_markers(markers)
        .withColumn("total_records", coalesce("page_records", "total_records"))
        .withColumn("path", explode("files"))
        .select("marker_id", "total_records", basename("path").alias("file_name"))
        .distinct()
        .join(processed.groupBy("file_name").count(), "file_name", "left")
        .groupBy("marker_id")
        .agg(
            count("*").alias("files_listed"),
            count("count").alias("files_found"),
            coalesce(F.sum("count"), lit(0)).alias("records_found"),
            F.max("total_records").alias("total_records"),
        )
        .withColumn("status", status)
    )


def build_marker_pages(
    loaded: DataFrame,
    file_count: int,
    total_records: int,
    run_id: str,
    processed_at: datetime,
) -> DataFrame:
    """Build a load's marker pages (`page`, `marker_json`) from each file's `path` and `records`.

    Every page includes the run id, the run's `total_records` and the number of `pages`.
    """
    page_count = 1 + file_count // FILES_PER_PAGE
    run_metadata = {
        "run_id": run_id,
        "processed_at": processed_at.isoformat(),
        "total_records": total_records,
    }
    marker = struct(
        *(lit(value).alias(name) for name, value in run_metadata.items()),
        "page",
        lit(page_count).alias("pages"),
        F.sum("records").alias("page_records"),
        sort_array(collect_list("path")).alias("files"),
    )
    paged = loaded.withColumn("page", 1 + pmod(xxhash64("path"), lit(page_count)))
    return paged.groupBy("page").agg(to_json(marker).alias("marker_json"))
