"""Queries for landing files, processed files and run markers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_if, isnotnull, when

from starsift.operators.csv_export import csv_lines
from starsift.operators.exports import rejection_reason, with_record_counts
from starsift.operators.markers import (
    get_listed_reviews,
    marker_files,
    reconcile_markers,
)
from starsift.plans.export import export_csv
from starsift.plans.train import existing_listed_files
from starsift.schemas import RAW_FIELDS
from starsift.sources.journal import Journal
from starsift.sources.landing import LandingFolder
from starsift.sources.quarantine import Quarantine
from starsift.sources.scratch import materialize, stage
from starsift.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def extract_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landing files whose processed file is not listed in any readable marker."""
    snapshot = Snapshot(spark, folder)
    landing = LandingFolder(spark, snapshot.restore("landing_files").landing)
    pending_files = landing.files(snapshot.table("run_markers")).where("pending")
    # Restoring a file resets its modification time, so read the arrival time from the snapshot.
    arrival_times = snapshot.table("landing_files").select("file_name", "arrived_at")
    return arrival_times.join(
        pending_files.select("file_name", "size_bytes"), "file_name"
    )


def scan_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw fields from valid landing files, padding short records and skipping long ones."""
    landing = LandingFolder(
        spark, Snapshot(spark, folder).restore("landing_files").landing
    )
    records = landing.records(landing.check(landing.files()))
    # Raise on read errors: nothing is materialized here, so a file's other records can't be
    # rolled back once part of it has failed.
    predicate = "if(read_error IS NULL, NOT skipped, raise_error(read_error))"
    return records.where(predicate).select("file_name", "record_no", *RAW_FIELDS)


def validate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landing file's status, layout and record counts; quarantine rejected files."""
    locations = Snapshot(spark, folder).restore("landing_files")
    landing = LandingFolder(spark, locations.landing)
    files = materialize(landing.check(landing.files()), "opened")
    checked_files = materialize(
        with_record_counts(files, landing.records(files)), "checked"
    )
    with Journal(spark, locations.journal, "validate").begin() as run:
        Quarantine(spark, locations.quarantine).add_files(
            run, "read", checked_files, rejection_reason()
        )

    detail_columns = {
        "country_source": col("country_source"),
        "absent_columns": array_join("absent_columns", ","),
        "records_read": col("records_read"),
        "records_skipped": col("records_skipped"),
    }
    is_accepted = col("status") == "accepted"
    return checked_files.select(
        "file_name",
        "status",
        "missing_columns",
        *(
            when(is_accepted, value).alias(name)
            for name, value in detail_columns.items()
        ),
    )


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records the reader pads or skips, and quarantine the text of skipped records."""
    locations = Snapshot(spark, folder).restore("landing_files")
    landing = LandingFolder(spark, locations.landing)
    columns = [
        "file_name",
        "record_no",
        "problem",
        "header_fields",
        "record_fields",
        "skipped",
    ]
    records = landing.records(landing.check(landing.files())).where(
        isnotnull("problem")
    )
    malformed_df = materialize(
        records.select(*columns, "piece_no", "record"), "malformed"
    )
    with Journal(spark, locations.journal, "validate").begin() as run:
        Quarantine(spark, locations.quarantine).add_records(run, malformed_df)
    return malformed_df.where("piece_no = 0").select(columns)


def export_processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write processed reviews as fully quoted CSV files, verify them and return their lines."""
    snapshot = Snapshot(spark, folder)
    processed_df = snapshot.table("processed_reviews")
    return csv_lines(
        processed_df, export_csv(processed_df, snapshot.restore().processed)
    )


def read_run_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file listed in a marker, plus one row per unreadable marker."""
    files, totals = stage(
        marker_files(Snapshot(spark, folder).table("run_markers")),
        "marker-files",
        unreadable=count_if(~col("readable")),
    )
    if totals["unreadable"]:
        log.warning("%(unreadable)d markers are unreadable", totals)
    return files


def reconcile_run_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each readable marker's files and record total with the existing processed files."""
    snapshot = Snapshot(spark, folder)
    return reconcile_markers(
        snapshot.table("run_markers"), snapshot.table("processed_reviews")
    )


def union_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union the training columns of processed files listed in markers, casting numeric fields."""
    snapshot = Snapshot(spark, folder)
    processed_df = snapshot.table("processed_reviews")
    existing_files = processed_df.select("file_name").distinct()
    return get_listed_reviews(
        processed_df,
        existing_listed_files(snapshot.table("run_markers"), existing_files),
    )
