"""Queries for the ingest job and its steps: transform, load and archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, when

from starsift.operators.batches import BATCH_SIZE
from starsift.operators.exports import extra_fields
from starsift.operators.joins import broadcast_if_small
from starsift.operators.table_rows import prepare_rows
from starsift.operators.upsert import build_change_report
from starsift.plans.ingest import ingest
from starsift.plans.load import validate_load, load, record_load, publish
from starsift.plans.transform import transform
from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.batch_sink import create_folder_sink
from starsift.sources.journal import Journal
from starsift.sources.review_table import ReviewTable
from starsift.sources.snapshot import Snapshot


def ingest_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job with upload and return the resulting review table."""
    snapshot = Snapshot(spark, folder)
    locations = snapshot.restore("landing_files", "run_markers", "stored_reviews")
    ingest(spark, locations, snapshot.lookups, upload=True)
    return ReviewTable(spark, locations.table).read()


def archive_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job with upload and return the outcome for each landing file."""
    snapshot = Snapshot(spark, folder)
    locations = snapshot.restore("landing_files", "run_markers", "stored_reviews")
    return ingest(spark, locations, snapshot.lookups, upload=True).files.selectExpr(
        "file_name",
        "outcome",
        "if(loaded, records, 0) AS records",
        "archive_name IS NOT NULL AS archived",
        "archive_name",
    )


def ingest_without_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job without upload (the default) and return the transformed files."""
    snapshot = Snapshot(spark, folder)
    report = ingest(
        spark, snapshot.restore("landing_files", "run_markers"), snapshot.lookups
    )
    return report.files.where("outcome = 'transformed'").select(
        "file_name",
        "records",
        "positives",
        "negatives",
        "processed_name",
        "archive_name",
    )


def transform_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write a processed file for each valid landing file and return the processed reviews."""
    snapshot = Snapshot(spark, folder)
    transformed = transform(spark, snapshot.restore("landing_files"), snapshot.lookups)
    return transformed.reviews.select("file_name", "record_no", *REVIEW_SCHEMA)


def keep_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed files and return the fields that are not in the review schema."""
    snapshot = Snapshot(spark, folder)
    transformed = transform(spark, snapshot.restore("landing_files"), snapshot.lookups)
    files, totals = transformed.files
    accepted_files = broadcast_if_small(
        files.where("status = 'accepted'"), totals["accepted"]
    )
    return extra_fields(transformed.reviews, accepted_files)


def prepare_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the processed records to the table schema and flag whether each row is valid."""
    processed_df = Snapshot(spark, folder).table("processed_reviews")
    return prepare_rows(processed_df).select(
        "file_name", "line_no", *REVIEW_SCHEMA, "is_valid"
    )


def load_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all processed files and return the resulting review table."""
    snapshot = Snapshot(spark, folder)
    locations = snapshot.restore("stored_reviews")
    load(snapshot.table("processed_reviews"), locations)
    return ReviewTable(spark, locations.table).read()


def load_outcome_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Report which processed files pass load validation and record those in a run marker."""
    snapshot = Snapshot(spark, folder)
    locations = snapshot.restore()
    report = validate_load(snapshot.table("processed_reviews"))
    with Journal(spark, locations.journal, "load").begin() as run:
        record_load(run, report, locations)
    return report.files.drop("reason").withColumns(
        {
            "batches": when(col("loaded"), ceil(col("records") / BATCH_SIZE)).otherwise(
                0
            ),
            "total_records": lit(report.total_records).cast("bigint"),
            "run_complete": lit(report.complete),
        }
    )


def export_upsert_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Send the valid processed files to a sink as JSON batches and return the batches."""
    snapshot = Snapshot(spark, folder)
    sink = create_folder_sink(spark, snapshot.workspace.child("batches"))
    processed_df = snapshot.table("processed_reviews")
    _, batches = publish(processed_df, sink, snapshot.restore(), every_version=True)
    return batches.drop("error")


def upsert_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how loading the processed files would change each review (dry run)."""
    snapshot = Snapshot(spark, folder)
    processed_df = snapshot.table("processed_reviews")
    report = validate_load(processed_df)
    stored_df = snapshot.table("stored_reviews")
    return build_change_report(
        stored_df, report.table_rows(processed_df), report.total_records
    )
