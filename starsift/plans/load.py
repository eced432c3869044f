"""Load job: upsert processed files into the review table, loading each file atomically."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, isnotnull, lit, when

from starsift.clock import utc_now
from starsift.functions.numbers import total
from starsift.locations import Locations
from starsift.operators.batches import json_batches, with_batch_no
from starsift.operators.markers import get_listed_files
from starsift.operators.table_rows import (
    validate_files,
    prepare_rows,
    exclude_failed_files,
)
from starsift.operators.upsert import deduplicate_by_id
from starsift.parallel import run_concurrently
from starsift.retry import RetryPolicy
from starsift.sources.batch_sink import Sink, send_batches
from starsift.sources.journal import Journal, Run
from starsift.sources.markers import MarkerFolder
from starsift.sources.processed import ProcessedFolder
from starsift.sources.quarantine import Quarantine
from starsift.sources.review_table import ReviewTable
from starsift.sources.scratch import materialize, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load results. `files` holds each file's counts, `loaded` flag and failure `reason`."""

    files: DataFrame
    loaded_files: int
    failed_files: int
    total_records: int

    @property
    def complete(self) -> bool:
        return not self.failed_files

    def table_rows(self, processed_df: DataFrame) -> DataFrame:
        """Exclude records from failed files and cast the rest to the table schema."""
        failed_df = self.files.where("NOT loaded")
        return prepare_rows(
            exclude_failed_files(processed_df, failed_df, self.failed_files)
        )


def read_unloaded_records(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read processed files not listed in any marker, e.g. after a run without upload."""
    folder = ProcessedFolder(spark, locations.processed)
    listed_files = get_listed_files(MarkerFolder(spark, locations.markers).read())
    unlisted_files = folder.names().join(listed_files, "file_name", "left_anti")
    return materialize(folder.read(unlisted_files), "records")


def validate_load(processed_df: DataFrame) -> LoadReport:
    """Report which files are readable and match the table's column types."""
    return _build_load_report(validate_files(processed_df))


def load(
    processed_df: DataFrame, locations: Locations, retry: RetryPolicy = RetryPolicy()
) -> LoadReport:
    """Upsert the string-typed records of all valid files in one commit and write a run marker.

    The load is idempotent, so an interrupted load can simply be rerun.
    """
    spark = processed_df.sparkSession
    report = validate_load(processed_df)
    valid_df = report.table_rows(processed_df)
    table = ReviewTable(spark, locations.table)
    with Journal(spark, locations.journal, "load").begin() as run:
        error = retry.run(
            lambda: table.upsert(valid_df, run.run_id, run.transaction("load")), "Load"
        )
        if error:
            report = _build_post_write_report(
                report.files.withColumn("error", lit(error))
            )
        record_load(run, report, locations)
    return report


def record_load(run: Run, report: LoadReport, locations: Locations) -> None:
    """Write the run marker for the loaded files and quarantine the failed files."""

    def write_marker() -> None:
        path = concat(lit(f"{locations.processed}/"), "file_name")
        loaded_df = report.files.where("loaded").withColumn("path", path)
        markers = MarkerFolder(run.spark, locations.markers)
        markers.write(
            loaded_df, report.loaded_files, report.total_records, run.name, utc_now()
        )

    def quarantine_failed_files() -> None:
        if not report.complete:
            log.warning(
                "Run %s is incomplete: %d files failed", run.name, report.failed_files
            )
            quarantine = Quarantine(run.spark, locations.quarantine)
            quarantine.add_files(run, "load", report.files, col("reason"))

    run_concurrently(run.spark, [write_marker, quarantine_failed_files])
    log.info(
        "Loaded %d records from %d files", report.total_records, report.loaded_files
    )


def publish(
    processed_df: DataFrame,
    sink: Sink,
    locations: Locations,
    retry: RetryPolicy = RetryPolicy(),
    every_version: bool = False,
) -> tuple[LoadReport, DataFrame]:
    """Load the valid files into an external database by sending JSON batches to the sink.

    Returns the report and the batches. Batches are sent in parallel, so each id is sent once, in
    its final state, with the last file that contains it. `every_version` skips this deduplication,
    for sinks that handle ordering themselves. In both modes, a file counts as loaded only if every
    batch containing one of its rows succeeded.
    """
    report = validate_load(processed_df)
    valid_df = report.table_rows(processed_df)
    output_df = (
        valid_df
        if every_version
        else materialize(deduplicate_by_id(valid_df), "latest")
    )
    join_keys = ["file_name", "line_no"] if every_version else ["id"]
    with Journal(processed_df.sparkSession, locations.journal, "load").begin() as run:
        sent_batches, totals = send_batches(json_batches(output_df), sink, retry)
        if totals["failed"]:
            failed_batches = sent_batches.where(isnotnull("error")).select(
                "file_name", "batch_no", "error"
            )
            failed_df = with_batch_no(output_df).join(
                failed_batches, ["file_name", "batch_no"]
            )
            affected_df = valid_df.join(
                failed_df.select(*join_keys, "error"), join_keys
            )
            file_errors = affected_df.groupBy("file_name").agg(
                F.min("error").alias("error")
            )
            report = _build_post_write_report(
                report.files.join(file_errors, "file_name", "left")
            )
        record_load(run, report, locations)
    return report, sent_batches


def _build_post_write_report(files: DataFrame) -> LoadReport:
    reason = coalesce("reason", concat(lit("write_failed: "), "error"))
    return _build_load_report(
        files.withColumns({"reason": reason, "loaded": reason.isNull()}).drop("error")
    )


def _build_load_report(files: DataFrame) -> LoadReport:
    is_loaded = col("loaded")
    staged = stage(
        files,
        "load-outcome",
        loaded_files=count_if(is_loaded),
        failed_files=count_if(~is_loaded),
        total_records=total(when(is_loaded, col("records"))),
    )
    return LoadReport(staged.rows, **staged.totals)
