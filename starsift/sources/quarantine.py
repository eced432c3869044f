"""Quarantine tables that store rejected input along with the rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from starsift.schemas import PROCESSED_REVIEW_SCHEMA, Schema
from starsift.sources.journal import Run
from starsift.sources.storage import resolve_folder
from starsift.sources.tables import Table

REJECTED_FILE_SCHEMA: Schema = {
    "run": "string",
    "file_name": "string",
    "reason": "string",
}

MALFORMED_RECORD_SCHEMA: Schema = {
    "run": "string",
    "file_name": "string",
    "record_no": "bigint",
    "problem": "string",
    "piece_no": "bigint",
    "record": "string",
}

INVALID_ROW_SCHEMA: Schema = {**PROCESSED_REVIEW_SCHEMA, "reason": "string"}


class Quarantine:
    """Stores rejected `files`, malformed CSV `records`, and `rows` that fail table validation."""

    def __init__(self, spark: SparkSession, location: str):
        folder = resolve_folder(spark, location)
        self.files = Table(spark, folder.child("files"), REJECTED_FILE_SCHEMA)
        self.records = Table(spark, folder.child("records"), MALFORMED_RECORD_SCHEMA)
        self.rows = Table(spark, folder.child("rows"), INVALID_ROW_SCHEMA)

    def add_files(
        self, run: Run, step: str, files_df: DataFrame, reason: Column
    ) -> None:
        """Append the files with a non-null `reason`. Idempotent per run and step."""
        tagged_df = files_df.withColumns({"run": lit(run.name), "reason": reason})
        self.files.append(tagged_df.where(isnotnull("reason")), run.transaction(step))

    def add_records(self, run: Run, records_df: DataFrame) -> None:
        """Append the `skipped` records. Idempotent per run; very long records span several rows."""
        skipped_df = records_df.where("skipped").withColumn("run", lit(run.name))
        self.records.append(skipped_df, run.transaction("read"))
