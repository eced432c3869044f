"""Run marker storage: paginated JSON for each load, with older markers bundled into a table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, shiftrightunsigned, xxhash64

from starsift.operators.markers import build_marker_pages
from starsift.schemas import RUN_MARKER_SCHEMA
from starsift.sources.files import write_files
from starsift.sources.storage import resolve_folder
from starsift.sources.tables import Table


class MarkerFolder:
    """Writes markers for completed loads and reads them back, including malformed ones."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = resolve_folder(spark, location)
        self.bundled = Table(spark, self.folder.child("_bundled"), RUN_MARKER_SCHEMA)

    def read(self) -> DataFrame:
        """Return `marker_id` and `marker_json` for every marker. A file's id is a hash of its name."""
        if not self.folder.exists(""):
            return self.bundled.read()
        files_df = self.spark.read.text(
            self.folder.location, wholetext=True, pathGlobFilter="*.json"
        )
        marker_id = shiftrightunsigned(xxhash64("_metadata.file_name"), 1)
        return self.bundled.read().union(files_df.select(marker_id, "value"))

    def write(
        self,
        loaded_df: DataFrame,
        file_count: int,
        record_count: int,
        name: str,
        timestamp: datetime,
    ) -> None:
        """Record the `path` and `records` of each loaded file. Does nothing if there are no files."""
        if not file_count:
            return
        markers_df = build_marker_pages(
            loaded_df, file_count, record_count, name, timestamp
        ).select(
            format_string("%s-%d.json", lit(name), "page").alias("path"),
            col("marker_json").cast("binary").alias("content"),
        )
        write_files(markers_df, self.folder)
