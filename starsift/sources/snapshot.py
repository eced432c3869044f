"""Snapshots: the state of a deployment, stored as Parquet tables in one folder.

Snapshots are read-only. To run a job on one, restore the tables it needs into a workspace.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.locations import Locations
from starsift.operators.dictionary import Dictionary
from starsift.operators.scoring import Model
from starsift.sources.files import write_files
from starsift.sources.lookups import Lookups
from starsift.sources.markers import MarkerFolder
from starsift.sources.models import ModelStore, newest
from starsift.sources.processed import ProcessedFolder
from starsift.sources.review_table import ReviewTable
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.storage import Folder, resolve_folder

TABLE_SCHEMAS = {
    "raw_reviews": schemas.RAW_REVIEW_SCHEMA,
    "landing_files": schemas.PACKED_FILE_SCHEMA,
    "stored_reviews": schemas.REVIEW_SCHEMA,
    "processed_reviews": schemas.PROCESSED_REVIEW_SCHEMA,
    "run_markers": schemas.RUN_MARKER_SCHEMA,
    "score_requests": schemas.SCORE_REQUEST_SCHEMA,
    "country_codes": schemas.COUNTRY_CODE_SCHEMA,
    "polarity_lexicon": schemas.LEXICON_ENTRY_SCHEMA,
    "stop_words": schemas.STOP_WORD_SCHEMA,
    "saved_models": schemas.SAVED_MODEL_SCHEMA,
    "model_terms": schemas.MODEL_TERM_SCHEMA,
}

# Spark's file splits are at least this large, but for compressed text a sixteenth of that is
# already enough work to justify a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_TEXT_BYTES_PER_TASK = 256 << 10

_BYTES_PER_MICRO_BATCH = 512 << 30
_BYTES_PER_STATE_PARTITION = 4 << 30


class Snapshot:
    """Reads tables from `<folder>/<name>.parquet` (a file or folder) using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = resolve_folder(spark, folder)

    def location(self, name: str) -> str:
        return self.folder.child(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.location(name)
        )

    def spread_table(self, name: str, *partition_cols: str) -> DataFrame:
        """Read a table, repartitioning by `partition_cols` if its scan would leave cores idle.

        Intended for expensive per-row work. Tables that already saturate the cluster aren't shuffled.
        """
        return self._spread(self.table(name), name, partition_cols)

    def stream(self, name: str, *partition_cols: str) -> DataFrame:
        """Stream a table's files, repartitioned as in `spread_table` if columns are given."""
        location = self.location(name)
        if self.folder.is_file(f"{name}.parquet"):
            # The file stream source accepts a folder or a glob, but not a single file path.
            location = self.folder.child(f"{{{name}.parquet}}")
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH
        )
        df = reader.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(location)
        return self._spread(df, name, partition_cols) if partition_cols else df

    def state_partitions(self, name: str) -> int:
        """Estimate the state partition count for streaming a table. Spark never adjusts it."""
        size_bytes = self._size(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        return max(
            min(num_cores, size_bytes // _TEXT_BYTES_PER_TASK),
            1 + size_bytes // _BYTES_PER_STATE_PARTITION,
        )

    @cached_property
    def lexicon(self) -> Dictionary:
        return Dictionary(self.table("polarity_lexicon"))

    @cached_property
    def stop_words(self) -> Dictionary:
        return Dictionary(self.table("stop_words"))

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.table("country_codes"), self.lexicon, self.stop_words)

    @cached_property
    def model(self) -> Model:
        """The most recently saved model."""
        latest = newest(self.table("saved_models"))
        terms_df = self.table("model_terms").where(f"model_id = {latest.model_id}")
        return Model(
            latest.model_id, latest.intercept, Dictionary(terms_df), self.stop_words
        )

    @cached_property
    def workspace(self) -> Folder:
        """A dedicated folder in the shared scratch space for job output."""
        return create_scratch_folder(self.spark, "workspace")

    def restore(self, *names: str) -> Locations:
        """Restore the given tables into the workspace using the deployment's folder layout.

        Landing files are unpacked. Other tables are referenced in place without being copied.
        Restoring saved models also restores their terms and the stop words.
        """
        spark = self.spark
        locations = Locations.under(self.workspace.location)
        target_tables = {
            "stored_reviews": ReviewTable(spark, locations.table),
            "run_markers": MarkerFolder(spark, locations.markers).bundled,
            "processed_reviews": ProcessedFolder(spark, locations.processed).bundled,
        }
        for name in names:
            if name == "landing_files":
                files_df = self.table(name).selectExpr(
                    "file_name AS path", "file_bytes AS content"
                )
                write_files(files_df, Folder(locations.landing))
            elif name == "saved_models":
                source_locations = map(
                    self.location, (name, "model_terms", "stop_words")
                )
                ModelStore(spark, locations.models).adopt(*source_locations)
            else:
                target_tables[name].adopt(self.location(name))
        return locations

    def _size(self, name: str) -> int:
        return self.folder.size(f"{name}.parquet")

    def _spread(
        self, df: DataFrame, name: str, partition_cols: tuple[str, ...]
    ) -> DataFrame:
        size_bytes = self._size(name)
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _TEXT_BYTES_PER_TASK,
        )
        if num_tasks < 2 * (1 + size_bytes // _MIN_SPLIT_BYTES):
            return df
        return df.repartition(num_tasks, *partition_cols)
