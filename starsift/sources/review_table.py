"""The review table: one row per review id, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starsift.functions.dates import format_month
from starsift.operators.upsert import (
    VERSION_SCHEMA,
    with_change_versions,
    with_stored_versions,
    merge_versions,
)
from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.tables import Commit, KeyedTable, Transaction

_MONTH_COLUMN = "review_month"


class ReviewTable:
    """Reviews partitioned by month and bucketed by id. Upserts rewrite only affected partitions."""

    def __init__(self, spark: SparkSession, location: str):
        month = coalesce(format_month("review_date"), lit("undated"))
        schema = {**REVIEW_SCHEMA, **VERSION_SCHEMA, "load": "string"}
        self._table = KeyedTable(
            spark, location, schema, ["id"], {_MONTH_COLUMN: month}
        )

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if the table has never been written."""
        return self.head().number

    def head(self) -> Commit:
        return self._table.head()

    def read_at(self, commit: Commit) -> DataFrame:
        """Read all reviews as of the given commit."""
        return self._table.read(commit).select(*REVIEW_SCHEMA)

    def read(self, month: str | None = None) -> DataFrame:
        """Read all reviews, or only the partition for `month`, e.g. '2024-03'."""
        df = (
            self._table.read_partition(_MONTH_COLUMN, month)
            if month
            else self._table.read()
        )
        return df.select(*REVIEW_SCHEMA)

    def adopt(self, location: str) -> None:
        """Initialise the table from existing Parquet files without modifying them."""
        self._table.adopt(location)

    def upsert(
        self, df: DataFrame, load_id: str, transaction: Transaction | None = None
    ) -> int:
        """Upsert reviews by id in a single commit and return the number of input rows merged.

        `df` must have `file_name`, `line_no` and `absent_columns` as well as the table's columns.
        Its rows override those stored by any other load. Within one `load_id`, the greatest
        (`file_name`, `line_no`) wins, regardless of arrival order or any intervening loads.
        """

        def merge(versions_df: DataFrame) -> DataFrame:
            load_versions = {
                name: when(col("load") == load_id, col(name)) for name in VERSION_SCHEMA
            }
            return merge_versions(versions_df.withColumns(load_versions)).withColumn(
                "load", lit(load_id)
            )

        return self._table.update(
            with_change_versions(df).withColumn("load", lit(load_id)),
            merge,
            transaction,
        )

    def replace(self, df: DataFrame, read: Commit | None = None) -> int:
        """Atomically overwrite the table. Readers see the old version until the write commits.

        If `df` is derived from the table, pass its source commit as `read`. If there is a newer
        commit, this raises `ConcurrentCommitError` instead of overwriting it.
        """
        return self._table.overwrite(
            with_stored_versions(df).withColumn("load", lit(None)), read
        )

    def compact(self) -> list[str]:
        """Rewrite the table into a single data folder and return the unreferenced folders."""
        head = self.head()
        self._table.overwrite(self._table.read(head), head)
        return self._table.unused_folders()
