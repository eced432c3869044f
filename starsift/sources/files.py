"""List, write and move individually named files inside Spark tasks.

Every operation is idempotent: a retried task produces the same files.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from starsift.functions.numbers import total
from starsift.sources.scratch import stage
from starsift.sources.storage import Folder

_MIN_FILES_PER_TASK = 256
_MAX_FILES_PER_TASK = 4096


@dataclass(frozen=True)
class Listing:
    """A file listing with `file_name` and `size_bytes`, materialised so that it stays stable."""

    files: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files_df: DataFrame) -> "Listing":
        size_aggs = {
            "total_bytes": total("size_bytes"),
            "largest_bytes": zeroifnull(F.max("size_bytes")),
        }
        staged_df, metrics = stage(files_df, "listing", count=F.count("*"), **size_aggs)
        return cls(staged_df, **metrics)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Lazily list `file_name`, `arrived_at` and `size_bytes`; each evaluation relists the folder."""
    schema = "file_name string, arrived_at timestamp_ntz, size_bytes bigint"
    return _run_in_single_task(spark, folder.listing, schema)


def list_names(spark: SparkSession, folder: Folder) -> DataFrame:
    """Lazily list the names of files and subfolders as `file_name`."""
    return _run_in_single_task(
        spark, lambda: pa.table({"file_name": folder.names()}), "file_name string"
    )


def repartition_files(files_df: DataFrame, file_count: int) -> DataFrame:
    """Repartition by approximate file count, since a file costs far more than its row size implies."""
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, file_count // _MIN_FILES_PER_TASK),
        1 + file_count // _MAX_FILES_PER_TASK,
    )
    return files_df.repartition(num_partitions)


def write_files(pieces_df: DataFrame, folder: Folder) -> None:
    """Eagerly write the files by evaluating `write_file_pieces`."""
    write_file_pieces(pieces_df, folder).write.format("noop").mode("append").save()


def write_file_pieces(pieces_df: DataFrame, folder: Folder) -> DataFrame:
    """Write each `path` from its rows' `content`; return it with `size_bytes` and a `pieces` count.

    Files are written lazily, when the result is evaluated. Each file's rows must be contiguous
    within a single partition.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        file_stats = []
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            with folder.create(path) as file:
                sizes = [file.write(content) for _, content in file_rows]
            file_stats.append(
                {"path": path, "size_bytes": sum(sizes), "pieces": len(sizes)}
            )
        yield from pa.Table.from_pylist(file_stats).to_batches()

    schema = "path string, size_bytes bigint, pieces bigint"
    return pieces_df.select("path", "content").mapInArrow(write_partition, schema)


def move_files(moves_df: DataFrame, source: Folder, target: Folder) -> DataFrame:
    """Move each `file_name` to the target as `new_name`; return it with its `error`, if any.

    Files are moved lazily, when the result is evaluated. An already moved file counts as a success.
    """

    def try_move(name: str, new_name: str) -> str | None:
        try:
            source.move(name, target, new_name)
        except OSError as error:
            if source.exists(name) or not target.is_file(new_name):
                return str(error)
        return None

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(map(try_move, *batch.to_pydict().values()), pa.string())
            yield batch.select(["file_name"]).append_column("error", errors)

    return moves_df.select("file_name", "new_name").mapInArrow(
        move_partition, "file_name string, error string"
    )


def _run_in_single_task(
    spark: SparkSession, build_table: Callable[[], pa.Table], schema: str
) -> DataFrame:
    def generate_batches(
        seed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in seed_batches:
            yield from build_table().to_batches(_MAX_FILES_PER_TASK)

    return spark.range(1, numPartitions=1).mapInArrow(generate_batches, schema)
