"""Storage for processed files: fully quoted UTF-8 CSV, one output per export.

Each output is a folder of numbered part files, each with a header, so no single task has to write a
large output. The `_parts.json` manifest lists the parts of the latest write and their sizes, and
publishes them atomically. A plain CSV file from another program is read as a single-part output.
Older outputs may be bundled into a table.
"""

import uuid
from json import JSONDecodeError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.arrays import matching_condition_names
from starsift.functions.csv_text import column_name, field_values, find_column_indices
from starsift.operators.columns import with_column_once
from starsift.operators.csv_export import (
    FileLayouts,
    header_line,
    record_line,
    with_layout,
)
from starsift.schemas import PROCESSED_REVIEW_SCHEMA, REVIEW_SCHEMA
from starsift.sources.csv_folder import CsvFolder
from starsift.sources.files import Listing, list_names, write_files, write_file_pieces
from starsift.sources.scratch import materialize
from starsift.sources.storage import resolve_folder
from starsift.sources.tables import Table

LINES_PER_PART = 200_000
MANIFEST_FILE = "_parts.json"

_PART_TYPE = pa.struct(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "lines_before": pa.int64()}
)


class ProcessedFolder:
    """Writes processed files and reads them back with all review columns as strings."""

    def __init__(
        self, spark: SparkSession, location: str, lines_per_part: int = LINES_PER_PART
    ):
        self.spark = spark
        self.folder = resolve_folder(spark, location)
        self.lines_per_part = lines_per_part
        self.bundled = Table(
            spark, self.folder.child("_bundled"), PROCESSED_REVIEW_SCHEMA
        )

    def write(self, df: DataFrame, layouts: FileLayouts) -> None:
        """Write one output per layout, with rows ordered by `line_no`."""
        string_df = df.withColumns(
            {name: col(name).cast("string") for name in REVIEW_SCHEMA}
        )
        part_no = expr(f"greatest(line_no - 1, 0) DIV {self.lines_per_part}").alias(
            "part_no"
        )
        layout_cols = ["file_name", "absent_columns", "extra_columns"]
        lines_df = with_layout(string_df, layouts).select(
            *layout_cols, part_no, "line_no", record_line().alias("line")
        )
        empty_files_df = layouts.files.where("records = 0").select(
            *layout_cols, lit(0).alias("part_no")
        )

        path = format_string(
            f"%s/{uuid.uuid4().hex[:12]}-part-%09d.csv", "file_name", "part_no"
        )
        is_first = row_number().over(Window.partitionBy("path").orderBy("line_no")) == 1
        content = concat_ws("\n", when(is_first, header_line()), "line", lit(""))
        pieces_df = (
            lines_df.unionByName(empty_files_df, allowMissingColumns=True)
            .withColumn("path", path)
            .withColumn("content", content.cast("binary"))
            .sortWithinPartitions("path", "line_no")
        )
        write_files(
            _build_manifests(write_file_pieces(pieces_df, self.folder)), self.folder
        )

    def names(self) -> DataFrame:
        """Return the `file_name` of each completed output."""
        folder = self.folder

        @arrow_udf("boolean")
        def is_complete(names: pa.Array) -> pa.Array:
            flags = (
                folder.is_file(f"{n}/{MANIFEST_FILE}") or folder.is_file(n)
                for n in names.to_pylist()
            )
            return pa.array(flags, pa.bool_())

        names_df = self._spread(list_names(self.spark, folder))
        return names_df.where(is_complete.asNondeterministic()("file_name")).union(
            self._bundled_names()
        )

    def read(self, names_df: DataFrame | None = None) -> DataFrame:
        """Read the outputs with the given `file_name`s (default: all), aligning columns by name.

        Headers are matched case-insensitively with spaces treated as underscores, and unknown
        columns are dropped. Empty strings become null, as do all values of a truncated or oversized
        record. An empty or even partly unreadable output yields a row of nulls with a `read_error`.
        """
        names_df = self.names() if names_df is None else names_df
        bundled_df = self.bundled.read().join(names_df, "file_name", "left_semi")
        unbundled_df = self._read_files(
            names_df.join(self._bundled_names(), "file_name", "left_anti")
        )
        return unbundled_df.unionByName(bundled_df, allowMissingColumns=True)

    def _bundled_names(self) -> DataFrame:
        return self.bundled.read().select("file_name").distinct()

    def _read_files(self, names_df: DataFrame) -> DataFrame:
        listing = Listing.of(self._parts(names_df))
        reader = CsvFolder(self.folder, listing, "utf-8")
        absent_conditions = {
            name: f"places[{i}] IS NULL" for i, name in enumerate(REVIEW_SCHEMA)
        }
        parts_df = (
            reader.with_headers(listing.files, isnotnull("size_bytes"))
            .withColumn("header", transform("header", column_name))
            .transform(
                with_column_once,
                "places",
                find_column_indices("header", [[c] for c in REVIEW_SCHEMA]),
            )
            .withColumn("absent_columns", matching_condition_names(absent_conditions))
        )
        parts_df = materialize(parts_df, "processed-parts")
        records_df = (
            reader.records(
                parts_df.where("header IS NOT NULL"),
                "output",
                "places",
                "absent_columns",
                "lines_before",
            )
            .where("piece_no = 0 OR read_error IS NOT NULL")
            .withColumn("fields", expr("if(record IS NULL, fields, NULL)"))
            .select(
                expr("output AS file_name"),
                expr("coalesce(lines_before + record_no, 0) AS line_no"),
                "absent_columns",
                *field_values(REVIEW_SCHEMA, missing=[""]),
                "read_error",
            )
        )
        error_expr = f"coalesce(read_error, nvl2(size_bytes, 'the file is empty', 'no readable {MANIFEST_FILE}'))"
        unreadable_df = parts_df.where("header IS NULL").selectExpr(
            "output AS file_name", "0 AS line_no", f"{error_expr} AS read_error"
        )
        return records_df.unionByName(unreadable_df, allowMissingColumns=True)

    def _parts(self, names_df: DataFrame) -> DataFrame:
        """List the part files of each `output`, or one row with a null size if listing fails."""
        folder = self.folder

        def list_parts(name: str) -> list[dict]:
            try:
                if folder.is_file(name):
                    return [
                        {
                            "file_name": name,
                            "size_bytes": folder.size(name),
                            "lines_before": 0,
                        }
                    ]
                manifest = folder.read_json(f"{name}/{MANIFEST_FILE}")
            except (OSError, JSONDecodeError, UnicodeDecodeError):
                return [{"file_name": name}]
            return [
                part | {"file_name": f"{name}/{part['file_name']}"} for part in manifest
            ]

        @arrow_udf(from_arrow_type(pa.list_(_PART_TYPE)))
        def list_parts_udf(outputs: pa.Array) -> pa.Array:
            return pa.array(map(list_parts, outputs.to_pylist()), pa.list_(_PART_TYPE))

        outputs_df = self._spread(names_df.selectExpr("file_name AS output"))
        parts_df = outputs_df.withColumn(
            "parts", list_parts_udf.asNondeterministic()("output")
        )
        return parts_df.select("output", inline("parts"))

    def _spread(self, names_df: DataFrame) -> DataFrame:
        return names_df.repartition(self.spark.sparkContext.defaultParallelism)


def _build_manifests(parts_df: DataFrame) -> DataFrame:
    output = substring_index("path", "/", 1).alias("output")
    cumulative_lines = F.sum("pieces").over(
        Window.partitionBy("output").orderBy("path")
    )
    part = struct(
        substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        (cumulative_lines - col("pieces")).alias("lines_before"),
    )
    return (
        parts_df.select("*", output)
        .withColumn("part", part)
        .groupBy("output")
        .agg(to_json(sort_array(collect_list("part"))).cast("binary").alias("content"))
        .withColumn("path", concat("output", lit(f"/{MANIFEST_FILE}")))
    )
