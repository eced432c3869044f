"""Read a folder of arbitrarily large CSV files, each with its own header.

Spark's CSV reader aligns all files of a scan by position, doesn't number records, and reads a file
with quoted line breaks in a single task. This reader splits large files into byte ranges instead. A
first pass summarises each range for both possible initial quote states, a window over the summaries
resolves record offsets and numbers, and a second pass reads the records. The records themselves
are never shuffled, and each task reads a bounded amount of data.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    last,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from starsift.retry import RetryPolicy
from starsift.sources.csv_ranges import (
    RangeSummary,
    outline,
    parse_records,
    read_header,
)
from starsift.sources.files import Listing, repartition_files
from starsift.sources.storage import Folder

# Longer records can't be valid reviews. They are emitted as raw text, in pieces of this size.
MAX_RECORD_BYTES = 64 << 20
READ_RETRY = RetryPolicy(pause=0.2)

# The minimum and maximum bytes per task. Each task's input is split into several ranges to balance
# the load across tasks.
_TASK_BYTES_BOUNDS = (1 << 20, 64 << 20)
_RANGES_PER_TASK = 8

_HEADER_RESULT_TYPE = pa.struct(
    {"header": pa.list_(pa.string()), "read_error": pa.string()}
)
_RANGE_SUMMARY_TYPE = pa.struct(dict.fromkeys(RangeSummary._fields, pa.int64()))
_RANGE_SCAN_RESULT_TYPE = pa.struct(
    {"outlines": pa.list_(_RANGE_SUMMARY_TYPE), "read_error": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {"record_no": pa.int64(), "fields": pa.list_(pa.string()), "record": pa.string()}
    | {"read_error": pa.string()}
)


class CsvFolder:
    """A reader for the CSV files in a folder listing."""

    def __init__(
        self,
        folder: Folder,
        listing: Listing,
        encoding: str,
        bytes_per_range: int | None = None,
    ):
        self.spark: SparkSession = listing.files.sparkSession
        self.folder = folder
        self.listing = listing
        self.encoding = encoding
        bytes_per_core = (
            listing.total_bytes / self.spark.sparkContext.defaultParallelism
        )
        self._task_bytes = math.ceil(np.clip(bytes_per_core, *_TASK_BYTES_BOUNDS))
        self._step = bytes_per_range or max(
            self._task_bytes // _RANGES_PER_TASK, min(_TASK_BYTES_BOUNDS)
        )

    def with_headers(self, files: DataFrame, condition: Column) -> DataFrame:
        """Add `header` and its size `header_fields`, or a `read_error`, to files matching `condition`.

        All three are null for a file without records.
        """
        folder = self.folder
        header_reader = partial(
            read_header, encoding=self.encoding, longest=MAX_RECORD_BYTES
        )

        @arrow_udf(from_arrow_type(_HEADER_RESULT_TYPE))
        def read_headers(names: pa.Array) -> pa.Array:
            return pa.array(
                [
                    name and _read_with_retry(folder, name, header_reader)
                    for name in names.to_pylist()
                ],
                _HEADER_RESULT_TYPE,
            )

        header_result = read_headers.asNondeterministic()(
            when(condition, col("file_name"))
        )
        headers_df = repartition_files(files, self.listing.count).withColumn(
            "first", header_result
        )
        return headers_df.selectExpr(
            *files.columns, "first.*", "array_size(header) AS header_fields"
        )

    def records(self, files: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Read the non-header records as `file_name`, `header_fields`, `record_no` and `fields`.

        `record_no` starts at 1. `fields` is null if the record has an unclosed quote or is
        `too_long`. These records, and those with more fields than the header, keep their raw text
        in `record`; oversized records continue in rows with `piece_no` above 0. An unreadable part
        of a file produces a row with a `read_error`. `passthrough_cols` names additional columns of
        `files` to copy to each record.
        """
        folder, encoding = self.folder, self.encoding
        metadata_cols = [
            "file_name",
            "header_fields",
            *passthrough_cols,
            "piece_no",
            "too_long",
        ]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, span in enumerate(
                    batch.drop_columns(list(passthrough_cols)).to_pylist()
                ):
                    parsed = _read_span(folder, span, encoding)
                    metadata = batch.select(metadata_cols).take(
                        np.full(parsed.num_rows, index)
                    )
                    yield pa.record_batch(
                        [*metadata.columns, *parsed.columns],
                        metadata_cols + _RECORD_SCHEMA.names,
                    )

        projected_df = files.select(
            "file_name", "header_fields", *passthrough_cols, "size_bytes"
        )
        spans_df = self._spread(self._spans(projected_df))
        schema = f"{spans_df.select(metadata_cols).schema.toDDL()}, {from_arrow_schema(_RECORD_SCHEMA).toDDL()}"
        return spans_df.mapInArrow(read_partition, schema).where(
            "record_no > 0 OR read_error IS NOT NULL"
        )

    def _spans(self, files: DataFrame) -> DataFrame:
        """Compute byte spans of whole records from `first_no`, or of part of one (`is_piece`)."""
        if self.listing.largest_bytes <= self._step:
            records_span = _span(lit(0), col("size_bytes"), lit(0))
            return files.select(
                "*",
                lit(None).cast("string").alias("read_error"),
                inline(array(records_span)),
            )

        starts = explode(sequence(lit(0), col("size_bytes"), lit(self._step)))
        ranges_df = _resolve_quote_states(
            self._with_outlines(self._spread(files.withColumn("range_start", starts)))
        )
        last_start = col("last")
        next_start = coalesce("following", "size_bytes")
        is_oversized = next_start - last_start > MAX_RECORD_BYTES

        def build_piece_span(start: Column, piece_no: Column) -> Column:
            end = least(start + MAX_RECORD_BYTES, next_start)
            quotes_closed = isnotnull("following") | (col("final_state") == 0)
            return _span(
                start,
                end,
                expr("records_before + records - 1"),
                piece_no,
                quotes_closed,
            )

        records_span = _span(
            col("first"),
            when(is_oversized, last_start).otherwise(next_start),
            col("records_before"),
        )
        piece_spans = transform(
            sequence(last_start, next_start - 1, lit(MAX_RECORD_BYTES)),
            build_piece_span,
        )
        spans = when(is_oversized, array_append(piece_spans, records_span)).otherwise(
            array(records_span)
        )
        filtered_df = ranges_df.where("first IS NOT NULL OR read_error IS NOT NULL")
        return filtered_df.select(*files.columns, "read_error", inline(spans))

    def _with_outlines(self, ranges_df: DataFrame) -> DataFrame:
        """Add each range's summaries for both initial quote states (`outlines`), or a `read_error`."""
        folder, range_bytes = self.folder, self._step

        def scan_range(
            name: str, start: int, size: int
        ) -> tuple[list[RangeSummary] | None, str | None]:
            # A single-range file is a single span, so skip the scan to read it only once.
            if size < range_bytes:
                return [RangeSummary(0, 0, 0, 0)] * 2, None
            return _read_with_retry(
                folder,
                name,
                partial(outline, start=start, end=min(start + range_bytes, size)),
            )

        @arrow_udf(from_arrow_type(_RANGE_SCAN_RESULT_TYPE))
        def scan_ranges(names: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
            return pa.array(
                map(scan_range, *(c.to_pylist() for c in (names, starts, sizes))),
                _RANGE_SCAN_RESULT_TYPE,
            )

        scan_result = scan_ranges.asNondeterministic()(
            "file_name", "range_start", "size_bytes"
        )
        return ranges_df.withColumn("found", scan_result).select(
            *ranges_df.columns, "found.*"
        )

    def _spread(self, ranges_df: DataFrame) -> DataFrame:
        return ranges_df.repartition(
            max(math.ceil(self.listing.total_bytes / self._task_bytes), 1)
        )


def _read_with_retry(
    folder: Folder, name: str, reader: Callable[[BinaryIO], Any]
) -> tuple[Any, str | None]:
    """Read a file with retries; return the result and, if all attempts fail, the last error."""
    results = [None]

    def read_once() -> None:
        with folder.open(name) as file:
            results.append(reader(file))

    error = READ_RETRY.run(read_once, f"Reading {name}", OSError)
    return results[-1], error


def _span(
    start: Column,
    end: Column,
    first_record_no: Column,
    piece_no: Column | None = None,
    too_long: Column | bool = False,
) -> Column:
    numeric_fields = {
        "start": start,
        "end": end,
        "first_no": first_record_no,
        "piece_no": lit(0) if piece_no is None else piece_no,
    }
    return struct(
        *(column.cast("bigint").alias(name) for name, column in numeric_fields.items()),
        lit(piece_no is not None).alias("is_piece"),
        lit(too_long).alias("too_long"),
    )


def _read_span(folder: Folder, span: dict[str, Any], encoding: str) -> pa.RecordBatch:
    def read_bytes(file: BinaryIO) -> bytes:
        file.seek(span["start"])
        data = file.read(span["end"] - span["start"])
        if len(data) < span["end"] - span["start"]:
            raise OSError("The file is shorter than it was when it was listed")
        return data

    if not (error := span["read_error"]):
        data, error = _read_with_retry(folder, span["file_name"], read_bytes)
    if error:
        return pa.RecordBatch.from_pylist([{"read_error": error}], _RECORD_SCHEMA)
    if span["is_piece"]:
        piece = {
            "record_no": span["first_no"],
            "record": data.decode(encoding, "replace"),
        }
        return pa.RecordBatch.from_pylist([piece], _RECORD_SCHEMA)
    fields, malformed = parse_records(data, encoding, span["header_fields"])
    record_numbers = span["first_no"] + np.arange(len(fields))
    return pa.record_batch(
        [record_numbers, fields, malformed, pa.nulls(len(fields), pa.string())],
        _RECORD_SCHEMA,
    )


def _resolve_quote_states(ranges_df: DataFrame) -> DataFrame:
    """Select each range's summary; add `records_before` and the next record offset, `following`.

    A range preserves the quote state, flips it, or resets it to a fixed value. Its actual initial
    state is therefore the state after the most recent reset, with every later flip applied.
    """
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("range_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    descending_window = file_window.orderBy(desc("range_start"))
    following_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_preceding(aggregate: Column) -> Column:
        return coalesce(aggregate.over(preceding_window), lit(0))

    summaries = col("outlines")
    flips = col("flips")
    state_from_unquoted = summaries[0]["state"]
    state_from_quoted = summaries[1]["state"]
    reset_state = when(
        state_from_unquoted == state_from_quoted, state_from_unquoted + flips
    )
    initial_state = (
        aggregate_preceding(last(reset_state, ignorenulls=True)) + flips
    ) % 2
    return (
        ranges_df.withColumn(
            "flips",
            aggregate_preceding(count_if(state_from_unquoted > state_from_quoted)),
        )
        .withColumn("outline", summaries[initial_state.cast("int")])
        .select(*ranges_df.columns, "outline.*")
        .withColumn("records_before", aggregate_preceding(F.sum("records")))
        .withColumn("following", F.min("first").over(following_window))
        .withColumn("final_state", first("state").over(descending_window))
    )
