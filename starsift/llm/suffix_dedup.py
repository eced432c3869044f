"""Exact substring deduplication: remove every long substring that occurs more than once.

The full suffix array of the corpus is never materialized. Suffixes are bucketed by the anchor of
their first `length` bytes, so suffixes with the same prefix share a bucket. They are shuffled as
text segments that each hold on the order of a hundred suffixes. A bucket with a single segment has
nothing to compare and is skipped. Each task sorts its buckets in bounded blocks with `suffix_sort`
and marks adjacent suffixes whose first `length` bytes match.

A skewed bucket, caused by a frequent substring, is salted into sub-buckets. Sorting a sub-bucket
acts as a combiner: it marks local duplicates and emits one copy of each distinct substring. These
are rebucketed by longer n-grams, and finally by the whole substring, until no bucket is oversized.

Edge cases:
- Texts are processed as UTF-8 bytes, and null is treated as empty.
- A text shorter than `length` is left intact, even if it has duplicates.
- Texts are never truncated. A substring may repeat within a text, even overlapping itself, but
  never spans two texts.
- All occurrences are removed, so no tie-breaking is needed and duplicate rows lose all their text.
- IDs are passed through, even if null or duplicated.
- Empty input produces an empty result.
- Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm import arrays
from starsift.llm.anchors import anchor_runs
from starsift.llm.frames import (
    content_hash,
    materialize_and_count,
    text_bytes,
    text_task_count,
)
from starsift.llm.suffix_sort import SuffixSorter
from starsift.sources.scratch import materialize, stage

BUCKET_BYTES = 1 << 20

_BLOCK_BYTES = 256 << 10
_TASK_BYTES = 16 << 20
_RUNS_TYPE = "array<struct<start long, end long, anchor long, recurs boolean>>"
_SEGMENTS_SCHEMA = (
    "key binary, start long, bucket long, crowded boolean, content binary"
)
_RESULT_SCHEMA = pa.schema(
    {"key": pa.binary(), "start": pa.int64(), "end": pa.int64()}
    | {"anchor": pa.int64(), "recurs": pa.bool_(), "content": pa.binary()}
)
_SPANS_TYPE = "array<struct<start long, end long>>"

Batches = Iterable[pa.RecordBatch]


def remove_duplicate_spans(
    docs: DataFrame, length: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove all duplicate substrings of at least `length` bytes.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans`, and the
    remaining bytes in `kept`. Spans are zero-based, half-open byte ranges [`start`, `end`) and may
    split a multi-byte character.
    """
    texts = docs.select(
        "doc_id", content_hash(text_bytes()).alias("key"), text_bytes().alias("content")
    )
    spans = _merge_spans(
        _find_duplicate_spans(
            texts.drop("doc_id"), length, max(bucket_bytes, 4 * length)
        )
    )
    spans = materialize_and_count(spans, "repeated-spans", size("spans"))
    return (
        texts.join(spans.lookup, "key", "left")
        .select(
            "doc_id",
            "content",
            coalesce("spans", array()).cast(_SPANS_TYPE).alias("spans"),
        )
        .mapInArrow(
            _remove_spans,
            f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping duplicate spans of `content` as `key`, `start` and `end`."""
    texts = texts.where(F.length("content") >= length)
    distinct_texts = (
        texts.mapInArrow(
            partial(_find_runs, length), f"key binary, end long, runs {_RUNS_TYPE}"
        )
        .groupBy("key", "end")
        .agg(count("*").alias("copies"), F.min("runs").alias("runs"))
    )
    distinct_texts = materialize(distinct_texts, "anchor-runs")
    spans = distinct_texts.where("copies > 1").select(
        "key", lit(0).alias("start"), "end"
    )

    candidate_runs = (
        _assign_buckets(distinct_texts.select("key", inline("runs")), bucket_bytes)
        .groupBy("key")
        .agg(collect_list(struct("start", "end", "bucket", "crowded")).alias("runs"))
    )
    segments = (
        texts.dropDuplicates(["key"])
        .join(candidate_runs, "key")
        .mapInArrow(_extract_segments, _SEGMENTS_SCHEMA)
    )
    total_bytes = coalesce(F.sum(F.length("content")), lit(0))
    segments, metrics = stage(segments, "pieces", bytes=total_bytes)

    ngram_length = max(1, length - 16)
    while metrics["bytes"]:
        results = (
            segments.repartition(
                text_task_count(segments, metrics["bytes"], _TASK_BYTES), "bucket"
            )
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_sort_blocks, length, ngram_length),
                from_arrow_schema(_RESULT_SCHEMA),
            )
        )
        results, metrics = stage(results, "sorted-buckets", bytes=total_bytes)
        spans = spans.union(
            results.where("anchor IS NULL").select("key", "start", "end")
        )
        segments = _assign_buckets(results.where("anchor IS NOT NULL"), bucket_bytes)
        ngram_length = length
    return spans


def _assign_buckets(runs: DataFrame, bucket_bytes: int) -> DataFrame:
    """Keep runs that may contain duplicates, adding `bucket` and `crowded` (true if salted)."""
    num_salts = ceil(F.sum(col("end") - col("start")) / bucket_bytes).alias("parts")
    is_shared = ((count("*") > 1) | F.max("recurs")).alias("shared")
    salt = pmod(xxhash64("key", "start"), "parts")
    anchors = runs.groupBy("anchor").agg(num_salts, is_shared).where("shared")
    return runs.join(anchors, "anchor").withColumns(
        {"bucket": xxhash64("anchor", salt), "crowded": col("parts") > 1}
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span_no", F.sum("opens").over(window))
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _find_runs(length: int, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "content"):
        data, offsets = arrays.flatten_bytes(batch["content"])
        runs = anchor_runs(data, offsets, length, gram=max(1, length // 4))
        run_structs = pa.StructArray.from_arrays(runs[1:], runs._fields[1:])
        run_offsets = arrays.lengths_to_offsets(
            np.bincount(runs.text_no, minlength=batch.num_rows)
        )
        columns = [
            batch["key"],
            np.diff(offsets),
            arrays.to_list_array(run_structs, run_offsets),
        ]
        yield pa.record_batch(columns, ["key", "end", "runs"])


def _extract_segments(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "content"):
        data, offsets = arrays.flatten_bytes(batch["content"])
        text_indices, runs = (
            arrays.parent_indices(arrays.value_lengths(batch["runs"])),
            batch["runs"].flatten(),
        )
        starts, ends = (
            offsets[text_indices] + runs.field(name).to_numpy()
            for name in ("start", "end")
        )
        # Adjacent segments overlap, so sorting by offset improves compression.
        order = np.argsort(starts)
        for chunk in arrays.slices_by_size((ends - starts)[order], _BLOCK_BYTES):
            indices = order[chunk]
            columns = {
                name: runs.field(name).take(indices)
                for name in ("start", "bucket", "crowded")
            }
            columns["content"] = arrays.to_binary_array(
                *_gather_byte_ranges(data, starts[indices], ends[indices])
            )
            yield pa.record_batch(
                {"key": batch["key"].take(text_indices[indices])} | columns
            )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    return data[arrays.ranges(starts, ends - starts)], arrays.lengths_to_offsets(
        ends - starts
    )


def _iter_bucket_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch segments into blocks of complete buckets. The input must be sorted by bucket."""
    pending = []
    for batch in arrays.rebatch_by_size(batches, "content", _BLOCK_BYTES):
        block = pa.concat_batches([*pending, batch])
        buckets = block["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending = [block[last_bucket_start:]]
        if last_bucket_start:
            yield block[:last_bucket_start]
    yield from pending


def _sort_blocks(length: int, next_ngram_length: int, batches: Batches) -> Batches:
    """Yield each block's duplicate spans (null anchor) and segments to rebucket (anchor set)."""
    for block in _iter_bucket_blocks(batches):
        encoded = block["content"].dictionary_encode()
        codes, (data, offsets) = encoded.indices.to_numpy(), arrays.flatten_bytes(
            encoded.dictionary
        )
        window_counts = np.diff(offsets) - length + 1
        suffixes = arrays.ranges(offsets[:-1], window_counts)
        is_salted = (
            np.bincount(codes, block["crowded"].to_numpy(zero_copy_only=False)) > 0
        )
        is_duplicate, needs_rebucket = np.zeros((2, len(data)), bool)
        is_duplicate[suffixes] = np.repeat(np.bincount(codes) > 1, window_counts)
        needs_rebucket[suffixes] = np.repeat(is_salted, window_counts)

        sorter = SuffixSorter(data, length)
        for order in sorter.buckets(suffixes):
            matches = sorter.agreeing(order[:-1], order[1:])
            is_duplicate[order[matches]] = is_duplicate[order[matches + 1]] = True
            if is_salted.any() and len(order):
                first_positions = np.minimum.reduceat(
                    order, np.delete(np.arange(len(order)), matches + 1)
                )
                first_positions = first_positions[needs_rebucket[first_positions]]
                needs_rebucket[order], needs_rebucket[first_positions] = False, True

        shifts = block["start"].to_numpy() - offsets[codes]

        def build_result_batch(
            rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, **segment_fields
        ) -> pa.RecordBatch:
            span_cols = [
                block["key"].take(rows),
                starts + shifts[rows],
                ends + shifts[rows],
            ]
            segment_cols = [
                segment_fields.get(name, pa.nulls(len(rows)))
                for name in _RESULT_SCHEMA.names[len(span_cols) :]
            ]
            return pa.record_batch([*span_cols, *segment_cols], _RESULT_SCHEMA)

        starts, ends = _covered_spans(is_duplicate, offsets, length)
        span_offsets = np.searchsorted(starts, offsets)
        span_counts = np.diff(span_offsets)[codes]
        span_indices = arrays.ranges(span_offsets[codes], span_counts)
        yield build_result_batch(
            arrays.parent_indices(span_counts), starts[span_indices], ends[span_indices]
        )

        if is_salted.any():
            left, right = _covered_spans(needs_rebucket, offsets, length)
            runs = anchor_runs(
                *_gather_byte_ranges(data, left, right), length, next_ngram_length
            )
            starts, ends = (
                left[runs.text_no] + runs.start,
                left[runs.text_no] + runs.end,
            )
            rows = np.unique(codes, return_index=True)[1][
                np.searchsorted(offsets, starts, "right") - 1
            ]
            for chunk in arrays.slices_by_size(ends - starts, _BLOCK_BYTES):
                content = arrays.to_binary_array(
                    *_gather_byte_ranges(data, starts[chunk], ends[chunk])
                )
                segment_fields = {
                    "anchor": runs.anchor[chunk],
                    "recurs": runs.recurs[chunk],
                    "content": content,
                }
                yield build_result_batch(
                    rows[chunk], starts[chunk], ends[chunk], **segment_fields
                )


def _covered_spans(
    mask: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each run of marked windows within a segment."""
    is_run_start = arrays.run_start_mask(mask)
    is_run_start[offsets[:-1]] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(mask))
    marked_runs = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[marked_runs], boundaries[marked_runs + 1] + length - 1


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "content"):
        data, offsets = arrays.flatten_bytes(batch["content"])
        span_counts, spans = (
            arrays.value_lengths(batch["spans"]),
            batch["spans"].flatten(),
        )
        starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        boundaries = (
            np.column_stack([starts, ends])
            + np.repeat(offsets[:-1], span_counts)[:, None]
        )
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        cumulative_removed = arrays.lengths_to_offsets(
            arrays.sums(ends - starts, arrays.lengths_to_offsets(span_counts))
        )
        columns = {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "n_bytes": np.diff(offsets),
            "spans": batch["spans"],
            "kept": arrays.to_binary_array(
                retained_bytes, offsets - cumulative_removed
            ),
        }
        yield pa.record_batch(columns)
