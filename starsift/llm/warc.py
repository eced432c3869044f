"""Read and write WARC archives as a table of record chunks.

Payloads are read and written as rows keyed by record id and chunk number. The reader keeps a
running length and SHA-256 across chunks, so it can measure and verify a record of any size with
only one chunk in memory. Each task writes its own archives, and only those listed in the committed
manifest are read, so failed or retried tasks do not duplicate records.

Edge cases: null html is an empty payload, and a null or empty URL is written as `about:blank`. Line
breaks and other characters that are invalid in a URI are percent-encoded. Pages with a null id rank
last when the original is chosen. Duplicate rows are written again as identical records with the
same record id. An empty table produces no archive. Other columns are ignored, whatever their names.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm import warc_format
from starsift.llm.arrays import SLICE_BYTES, rebatch_by_size
from starsift.llm.frames import materialize_and_count, salt, text_task_count
from starsift.sources.scratch import materialize
from starsift.sources.storage import Folder, qualify_location

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 128 << 20

_MANIFEST = "manifest"
_ARCHIVES_SCHEMA = pa.schema({"archive": pa.string(), "size_bytes": pa.int64()})
_CHUNKS_SCHEMA = pa.schema(
    dict.fromkeys(["archive", *warc_format.FIELDS], pa.string())
    | {"chunk_no": pa.int64(), "chunk": pa.binary(), "is_last": pa.bool_()}
    | {"bytes_so_far": pa.int64(), "sha256_so_far": pa.string()}
)
_ROW_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record per row of `page_id`, `url` and `html` into a new folder of `.warc.gz` files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id stores the payload, and the others become revisit records that refer to it.
    """
    location = qualify_location(pages.sparkSession, location)
    records = _build_records(pages, min_revisit_bytes)
    chunk_count = greatest(ceil(length("stored") / chunk_bytes), lit(1)).cast("int")
    chunk_start = col("chunk_no") * chunk_bytes + 1
    chunks = (
        records.withColumn("chunk_count", chunk_count)
        .withColumn("chunk_no", explode(sequence(lit(0), col("chunk_count") - 1)))
        .withColumn("chunk", substring("stored", chunk_start, chunk_bytes))
        .drop("stored")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_size(batches, "chunk")
            for row in batch.to_pylist()
        )
        folder = Folder(location)
        record = next(rows, None)
        while record:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with folder.create(name) as file:
                while record and file.tell() < archive_bytes:
                    record_rows = chain(
                        [record], islice(rows, record["chunk_count"] - 1)
                    )
                    warc_format.write_record(
                        file, record, (row["chunk"] for row in record_rows)
                    )
                    record = next(rows, None)
                size_bytes = file.tell()
            yield pa.record_batch([[name], [size_bytes]], _ARCHIVES_SCHEMA)

    chunks.mapInArrow(
        write_partition, from_arrow_schema(_ARCHIVES_SCHEMA)
    ).write.parquet(f"{location}/{_MANIFEST}")


def read_archives(
    spark: SparkSession,
    location: str,
    chunk_bytes: int = CHUNK_BYTES,
    archives: DataFrame | None = None,
) -> DataFrame:
    """Read the chunk table: record fields, `chunk_no`, `chunk`, `is_last` and running totals.

    For a folder without a manifest, list its files in `archives`, as `archive` and `size_bytes`.
    A corrupt archive fails the job with an error that names the archive.
    """
    location = qualify_location(spark, location)
    if archives is None:
        reader = spark.read.schema(from_arrow_schema(_ARCHIVES_SCHEMA))
        archives = reader.parquet(f"{location}/{_MANIFEST}")
    file_count, total_bytes = archives.agg(count("*"), F.sum("size_bytes")).first()
    task_count = min(
        max(file_count, 1),
        text_task_count(archives, total_bytes or 0, ARCHIVE_BYTES // 4),
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(location)
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with folder.open(name) as file:
                rows = warc_format.read_chunks(file, chunk_bytes)
                try:
                    yield from _to_record_batches(
                        row | {"archive": name} for row in rows
                    )
                except warc_format.CorruptArchiveError as error:
                    raise warc_format.CorruptArchiveError(f"{name}: {error}") from error

    chunks = (
        archives.select("archive")
        .repartition(task_count)
        .mapInArrow(read_partition, from_arrow_schema(_CHUNKS_SCHEMA))
    )
    return chunks.withColumn("page_id", col("page_id").try_cast("long"))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarise the chunk table as one row per record.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`.
    Length and digest are computed from the bytes read. A revisit inherits them from the original
    record and has that record's page id in `refers_to`; all three are null if it is missing.
    """
    payload = struct("page_id", "bytes_so_far", "sha256_so_far").alias("payload")
    last_chunks = chunks.where("is_last").select(
        "record_id", "record_type", "refers_to", "url", payload
    )
    records = materialize(last_chunks, "archived-records").withColumn(
        "salt", salt("record_id")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    stored = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    revisit_salts = revisits.groupBy("refers_to").agg(
        collect_set("salt").alias("salts")
    )
    originals = (
        stored.groupBy(col("record_id").alias("refers_to"))
        .agg(F.min("payload").alias("original"))
        .join(revisit_salts, "refers_to")
        .select("refers_to", "original", explode("salts").alias("salt"))
    )
    resolved = revisits.join(originals, ["refers_to", "salt"], "left")
    return resolved.unionByName(stored.withColumn("original", col("payload"))).select(
        "payload.page_id",
        col("original.bytes_so_far").alias("payload_bytes"),
        col("original.sha256_so_far").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        "url",
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the WARC record fields for each page, with the bytes to write in `stored`."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = (
        pages.select(
            "page_id", col("url").cast("string").alias("url"), payload.alias("payload")
        )
        .withColumns(
            {"digest": sha2("payload", 256), "payload_bytes": length("payload")}
        )
        .withColumn("record_id", _record_id("page_id", "url", "digest"))
        .withColumn("salt", salt("page_id", "url"))
    )
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    originals = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(sort_key)["record_id"].alias("original"),
            count("*").alias("captures"),
            collect_set("salt").alias("salts"),
        )
        .where("captures > 1")
        .select("digest", "original", explode("salts").alias("salt"))
    )
    originals = materialize_and_count(originals, "original-records", weight=lit(4))
    is_revisit = col("original") != col("record_id")
    return records.join(originals.lookup, ["digest", "salt"], "left").select(
        "record_id",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        "url",
        "page_id",
        concat(lit("sha256:"), "digest").alias("declared_digest"),
        when(is_revisit, col("original")).alias("refers_to"),
        "payload_bytes",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("stored"),
    )


def _record_id(*columns: str) -> Column:
    """Derive a deterministic version 8 UUID from the columns, so retries produce the same id."""
    hex_digest = sha2(to_json(struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["chunk"]) + _ROW_OVERHEAD_BYTES
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNKS_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNKS_SCHEMA)
