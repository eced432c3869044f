"""Round-trip tests for chunked WARC archive writes and reads."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter, defaultdict

import pytest

from starsift.llm import warc, warc_format
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

# Synthetic pages, including a payload that mimics a record boundary and a header-injection URL.
SHARED_HTML = "<p>" + generate_text(1, 60) + "</p>"
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", SHARED_HTML)
        for page_id in range(20, 60)
    ),
    (None, "http://example.com/unnamed", SHARED_HTML),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.com/a", "x" * 99),
    (4, "http://example.com/b", "x" * 99),
    (5, "http://example.com/c", "é" * 50),
    (6, "http://example.com/d", "é" * 50),
    (
        7,
        "http://example.com/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n",
    ),
    (8, "http://example.com/long", generate_text(2, 100_000)),
    (9, "http://example.com/twice", "y" * 2000),
    (9, "http://example.com/twice", "y" * 2000),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc")
    warc.write_archives(
        pages(spark, PAGES), str(path), chunk_bytes=1000, archive_bytes=2000
    )
    return path


def test_duplicate_payloads_are_written_as_revisit_records(spark, folder):
    original_ids = {6: 5, None: 20} | dict.fromkeys(range(21, 60), 20)
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        record_type = "revisit" if original_id else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        ] += 1
    records_df = warc.describe_records(warc.read_archives(spark, str(folder)))
    assert to_multiset(records_df.drop("url")) == expected


def test_chunks_have_bounded_size_and_running_digest(spark, folder):
    chunks_df = warc.read_archives(spark, str(folder), chunk_bytes=4096).where(
        "page_id != 9"
    )
    payloads = defaultdict(bytes)
    for row in (
        chunks_df.where("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        payloads[row.page_id] += row.chunk
        assert len(row.chunk) <= 4096 and row.bytes_so_far == len(payloads[row.page_id])
        assert row.sha256_so_far == hashlib.sha256(payloads[row.page_id]).hexdigest()
    assert payloads == {
        i: (html or "").encode() for i, _, html in PAGES if i in payloads
    }
    assert set(payloads) == {1, 2, 3, 4, 5, 7, 8, 20}


def test_ignores_orphaned_archive_from_failed_task(spark, folder):
    (folder / "orphan.warc.gz").write_bytes(next(folder.glob("*.warc.gz")).read_bytes())
    assert warc.read_archives(spark, str(folder)).where("is_last").count() == len(PAGES)


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.describe_records(warc.read_archives(spark, str(tmp_path))).isEmpty()


def build_archive(chunks: list[bytes]) -> bytes:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    record = dict.fromkeys(warc_format.FIELDS) | {
        "record_type": "response",
        "declared_digest": f"sha256:{digest.hexdigest()}",
        "payload_bytes": sum(map(len, chunks)),
    }
    buffer = io.BytesIO()
    warc_format.write_record(buffer, record, chunks)
    return buffer.getvalue()


def count_bytes_read(archive: bytes) -> int:
    rows = warc_format.read_chunks(io.BufferedReader(io.BytesIO(archive)), 1 << 16)
    return sum(len(row["chunk"]) for row in rows)


def test_large_record_streams_with_bounded_memory():
    tracemalloc.start()
    total_bytes = count_bytes_read(build_archive([bytes(1 << 16)] * 2000))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 2000 << 16 and peak_memory < 8 << 20


def test_corrupt_archive_raises_error():
    compressed = build_archive([b"made-up payload"])
    uncompressed = gzip.decompress(compressed)
    assert count_bytes_read(uncompressed) == 15
    for corrupted in (
        compressed[:-20],
        uncompressed[:-8],
        uncompressed.replace(b"made-up", b"mangled"),
        b"no archive",
    ):
        with pytest.raises(warc_format.CorruptArchiveError):
            count_bytes_read(corrupted)
