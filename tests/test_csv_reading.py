"""Test that the CSV reader returns the same records for any split of a file into byte ranges."""

import io
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from starsift.sources.csv_folder import CsvFolder
from starsift.sources.csv_ranges import outline, parse_records, read_header
from starsift.sources.files import Listing, list_files
from starsift.sources.storage import resolve_folder
from tests.support import values

CSV_FRAGMENTS = ['"', '""', ",", "\n", "\r\n", "\r", "a", "é", " ", "\\"]
texts = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map("".join)


def parse_by_character(text: str) -> list[list[str] | None]:
    """Parse CSV text one character at a time; a record with an unterminated quote is None."""
    records = []
    fields = []
    field = ""
    state = "line"
    position = 0
    while position < len(text):
        char = "\r\n" if text.startswith("\r\n", position) else text[position]
        position += len(char)
        if state == "quoted":
            state, field = (
                ("after_quote", field) if char == '"' else (state, field + char)
            )
        elif char == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "after_quote")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field"
        elif char.endswith("\n"):
            records += [[*fields, field]] if state != "line" else []
            fields, field, state = [], "", "line"
        else:
            state, field = "plain", field + char
    if state != "line":
        records.append(None if state == "quoted" else [*fields, field])
    return records


@given(texts, st.integers(1, 50))
@settings(max_examples=2000, deadline=None)
def test_parsing_matches_reference_for_any_range_size(text, range_size):
    data = text.encode("latin-1")
    buffer, split_offsets, total_records, state = io.BytesIO(data), [], 0, 0
    for start in range(0, len(data), range_size):
        num_records, first_offset, _, state = outline(
            buffer, start, min(start + range_size, len(data))
        )[state]
        split_offsets, total_records = (
            split_offsets + [first_offset] * bool(num_records),
            total_records + num_records,
        )
    splits = (data[start:end] for start, end in pairwise([*split_offsets, len(data)]))
    actual = [
        fields
        for split in splits
        for fields in parse_records(split, "latin-1", 2)[0].to_pylist()
    ]
    assert total_records == len(actual)
    assert actual == parse_by_character(text)


@pytest.mark.parametrize(
    ("data", "header"),
    [
        (b"", None),
        (b"\r\n" * 5000, None),
        (b"\n" * 5000 + b"a,b\n1,2", ["a", "b"]),
        (b'a,"b\n' + b"c\n" * 5000 + b'",d\n1', ["a", "b\n" + "c\n" * 5000, "d"]),
        (b'a,"cut, off', ["a", "cut, off"]),
        (b'a,b\n1,"cut', ["a", "b"]),
    ],
    ids=["empty", "blank", "late", "long", "cut", "cut later"],
)
def test_read_header_returns_first_record(data, header):
    assert read_header(io.BytesIO(data), "latin-1", longest=1 << 20) == header


def read_csv_records(spark, path, bytes_per_range):
    folder = resolve_folder(spark, str(path))
    reader = CsvFolder(
        folder, Listing.of(list_files(spark, folder)), "latin-1", bytes_per_range
    )
    return reader.records(reader.with_headers(reader.listing.files, lit(True)))


@pytest.mark.parametrize("bytes_per_range", [1, 7, 64])
def test_reads_records_across_range_boundaries_in_multiple_files(
    spark, tmp_path, bytes_per_range
):
    # Random input designed to exercise every parser state transition at a range boundary.
    rng = random.Random(bytes_per_range)
    files = {
        f"{n}.csv": "h,i\n" + "".join(rng.choices(CSV_FRAGMENTS, k=n * 3))
        for n in range(60)
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))

    records_df = read_csv_records(spark, tmp_path, bytes_per_range)

    assert {(r.file_name, r.record_no): r.fields for r in records_df.collect()} == {
        (name, record_no): fields
        for name, text in files.items()
        for record_no, fields in enumerate(parse_by_character(text))
        if record_no
    }


def test_large_file_is_split_across_partitions(spark, tmp_path):
    lines = [
        f'{number},"line one\nline two {"x" * 200}"' for number in range(1, 10_001)
    ]
    (tmp_path / "large.csv").write_text("\n".join(["number,text", *lines]))

    records_df = read_csv_records(spark, tmp_path, bytes_per_range=100_000)
    rows = records_df.selectExpr(
        "record_no", "bigint(fields[0])", "spark_partition_id()"
    ).collect()

    assert sorted(row[:2] for row in rows) == [
        (number, number) for number in range(1, 10_001)
    ]
    assert len({partition_id for *_, partition_id in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )
