"""Tests for loading processed records into the review table and publishing them to a batch sink."""

import json
import tracemalloc
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starsift.operators import markers as marker_rules
from starsift.operators.batches import with_position
from starsift.plans.load import load, publish
from starsift.queries.ingestion import export_upsert_batches
from starsift.retry import RetryPolicy
from starsift.schemas import (
    DATE_COLUMNS,
    PROCESSED_REVIEW_SCHEMA,
    REVIEW_SCHEMA,
    RUN_MARKER_SCHEMA,
    create_local_df,
)
from starsift.sources.batch_sink import send_batches
from starsift.sources.markers import MarkerFolder
from starsift.sources.quarantine import Quarantine
from starsift.sources.review_table import ReviewTable
from tests.awkward import write_edge_case_snapshot
from tests.exports import markers
from tests.support import frame, run_reference_sql, values

NO_DELAY_RETRY = RetryPolicy(pause=0)


def records(spark, **ratings_by_file):
    rows = [
        {
            "file_name": name,
            "line_no": n,
            "absent_columns": [],
            "id": f"{name}{n}",
            "rating": rating,
        }
        for name, ratings in ratings_by_file.items()
        for n, rating in enumerate(ratings, 1)
    ]
    return frame(spark, PROCESSED_REVIEW_SCHEMA, rows)


def with_iso_dates(row):
    return row | {name: row[name] and row[name].isoformat() for name in DATE_COLUMNS}


def test_only_valid_files_are_loaded_and_recorded_in_marker(spark, locations):
    report = load(records(spark, good=["1", "2"], bad=["3", "four"]), locations)

    assert (report.total_records, report.complete) == (2, False)
    assert values(ReviewTable(spark, locations.table).read(), "id") == [
        "good1",
        "good2",
    ]
    (marker,) = markers(locations)
    assert (marker["files"], marker["total_records"]) == (
        [f"{locations.processed}/good"],
        2,
    )
    assert values(
        Quarantine(spark, locations.quarantine).files.read(), "file_name", "reason"
    ) == [("bad", "invalid_rows: 1, the first in line 2")]


@pytest.mark.parametrize(("failures", "loads"), [(2, True), (3, False)])
def test_upsert_is_attempted_up_to_three_times(spark, locations, failures, loads):
    side_effects = [OSError("storage is away")] * failures + [1]
    with mock.patch.object(ReviewTable, "upsert", side_effect=side_effects) as upsert:
        report = load(records(spark, good=["1"]), locations, NO_DELAY_RETRY)

    assert upsert.call_count == 3
    assert report.complete == bool(markers(locations)) == loads


def test_default_retry_delay_is_three_seconds():
    with mock.patch("time.sleep") as sleep:
        assert (
            RetryPolicy().run(lambda: 1 / 0, "Dividing").startswith("ZeroDivisionError")
        )
    assert sleep.call_args_list == [mock.call(3.0)] * 2


def test_batch_failure_is_isolated_to_its_file(spark, locations, tmp_path):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def sink(file_name, batch_no, payload):
        log_path = Path(call_log_dir, f"{file_name}-{batch_no}")
        with log_path.open("a") as file:
            file.write("x")
        if file_name == "refused" or (
            file_name == "flaky" and log_path.read_text() != "xxx"
        ):
            raise ConnectionError("no answer")

    processed_df = records(
        spark, fine=["1"] * 501, flaky=["2"], refused=["3"], invalid=["x"]
    )
    report, batches_df = publish(processed_df, sink, locations, NO_DELAY_RETRY)

    assert values(report.files.where("loaded"), "file_name") == ["fine", "flaky"]
    assert values(batches_df.where("error IS NULL"), "records") == [1, 1, 500]
    attempts = {path.name: len(path.read_text()) for path in call_log_dir.iterdir()}
    assert attempts == {"fine-1": 1, "fine-2": 1, "flaky-1": 3, "refused-1": 3}
    assert [marker["total_records"] for marker in markers(locations)] == [502]


def test_send_batches_uses_bounded_memory_per_task(spark):
    payload_bytes, num_batches = 500_000, 160

    def sink(_, batch_no, payload):
        # Start tracing after warm-up so worker imports don't count toward peak memory.
        if batch_no == 20:
            tracemalloc.start()
        if batch_no == num_batches:
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if not 0 < peak // len(payload) < 16:
                raise MemoryError(f"{peak} bytes were held")

    batches_df = spark.range(1, num_batches + 1, numPartitions=1).selectExpr(
        "'a' AS file_name",
        "int(id) AS batch_no",
        f"repeat(string(id % 10), {payload_bytes}) AS payload",
    )
    original_conf = spark.conf.getAll
    sent_df, _ = send_batches(batches_df, sink, RetryPolicy(attempts=1))
    assert [row.error for row in sent_df.select("error").collect()] == [
        None
    ] * num_batches
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("every_version", "loaded"), [(False, ["c"]), (True, ["a", "c"])]
)
def test_file_is_marked_loaded_only_if_all_ids_are_delivered(
    spark, locations, every_version, loaded
):
    def sink(file_name, *_):
        if file_name == "b":
            raise ConnectionError("no answer")

    processed_df = records(spark, a=["1"], b=["2"], c=["3"]).replace("b1", "a1", "id")
    report, _ = publish(processed_df, sink, locations, NO_DELAY_RETRY, every_version)

    assert values(report.files.where("loaded"), "file_name") == loaded
    assert markers(locations)[0]["files"] == [
        f"{locations.processed}/{name}" for name in loaded
    ]


@pytest.mark.parametrize("files_per_page", [100, 1000])
def test_every_marker_page_includes_run_metadata(
    spark, locations, monkeypatch, files_per_page
):
    monkeypatch.setattr(marker_rules, "FILES_PER_PAGE", files_per_page)
    processed_df = records(spark, **{f"file{i}": ["1", "2"] for i in range(250)})
    load(processed_df, locations)

    pages = markers(locations)
    assert (len(pages) > 1) == (files_per_page < 250)
    assert [page["page"] for page in pages] == list(range(1, len(pages) + 1))
    assert {(p["run_id"], p["total_records"], p["pages"]) for p in pages} == {
        (pages[0]["run_id"], 500, len(pages))
    }
    assert sum(len(page["files"]) for page in pages) == 250
    reconciled_df = marker_rules.reconcile_markers(
        MarkerFolder(spark, locations.markers).read(), processed_df
    )
    assert set(values(reconciled_df, "status")) == {"ok"}


def test_marker_with_trailing_text_is_unreadable(spark):
    # Synthetic markers: every suffix except whitespace makes the JSON malformed.
    suffixes = [
        " \n",
        ',"x":1',
        ',"whole":true}',
        "]",
        "}",
        ",",
        " {}",
        ',{"files":["b"]}',
    ]
    rows = [
        (marker_id, '{"files":["a"]}' + suffix)
        for marker_id, suffix in enumerate(suffixes)
    ]
    files_df = marker_rules.marker_files(
        create_local_df(spark, RUN_MARKER_SCHEMA, rows)
    )
    assert values(files_df.where("readable"), "marker_id") == [0]


def test_positions_are_contiguous_across_blocks_and_gaps(spark):
    lines_by_file = {"a": [-4, 1, 2, 3, 4, 50, 51, 1000], "b": [7]}
    rows = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    lines_df = create_local_df(
        spark, {"file_name": "string", "line_no": "bigint"}, rows[::-1]
    )

    assert values(with_position(lines_df, lines_per_block=3)) == [
        (name, line, pos)
        for name, lines in lines_by_file.items()
        for pos, line in enumerate(lines)
    ]


@pytest.mark.parametrize("source", ["sf0.1", "awkward"])
def test_upsert_batches_contain_valid_files_in_line_order(
    spark, data, tmp_path, source
):
    folder = (
        write_edge_case_snapshot(tmp_path) if source == "awkward" else data / source
    )
    absent_columns = {
        (row["file_name"], row["line_no"]): row["absent_columns"]
        for row in pq.read_table(folder / "processed_reviews.parquet").to_pylist()
    }

    def to_json_record(row):
        row = with_iso_dates(row)
        return {
            c: row[c]
            for c in REVIEW_SCHEMA
            if c not in absent_columns[row["file_name"], row["line_no"]]
        }

    prepared_rows = run_reference_sql("prepare_table_rows", folder).to_pylist()
    prepared_rows.sort(key=itemgetter("file_name", "line_no"))
    expected = []
    for name, file_rows in groupby(prepared_rows, key=itemgetter("file_name")):
        rows = list(file_rows)
        offsets = (
            range(0, len(rows), 500) if all(row["is_valid"] for row in rows) else []
        )
        for batch_no, batch in enumerate(
            (rows[offset : offset + 500] for offset in offsets), 1
        ):
            batch_metadata = (len(batch), batch[0]["line_no"], batch[-1]["line_no"])
            expected.append(
                (name, batch_no, *batch_metadata, [*map(to_json_record, batch)])
            )

    batches = values(export_upsert_batches(spark, str(folder)))
    assert [(*batch, json.loads(payload)) for *batch, payload in batches] == expected
