"""Tests that processed files are plain CSV and round-trip through starsift and external readers."""

from unittest import mock

import pytest

from starsift.errors import ExportMismatchError
from starsift.operators.csv_export import file_layouts
from starsift.plans.export import export_csv
from starsift.plans.load import load, read_unloaded_records
from starsift.schemas import PROCESSED_REVIEW_SCHEMA, REVIEW_SCHEMA
from starsift.sources.processed import MANIFEST_FILE, ProcessedFolder
from tests.exports import markers, read_output_parts
from tests.support import Stop, assert_same_rows, frame, values

TEXTS = [
    'back\\slash "quote"',
    "two\r\nlines\n",
    "süß 😀",
    "None",
    " ",
    None,
    ",",
    "\r",
]


def build_processed_rows(
    file_name: str, absent_columns: tuple[str, ...] = ()
) -> list[dict]:
    base_row = {
        "file_name": file_name,
        "absent_columns": list(absent_columns),
        "rating": "5",
    }
    numbered_texts = enumerate(TEXTS, 1)
    return [
        base_row | {"line_no": n, "id": f"id{n}", "review_text": text}
        for n, text in numbered_texts
    ]


def test_export_writes_quoted_part_files_in_line_order(spark, tmp_path):
    export_csv(
        frame(
            spark,
            PROCESSED_REVIEW_SCHEMA,
            build_processed_rows("a.csv", ("country",))[::-1],
        ),
        str(tmp_path),
    )

    (records,) = read_output_parts(tmp_path / "a.csv")
    assert [path.name for path in tmp_path.iterdir()] == ["a.csv"]
    assert list(records[0]) == [name for name in REVIEW_SCHEMA if name != "country"]
    assert [record["review_text"] for record in records] == [
        text or "" for text in TEXTS
    ]


def test_single_and_multipart_outputs_share_layout_and_round_trip(spark, tmp_path):
    df = frame(
        spark,
        PROCESSED_REVIEW_SCHEMA,
        build_processed_rows("large.csv") + build_processed_rows("small.csv")[:3],
    )
    folder = ProcessedFolder(spark, str(tmp_path), lines_per_part=3)
    for _ in range(2):
        folder.write(df, file_layouts(df))

    assert [len(part) for part in read_output_parts(tmp_path / "large.csv")] == [
        3,
        3,
        2,
    ]
    assert [len(part) for part in read_output_parts(tmp_path / "small.csv")] == [3]
    assert values(folder.names(), "file_name") == ["large.csv", "small.csv"]
    assert_same_rows(
        folder.read().drop("absent_columns", "read_error"), df.drop("absent_columns")
    )


def test_overwrite_with_fewer_rows_is_atomic(spark, tmp_path):
    original_df = frame(spark, PROCESSED_REVIEW_SCHEMA, build_processed_rows("a.csv"))
    replacement_df = frame(
        spark,
        PROCESSED_REVIEW_SCHEMA,
        build_processed_rows("a.csv")[1:5] + build_processed_rows("b.csv")[:1],
    )
    folder = ProcessedFolder(spark, str(tmp_path), lines_per_part=3)
    folder.write(original_df, file_layouts(original_df))

    def crash_before_manifest_write(manifests_df, _):
        manifests_df.collect()
        raise Stop

    with mock.patch(
        "starsift.sources.processed.write_files", crash_before_manifest_write
    ):
        with pytest.raises(Stop):
            folder.write(replacement_df, file_layouts(replacement_df))
    assert values(folder.read(), "file_name", "id") == values(
        original_df, "file_name", "id"
    )

    folder.write(replacement_df, file_layouts(replacement_df))
    rewritten_df = folder.read().where("file_name = 'a.csv'")
    assert values(rewritten_df, "line_no", "id") == [
        (n, f"id{n + 1}") for n in range(1, 5)
    ]


def test_empty_and_corrupt_outputs_fail_and_leave_run_incomplete(
    spark, locations, tmp_path
):
    names = ("sound.csv", "cut.csv", "lost.csv", "unlisted.csv")
    rows = [row for name in names for row in build_processed_rows(name)]
    export_csv(frame(spark, PROCESSED_REVIEW_SCHEMA, rows), locations.processed)
    # Simulate a truncated part, a missing part, a malformed manifest and an empty file.
    (truncated_part,), (missing_part,) = (
        tmp_path.glob(f"processed/{name}/*.csv") for name in names[1:3]
    )
    truncated_part.write_bytes(truncated_part.read_bytes().splitlines(keepends=True)[0])
    missing_part.unlink()
    (tmp_path / "processed/unlisted.csv" / MANIFEST_FILE).write_text("[{")
    (tmp_path / "processed/empty.csv").touch()

    report = load(read_unloaded_records(spark, locations), locations)

    assert (report.loaded_files, report.failed_files, report.complete) == (1, 4, False)
    reasons = values(report.files.where("NOT loaded"), "reason")
    assert all(reason.startswith("unreadable") for reason in reasons)
    assert markers(locations)[0]["files"] == [f"{locations.processed}/sound.csv"]


def test_files_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        '"Review Text","Rating","id"\n"fine","4","a"\n"cut'
    )
    (tmp_path / "new.csv").write_text("id,extra,review_text\nb,1,poor\nc,1,too,long\n")

    df = ProcessedFolder(spark, str(tmp_path)).read()

    assert values(df, "file_name", "line_no", "id", "review_text", "rating") == [
        ("new.csv", 1, "b", "poor", None),
        ("new.csv", 2, None, None, None),
        ("old.csv", 1, "a", "fine", "4"),
        ("old.csv", 2, None, None, None),
    ]
    assert values(df.where("array_contains(absent_columns, 'rating')"), "id") == [
        None,
        "b",
    ]


def test_export_raises_on_round_trip_mismatch(spark, tmp_path, monkeypatch):
    original_write = ProcessedFolder.write
    monkeypatch.setattr(
        ProcessedFolder,
        "write",
        lambda self, df, layouts: original_write(self, df.limit(3), layouts),
    )
    with pytest.raises(ExportMismatchError, match="a.csv"):
        export_csv(
            frame(spark, PROCESSED_REVIEW_SCHEMA, build_processed_rows("a.csv")),
            str(tmp_path),
        )
