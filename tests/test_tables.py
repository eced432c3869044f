"""Tests that commits are atomic and idempotent, and that upserts rewrite only affected data."""

import shutil
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.functions import col

from starsift.errors import STORAGE_ERRORS, ConcurrentCommitError
from starsift.operators import joins
from starsift.operators.transform import rescore
from starsift.plans import maintenance
from starsift.schemas import REVIEW_SCHEMA, create_local_df
from starsift.sources import tables
from starsift.sources.review_table import ReviewTable
from starsift.sources.storage import Folder
from starsift.sources.tables import Table, Transaction
from starsift.streaming.counters import CounterTable
from tests.support import frame, values, write_rows

COUNTS_SCHEMA = {"name": "string", "count": "bigint"}
CHANGE_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "absent_columns": "array<string>",
    **REVIEW_SCHEMA,
}
MARCH = datetime(2024, 3, 31, 23, 59)
APRIL = datetime(2024, 4, 1)


def counts(spark, **counts_by_name):
    return create_local_df(spark, COUNTS_SCHEMA, list(counts_by_name.items()))


def create_change_df(spark, file_name, absent_columns=(), **overrides):
    row = {
        "file_name": file_name,
        "line_no": 1,
        "absent_columns": list(absent_columns),
        "id": "a",
    }
    return frame(spark, CHANGE_SCHEMA, [row | overrides])


def test_append_is_idempotent_per_transaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    for writer, token in [("w", "1"), ("other", "1"), ("w", "1"), ("w", "2")]:
        table.append(counts(spark, a=1), Transaction(writer, token))
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(counts(spark, a=1))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "'b' AS name", "if(id = 7, raise_error('lost'), id) AS count"
    )
    with pytest.raises(STORAGE_ERRORS):
        table.overwrite(failing_df)
    assert values(table.read()) == [("a", 1)]


def test_reads_use_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(counts(spark, a=1))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("count", col("count") + 1))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("a", 2)])


def test_empty_append_creates_no_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    assert table.append(counts(spark)) == 0
    assert (table.head().number, table.read().count()) == (0, 0)


def test_adopt_raises_if_table_has_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    table.append(counts(spark, a=1))
    with pytest.raises(ConcurrentCommitError):
        table.adopt(str(tmp_path / "other"))


def test_head_resolves_without_listing_when_pointer_is_stale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLDERS_PER_COMMIT", 2)
    for method_name in ("listing", "names", "subfolders"):
        monkeypatch.delattr(Folder, method_name)
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    for i in range(5):
        table.append(counts(spark, a=i))
    shutil.copy(
        tmp_path / "_commits/000000000004.json", tmp_path / "_commits/latest.json"
    )

    assert (table.head().number, len(table.head().folders)) == (5, 1)
    assert values(table.read(), "count") == [0, 1, 2, 3, 4]


def test_counter_updates_accumulate_and_rewrite_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 16)
    table = CounterTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.add(counts(spark, n0=1))
    table.add(counts(spark, **{f"n{i}": 1 for i in range(1, 100)}))
    for i in range(3):
        old_folders = table.head().folders
        table.add(counts(spark, n0=1, **{f"n{i + 1}": 10}))
        assert (
            len(old_folders) == 8
            and 1 <= len(set(old_folders) - set(table.head().folders)) <= 2
        )

    expected = [("n0", 4), *((f"n{i}", 11) for i in range(1, 4))]
    for folder in table.unused_folders():
        shutil.rmtree(folder.removeprefix("file://"))
    assert values(table.read().where("count > 1")) == expected
    assert table.read().count() == table.head().rows == 100


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_upsert_preserves_absent_columns_without_merge_on_read(
    spark, tmp_path, monkeypatch, capsys, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_keys)
    existing_rows = [
        {"id": "a", "country": "Old", "rating": 1, "review_text": "old"},
        {"id": "b"},
    ]
    write_rows(tmp_path / "stored.parquet", REVIEW_SCHEMA, existing_rows)
    table = ReviewTable(spark, str(tmp_path / "table"))
    table.adopt(str(tmp_path / "stored.parquet"))

    table.upsert(
        create_change_df(spark, "2.csv", ["country", "rating"], review_text="newest"),
        "load",
    )
    table.upsert(
        create_change_df(spark, "1.csv", ["country"], rating=3, review_text="late"),
        "load",
    )

    assert values(table.read(), "id", "country", "rating", "review_text") == [
        ("a", "Old", 3, "newest"),
        ("b", None, None, None),
    ]
    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_row_versions_survive_compaction_and_later_load_overrides_them(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    table.upsert(create_change_df(spark, "2.csv", review_text="greater name"), "first")
    table.compact()
    table.upsert(create_change_df(spark, "1.csv", review_text="lesser name"), "first")
    assert values(table.read(), "review_text") == ["greater name"]
    table.upsert(create_change_df(spark, "0.csv", review_text="later load"), "second")
    assert values(table.read(), "review_text") == ["later load"]
    table.upsert(
        create_change_df(spark, "3.csv", review_text="first load goes on"), "first"
    )
    assert values(table.read(), "review_text") == ["first load goes on"]


def test_rescore_does_not_overwrite_concurrent_load(spark, locations, lookups):
    table = ReviewTable(spark, locations.table)
    table.replace(frame(spark, REVIEW_SCHEMA, [{"id": "old", "full_review": "great"}]))

    def load_and_rescore(*args):
        table.upsert(create_change_df(spark, "1.csv", full_review="awful"), "load")
        return rescore(*args)

    with mock.patch.object(maintenance, "rescore", load_and_rescore):
        with pytest.raises(ConcurrentCommitError):
            maintenance.rescore_table(spark, locations, lookups)
    assert values(table.read(), "id") == ["a", "old"]


def test_read_by_month_prunes_other_partitions(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    dates = {"a": MARCH, "b": MARCH, "c": APRIL, "d": None}
    table.replace(
        frame(
            spark,
            REVIEW_SCHEMA,
            [{"id": i, "review_date": d} for i, d in dates.items()],
        )
    )
    table.upsert(create_change_df(spark, "1.csv", review_date=APRIL), "load")
    assert values(table.read("2024-03"), "id") == ["b"]
    assert len(list(tmp_path.glob("*/review_month=undated"))) == 1

    # Corrupt the March partition to verify that reading April does not scan it.
    march_files = list(tmp_path.glob("*/review_month=2024-03/*/*.parquet"))
    assert march_files
    for file in march_files:
        file.write_bytes(b"not parquet")
    assert values(table.read("2024-04"), "id") == ["a", "c"]
