"""Test that queries with no SQL equivalent cover every document and don't leak held-out data."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from tests.llm.corpus import to_multiset, tokenize_lowercase
from tests.support import assert_same_rows


def in_fold(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def rewrite_table(source_dir, target_dir, table_name: str, transform_row) -> None:
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    transformed = pa.Table.from_pylist(
        list(map(transform_row, table.to_pylist())), table.schema
    )
    pq.write_table(transformed, target_dir / f"{table_name}.parquet")


@pytest.mark.parametrize(
    ("query", "column", "of_text"),
    [
        (queries.repeated_passages, "n_bytes", lambda text: len(text.encode())),
        (queries.source_mix, "size", lambda text: len(tokenize_lowercase(text))),
        (queries.encoded_documents, "round_trip", lambda text: True),
        (queries.deduplicated_lines, "n_lines", lambda text: len(text.split("\n"))),
    ],
)
def test_returns_one_row_per_document(spark, data, query, column, of_text):
    docs = pq.read_table(data / "sf0.001" / "documents.parquet").to_pylist()
    actual = to_multiset(query(spark, str(data / "sf0.001")), "doc_id", column)
    assert actual == {(row["doc_id"], of_text(row["text"])): 1 for row in docs}


def test_held_out_labels_do_not_affect_toxicity_scores(spark, data, tmp_path):
    def flip_held_out_label(row: dict) -> dict:
        return row | {"toxic": row["toxic"] ^ in_fold(row["doc_id"], 1, 3)}

    data_dir = data / "sf0.001"
    shutil.copy(data_dir / "documents.parquet", tmp_path)
    rewrite_table(data_dir, tmp_path, "labels", flip_held_out_label)
    scores_df = queries.toxicity_scores(spark, str(data_dir))
    assert all(
        held_out == in_fold(i, 1, 3)
        for i, held_out in to_multiset(scores_df, "doc_id", "held_out")
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


def test_held_out_texts_do_not_affect_training_set_language_scores(
    spark, data, tmp_path
):
    def nullify_held_out_text(row: dict) -> dict:
        return row | {"text": None} if in_fold(row["doc_id"], 2, 7) else row

    rewrite_table(data / "sf0.001", tmp_path, "documents", nullify_held_out_text)
    baseline_df, nullified_df = (
        queries.language_scores(spark, str(path))
        for path in (data / "sf0.001", tmp_path)
    )
    assert set(to_multiset(nullified_df.where("held_out"), "n_tokens")) == {(1,)}
    assert_same_rows(
        nullified_df.where("NOT held_out"), baseline_df.where("NOT held_out")
    )
