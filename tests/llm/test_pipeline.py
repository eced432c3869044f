"""Tests for each corpus pipeline stage, using synthetic documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from starsift.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    documents,
    edited,
    build_edge_case_rows,
    generate_text,
)

CLEAN_ROWS = [(i, generate_text(i, 150), f"source{i % 4}") for i in range(120)]
# Synthetic text with injected insults.
TOXIC_ROWS = [
    (i, f"{generate_text(i, 70)} blockhead {generate_text(-i, 70)} dimwit", "source0")
    for i in range(200, 230)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1], "source1"),
    (301, CLEAN_ROWS[1][1].replace(" ", "\t"), None),
]
NEAR_DUPLICATE_ROWS = [
    (400 + i, edited(CLEAN_ROWS[2][1], i, 1), "source2") for i in range(5)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + DUPLICATE_ROWS
        + NEAR_DUPLICATE_ROWS
        + build_edge_case_rows(3000)
    )
    documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_stage_outputs_and_end_to_end_run(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs_df.dtypes
    ids_by_stage = [Counter(row.doc_id for row in docs_df.collect())]
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(run_stage(spark, docs_df, folder), stage_name)
        ids_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))

    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = ids_by_stage
    assert raw - non_toxic == Counter(row[0] for row in TOXIC_ROWS)
    assert non_toxic - exact_deduped == Counter([300, 301, 9001, 9002, 9004, None])
    assert exact_deduped - near_deduped == Counter(
        row[0] for row in NEAR_DUPLICATE_ROWS
    )
    assert set(mixed) < set(near_deduped) - {9003} and 1 < max(mixed.values()) <= 3
    assert encoded == mixed and set(to_multiset(docs_df, "round_trip")) == {(True,)}
    end_to_end_df = corpus_pipeline.run(spark, folder)
    assert to_multiset(end_to_end_df, "doc_id", "n_tokens") == to_multiset(
        docs_df, "doc_id", "n_tokens"
    )


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, apply):
    assert apply(spark, documents(spark, []), folder).collect() == []
