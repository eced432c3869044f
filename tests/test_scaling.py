"""Tests for query plan properties that let jobs scale to large and skewed data."""

import re
from unittest import mock

import pytest

from starsift import queries
from starsift.operators import curation
from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.scratch import get_checkpoint_root
from starsift.sources.storage import resolve_folder
from tests.support import Stop, frame, values


@pytest.fixture
def plan_of(spark, data, capsys):
    def explain(name: str) -> str:
        result_df = queries.discover_queries()[name](spark, str(data / "sf0.001"))
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(
        r"Arguments: (\w+artition\w*(?:\(.*\))?), [A-Z_]+, \[plan_id", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "assign_review_ids",
        "resolve_countries",
        "polarity_special_phrases",
        "prepare_table_rows",
        "review_term_counts",
        "tfidf_weights",
        "stratified_folds",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not find_shuffles(plan)
    assert "BatchEvalPython" not in plan


def test_deduplicates_before_each_shuffle_and_scores_texts_once(plan_of):
    plan = plan_of("country_sentiment")
    assert len(find_shuffles(plan)) == 4
    assert plan.count("row_number(), 1, Partial") == 3
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "struct<rating:int,polarity_score:double>" in plan_of(
        "training_class_balance"
    )
    plan = plan_of("transform_counts_by_file")
    assert "PushedFilters: [IsNotNull(review_title), IsNotNull(review_text)" in plan
    assert not re.search("profile_link|country|date_of_experience", plan)


@pytest.mark.parametrize("limit", [0, 1, 7, 40])
def test_training_sample_is_exact_after_id_prefix_pruning(spark, monkeypatch, limit):
    monkeypatch.setattr(curation, "MAX_CANDIDATES", 1)
    ids = ["", "0", "é", *(f"000000{i:x}" for i in range(300))]
    sample_df = curation.sample_training_reviews(
        frame(spark, REVIEW_SCHEMA, [{"id": i} for i in ids]), limit
    )
    assert values(sample_df, "id") == sorted(ids)[:limit]


def test_cluster_requires_configured_checkpoint_dir():
    context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            mock.Mock(sparkContext=context, conf={"spark.checkpoint.dir": "/x"})
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock.Mock(sparkContext=context, conf={}))


def test_partial_file_from_failed_task_is_not_listed(spark, tmp_path):
    folder = resolve_folder(spark, str(tmp_path))
    with pytest.raises(Stop), folder.create("a.csv") as file:
        file.write(b"half")
        raise Stop
    assert folder.names() == []
