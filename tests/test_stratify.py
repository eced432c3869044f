"""Tests that splits and folds have exact per-class sizes, regardless of row order or partitioning."""

from collections import Counter

import pytest
from starsift.queries import features
from tests.support import assert_same_rows, run_reference_sql, values


def create_labeled_df(spark, num_negatives, num_positives):
    df = spark.range(num_negatives + num_positives)
    return df.selectExpr("string(id) AS id", f"int(id >= {num_negatives}) AS target")


def count_split_sizes(strata, num_folds):
    count_rows = strata.rows.groupBy("target", "fold").count().collect()
    counts = Counter({(target, fold): count for target, fold, count in count_rows})
    return {
        target: [counts[target, fold] for fold in range(num_folds)] for target in (0, 1)
    }


def test_splits_and_folds_cover_all_curated_reviews_and_preserve_class_balance(
    spark, data
):
    folder = data / "sf0.01"
    curated = run_reference_sql("curate_training_set", folder).select(["id", "target"])
    split_df = features.stratified_split(spark, str(folder))
    folds_df = features.stratified_folds(spark, str(folder))

    assert_same_rows(split_df.drop("subset"), curated)
    assert_same_rows(folds_df.drop("fold"), curated)
    counts = Counter(
        values(split_df, "target", "subset") + values(folds_df, "target", "fold")
    )
    for target, class_size in Counter(curated["target"].to_pylist()).items():
        assert all(
            abs(counts[target, split] - class_size / 5) < 1
            for split in ("test", *range(5))
        )
