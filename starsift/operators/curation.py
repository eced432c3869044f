"""Sample and label reviews for training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, substring, try_divide, when

from starsift.functions.labels import training_target
from starsift.functions.text import null_to_empty

EXTRACT_ROWS = 50_000

# The task that selects the sample gets at most this many rows, or twice the sample size if larger.
MAX_CANDIDATES = 1_000_000
_DIGITS_BY_PASS = range(3, 64, 3)


def sample_training_reviews(
    reviews: DataFrame, limit: int = EXTRACT_ROWS, *extra_columns: str
) -> DataFrame:
    """Return the training columns of the `limit` reviews with the smallest ids.

    Ids are hashes, so the sample is unbiased and deterministic. A plain sort and limit would send
    `limit` full reviews from every task to a single task, so a histogram of id prefixes is used
    first to prune reviews that can't be in the sample.
    """
    columns = ("id", "full_review", "rating", "polarity_score", "sentiment_label")
    candidates = reviews.select(*columns, *extra_columns)
    candidate_count = candidates.count()
    for prefix_length in _DIGITS_BY_PASS:
        if candidate_count <= max(MAX_CANDIDATES, 2 * limit):
            break
        id_prefix = substring("id", 1, prefix_length)
        histogram = (
            candidates.groupBy(id_prefix.alias("leading"))
            .count()
            .orderBy("leading")
            .take(limit)
        )
        candidate_count, cutoff_prefix = 0, ""
        for cutoff_prefix, row_count in histogram:
            candidate_count += row_count
            if candidate_count >= limit:
                break
        candidates = candidates.where(id_prefix <= cutoff_prefix)
    return candidates.orderBy("id").limit(limit)


def with_target(reviews: DataFrame) -> DataFrame:
    """Add `target`: 1 or 0 where rating and polarity agree, otherwise null."""
    return reviews.withColumn("target", training_target("rating", "polarity_score"))


def select_labelled_reviews(reviews: DataFrame, *key: str) -> DataFrame:
    """Select the key, `full_review` and `target` of reviews whose rating and polarity agree."""
    labelled = with_target(reviews).where(isnotnull("target"))
    return labelled.select(
        *key, null_to_empty("full_review").alias("full_review"), "target"
    )


def class_balance(reviews: DataFrame) -> DataFrame:
    """Compute each class's row count and the weight that gives all classes equal total weight."""
    class_counts = (
        with_target(reviews).groupBy("target").agg(count("*").alias("class_rows"))
    )
    # The unpartitioned window covers at most three rows: two classes and the dropped reviews.
    global_window = Window.partitionBy()
    labelled_rows = F.sum(when(isnotnull("target"), col("class_rows"))).over(
        global_window
    )
    total_rows = F.sum("class_rows").over(global_window)
    return class_counts.select(
        "target",
        "class_rows",
        try_divide(
            labelled_rows, count("target").over(global_window) * col("class_rows")
        ).alias("class_weight"),
        total_rows.alias("total_rows"),
        labelled_rows.alias("kept_rows"),
        (total_rows - labelled_rows).alias("dropped_rows"),
    ).where(isnotnull("target"))
