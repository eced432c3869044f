"""Transformation of raw export records into clean, labelled and keyed reviews.

A record has `file_name`, a `row_id` that increases in file order, and the raw text fields. It may
also have `absent_columns`, the optional fields missing from its file, and `extra_values`, which is
passed through unchanged. Files are processed independently, but no step partitions by file alone,
so large files don't cause skew. `special_phrases` enables the full polarity rule set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, when

from starsift.functions.arrays import null_if_absent
from starsift.functions.dates import parse_timestamp
from starsift.functions.keys import review_id
from starsift.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    sentiment_label,
    sentiment_text,
)
from starsift.functions.numbers import first_number_or_zero
from starsift.functions.text import clean_text, full_review, null_to_empty
from starsift.operators.countries import resolve_countries
from starsift.operators.dedup import keep_first_with_count, keep_first
from starsift.operators.dictionary import Dictionary
from starsift.operators.polarity import with_polarity
from starsift.schemas import REVIEW_SCHEMA

RECORD_KEY = ("file_name", "row_id")

# Records that match on these raw fields are duplicates of the same review.
REVIEW_DEDUP_KEY = ("reviewer_name", "review_date", "review_text")


def is_complete() -> Column:
    """Check that a record's title and text are both non-null."""
    return isnotnull("review_title") & isnotnull("review_text")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first complete record per file and review, and add its number of `copies`."""
    return keep_first_with_count(
        records.where(is_complete()), ["file_name", *REVIEW_DEDUP_KEY], "row_id"
    )


def parse_fields(records: DataFrame) -> DataFrame:
    """Clean the title and text, parse numbers and dates, and add the review `id`.

    A null `date_of_experience` defaults to the review date; an unparseable one becomes null.
    """
    fields = {
        "review_title": clean_text("review_title"),
        "review_text": clean_text("review_text"),
        "rating": first_number_or_zero("rating"),
        "review_count": first_number_or_zero("review_count"),
        "review_date": parse_timestamp("review_date"),
        "date_of_experience": parse_timestamp(
            "coalesce(date_of_experience, review_date)"
        ),
    }
    parsed_records = _nullify_absent_columns(
        records.withColumns(fields), "rating", "review_count", "date_of_experience"
    )
    return parsed_records.withColumn("id", review_id())


def score_records(
    records: DataFrame, lexicon: Dictionary, special_phrases: bool = False
) -> DataFrame:
    """Add `polarity_score` and `sentiment_label` for the combined title and text."""
    scored_records = with_polarity(
        records, RECORD_KEY, full_review(), lexicon, special_phrases
    )
    return scored_records.withColumn(
        "sentiment_label", sentiment_label("polarity_score")
    )


def label_reviews(
    records: DataFrame, lexicon: Dictionary, special_phrases: bool = False
) -> DataFrame:
    """Deduplicate, parse and score each file's complete reviews, including neutral ones."""
    deduplicated = keep_first(
        records.where(is_complete()), ["file_name", *REVIEW_DEDUP_KEY], "row_id"
    )
    return score_records(parse_fields(deduplicated), lexicon, special_phrases)


def deduplicate_non_neutral_reviews(labelled_reviews: DataFrame) -> DataFrame:
    """Drop neutral reviews, then keep the first review per file and id."""
    non_neutral_reviews = labelled_reviews.where(col("sentiment_label") != NEUTRAL)
    return keep_first(non_neutral_reviews, ["file_name", "id"], "row_id")


def transform_reviews(
    records: DataFrame,
    countries: DataFrame,
    lexicon: Dictionary,
    special_phrases: bool = False,
) -> DataFrame:
    """Transform raw records into processed reviews, with one row per `file_name` and `id`."""
    deduplicated = deduplicate_non_neutral_reviews(
        label_reviews(records, lexicon, special_phrases)
    )
    # Add derived columns last to keep them out of the shuffles.
    reviews = _nullify_absent_columns(
        resolve_countries(deduplicated, countries), "country"
    ).withColumns(
        {
            "full_review": full_review(),
            "sentiment_text": sentiment_text("sentiment_label"),
        }
    )
    passthrough_columns = [
        name for name in ("absent_columns", "extra_values") if name in records.columns
    ]
    return reviews.select(*RECORD_KEY, *passthrough_columns, *REVIEW_SCHEMA)


def rescore(
    reviews: DataFrame, lexicon: Dictionary, special_phrases: bool = False
) -> DataFrame:
    """Recompute stored reviews' scores and labels and add `outcome`: kept, relabelled or removed."""
    new_label = sentiment_label("polarity_score")
    outcome = (
        when(new_label == NEUTRAL, "removed")
        .when(new_label == col("sentiment_label"), "kept")
        .otherwise("relabelled")
    )
    return (
        with_polarity(
            reviews, ["id"], null_to_empty("full_review"), lexicon, special_phrases
        )
        .withColumns({"outcome": outcome, "sentiment_label": new_label})
        .withColumn("sentiment_text", sentiment_text("sentiment_label"))
    )


def counts_by_file(records: DataFrame, lexicon: Dictionary) -> DataFrame:
    """Count each file's input rows, output rows and rows dropped at each transform step."""
    label = col("sentiment_label")
    review_counts = (
        label_reviews(records, lexicon)
        .groupBy("file_name", when(label != NEUTRAL, col("id")))
        .agg(
            count("*").alias("reviews"),
            min_by(label, "row_id").alias("sentiment_label"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.sum(when(label == NEUTRAL, col("reviews"))).alias("neutral"),
            count_if(label == POSITIVE).alias("positives"),
            count_if(label == NEGATIVE).alias("negatives"),
        )
    )
    input_counts = records.groupBy("file_name").agg(
        count("*").alias("rows_in"), count_if(~is_complete()).alias("incomplete")
    )
    return (
        input_counts.join(review_counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "rows_in",
            "incomplete",
            "rows_in - incomplete - reviews AS duplicates",
            "neutral",
            "reviews - neutral - positives - negatives AS same_id",
            "positives + negatives AS rows_out",
            "positives",
            "negatives",
        )
    )


def _nullify_absent_columns(reviews: DataFrame, *columns: str) -> DataFrame:
    """Replace default values with null in columns that are missing from the source file."""
    if "absent_columns" not in reviews.columns:
        return reviews
    return reviews.withColumns({name: null_if_absent(name) for name in columns})
