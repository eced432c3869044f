"""Queries for the full raw record transformation and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import full_review
from starsift.operators import countries
from starsift.operators.transform import (
    deduplicate_records,
    counts_by_file,
    is_complete,
    parse_fields,
    score_records,
)
from starsift.plans.transform import transform_records
from starsift.sources.snapshot import Snapshot


def transform_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate, score, label and assign ids to each file's records, then write them."""
    snapshot = Snapshot(spark, folder)
    output_path = snapshot.workspace.child("processed_reviews")
    return transform_records(
        snapshot.table("raw_reviews"), snapshot.lookups, output_path
    )


def transform_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per file, the records dropped at each transform step and the rest by sentiment."""
    snapshot = Snapshot(spark, folder)
    return counts_by_file(snapshot.table("raw_reviews"), snapshot.lexicon)


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, text and full review of complete records, with whitespace normalised."""
    cleaned_df = parse_fields(_read_raw_reviews(spark, folder).where(is_complete()))
    full_text = full_review().alias("full_review")
    return cleaned_df.select("row_id", "review_title", "review_text", full_text)


def resolve_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each record's country name, using the default for missing or unknown codes."""
    country_codes = Snapshot(spark, folder).table("country_codes")
    resolved_df = countries.resolve_countries(
        _read_raw_reviews(spark, folder), country_codes
    )
    return resolved_df.select("row_id", "country", "is_known")


def parse_ratings_and_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first number from each record's rating and review count, defaulting to 0."""
    return parse_fields(_read_raw_reviews(spark, folder)).select(
        "row_id", "rating", "review_count"
    )


def parse_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both dates to UTC, defaulting a missing date of experience to the review date."""
    parsed_df = parse_fields(_read_raw_reviews(spark, folder))
    return parsed_df.select("row_id", "review_date", "date_of_experience")


def dedup_reviews_in_file(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reviews within each file, keeping the first record and counting the copies."""
    return deduplicate_records(_read_raw_reviews(spark, folder)).select(
        "row_id", "file_name", "reviewer_name", "review_date", "review_title", "copies"
    )


def assign_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review id of each complete record, which is used as the upsert key."""
    return parse_fields(_read_raw_reviews(spark, folder).where(is_complete())).select(
        "row_id", "id"
    )


def polarity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Score polarity using the capitalisation, booster, negation, 'but' and punctuation rules."""
    return _score_polarity(Snapshot(spark, folder), special_phrases=False)


def polarity_special_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Score polarity with additional rules for idioms, 'least', 'never so' and 'kind of'."""
    return _score_polarity(Snapshot(spark, folder), special_phrases=True)


def _read_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("raw_reviews")


def _score_polarity(snapshot: Snapshot, special_phrases: bool) -> DataFrame:
    records = snapshot.spread_table("raw_reviews", "row_id")
    scored_df = score_records(records, snapshot.lexicon, special_phrases)
    return scored_df.select("row_id", "polarity_score")
