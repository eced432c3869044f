"""Approximate aggregations with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.countries import resolve_countries
from starsift.operators.scoring import build_review_corpus
from starsift.operators.sketches import (
    estimate_distinct_authors,
    find_frequent_terms,
    estimate_polarity_quantiles,
    estimate_vocabulary_size,
)
from starsift.operators.terms import Corpus
from starsift.sources.snapshot import Snapshot


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct display name and profile counts in raw records, by country and overall."""
    snapshot = Snapshot(spark, folder)
    records = resolve_countries(
        snapshot.table("raw_reviews"), snapshot.table("country_codes")
    )
    return estimate_distinct_authors(records)


def approx_polarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate stored polarity quantiles per star rating, to help evaluate the thresholds."""
    return estimate_polarity_quantiles(Snapshot(spark, folder).table("stored_reviews"))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent terms in the review table as vocabulary candidates."""
    return find_frequent_terms(_build_review_corpus(Snapshot(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct unigrams, bigrams and trigrams in the review table."""
    return estimate_vocabulary_size(_build_review_corpus(Snapshot(spark, folder)))


def _build_review_corpus(snapshot: Snapshot) -> Corpus:
    return build_review_corpus(
        snapshot.spread_table("stored_reviews", "id"), snapshot.stop_words
    )
