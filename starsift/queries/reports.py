"""Sentiment and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.audits import profile_field_quality, find_id_collisions
from starsift.operators.countries import find_unmapped_codes
from starsift.operators.reports import (
    activity_by_name,
    lexicon_usage,
    monthly_trend,
    rating_agreement,
    sentiment_by_country,
)
from starsift.operators.table_rows import get_latest_table_rows
from starsift.operators.transform import transform_reviews
from starsift.sources.snapshot import Snapshot


def country_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive and negative reviews per country from the deduplicated raw records."""
    snapshot = Snapshot(spark, folder)
    reviews = transform_reviews(
        snapshot.table("raw_reviews"), snapshot.table("country_codes"), snapshot.lexicon
    )
    return sentiment_by_country(get_latest_table_rows(reviews))


def monthly_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of positive stored reviews by country and month, alongside prior months."""
    return monthly_trend(Snapshot(spark, folder).table("stored_reviews"))


def rating_polarity_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored reviews, and those kept for training, by star rating and polarity bucket."""
    return rating_agreement(Snapshot(spark, folder).table("stored_reviews"))


def lexicon_word_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each lexicon word's frequency and review ratings, to help find bad entries."""
    snapshot = Snapshot(spark, folder)
    reviews = snapshot.spread_table("stored_reviews", "id")
    return lexicon_usage(reviews, snapshot.table("polarity_lexicon"))


def reviewer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise activity per display name, alongside its reported review count."""
    return activity_by_name(
        Snapshot(spark, folder).spread_table("raw_reviews", "row_id")
    )


def review_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids shared by different texts, where an upsert overwrites one review with another."""
    return find_id_collisions(
        Snapshot(spark, folder).spread_table("raw_reviews", "row_id")
    )


def raw_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing and unparseable values that defaults would hide, per file and field."""
    snapshot = Snapshot(spark, folder)
    return profile_field_quality(
        snapshot.table("raw_reviews"), snapshot.table("country_codes")
    )


def unmapped_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find country values missing from the lookup table, with where and when they appeared."""
    snapshot = Snapshot(spark, folder)
    return find_unmapped_codes(
        snapshot.table("raw_reviews"), snapshot.table("country_codes")
    )
