"""Backfill, rescoring and validation queries for the review table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.audits import find_rule_violations
from starsift.plans.maintenance import adopt_full_rules, backfill, rescore_table
from starsift.sources.review_table import ReviewTable
from starsift.sources.snapshot import Snapshot


def backfill_review_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild the review table from all raw records, partitioned by month, and return it."""
    snapshot = Snapshot(spark, snapshot_dir)
    locations = snapshot.restore()
    backfill(snapshot.table("raw_reviews"), locations, snapshot.lookups)
    return ReviewTable(spark, locations.table).read()


def adopt_full_polarity_rules(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild the table with idioms and all special rules, and return the affected reviews."""
    snapshot = Snapshot(spark, snapshot_dir)
    return adopt_full_rules(
        snapshot.table("raw_reviews"), snapshot.restore(), snapshot.lookups
    )


def rescore_stored_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rescore the table with the current lexicon; return each review's new label and outcome."""
    snapshot = Snapshot(spark, snapshot_dir)
    rescored_df = rescore_table(
        spark, snapshot.restore("stored_reviews"), snapshot.lookups
    )
    return rescored_df.select(
        "id", "polarity_score", "sentiment_label", "sentiment_text", "outcome"
    )


def validate_stored_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per stored review and violated validation rule."""
    snapshot = Snapshot(spark, snapshot_dir)
    return find_rule_violations(
        snapshot.table("stored_reviews"), snapshot.table("country_codes")
    )
