"""Jobs that rewrite the whole review table. Readers see the old version until the commit."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit

from starsift.locations import Locations
from starsift.operators.table_rows import (
    exceeds_table_types,
    get_latest_table_rows,
    find_scoring_differences,
)
from starsift.operators.transform import rescore
from starsift.parallel import run_concurrently
from starsift.sources.lookups import Lookups
from starsift.sources.quarantine import Quarantine
from starsift.sources.review_table import ReviewTable
from starsift.sources.scratch import Staged, stage

log = logging.getLogger(__name__)


def backfill(records: DataFrame, locations: Locations, lookups: Lookups) -> int:
    """Rebuild the table from raw records only and return its row count.

    Each review is taken from the latest file that contains it. Reviews with values that overflow
    the table's numeric types are quarantined individually.
    """
    return _rebuild_table(_transform_and_stage(records, lookups), locations)


def adopt_full_rules(
    records: DataFrame, locations: Locations, lookups: Lookups
) -> DataFrame:
    """Backfill with the full polarity rules and return the differences from the basic rules."""
    staged = _transform_and_stage(records, replace(lookups, full_rules=True))
    _rebuild_table(staged, locations)
    return find_scoring_differences(
        replace(lookups, full_rules=False).transform(records), staged.rows
    )


def rescore_table(
    spark: SparkSession, locations: Locations, lookups: Lookups
) -> DataFrame:
    """Rescore and relabel all stored reviews, dropping those that have become neutral.

    Returns every review, including dropped ones, with its new values and `outcome`. If a load
    commits concurrently, raises `ConcurrentCommitError` and preserves that load's changes.
    """
    table = ReviewTable(spark, locations.table)
    version = table.head()
    outcome_counts = {
        o: count_if(col("outcome") == o) for o in ("kept", "relabelled", "removed")
    }
    rescored_df = rescore(table.read_at(version), lookups.lexicon, lookups.full_rules)
    rescored_df, totals = stage(rescored_df, "rescored", **outcome_counts)
    table.replace(rescored_df.where("outcome != 'removed'"), read=version)
    log.info("Rescored: %s", totals)
    return rescored_df


def _transform_and_stage(records: DataFrame, lookups: Lookups) -> Staged:
    return stage(
        lookups.transform(records), "reviews", oversize=count_if(exceeds_table_types())
    )


def _rebuild_table(staged: Staged, locations: Locations) -> int:
    reviews, totals = staged
    spark = reviews.sparkSession

    def replace_table() -> int:
        return ReviewTable(spark, locations.table).replace(
            get_latest_table_rows(reviews)
        )

    def quarantine_overflow_rows() -> None:
        quarantine_columns = {
            "line_no": col("row_id"),
            "absent_columns": array(),
            "reason": lit("a rating or review count is too large for the table"),
        }
        if totals["oversize"]:
            overflow_df = reviews.where(exceeds_table_types()).withColumns(
                quarantine_columns
            )
            Quarantine(spark, locations.quarantine).rows.append(overflow_df)

    row_count, _ = run_concurrently(spark, [replace_table, quarantine_overflow_rows])
    log.info(
        "Rebuilt the table with %d reviews; %d set aside", row_count, totals["oversize"]
    )
    return row_count
