"""Streaming aggregations over raw records: duplicates, hourly intake and daily sentiment.

Reviews can arrive years late and files days out of order, and all of them must be counted, so none
of these streams uses a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_add,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import hour_start, parse_timestamp
from starsift.functions.keys import digest
from starsift.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from starsift.operators.columns import with_column_once
from starsift.operators.dictionary import Dictionary
from starsift.operators.transform import REVIEW_DEDUP_KEY, is_complete, score_records
from starsift.schemas import Schema
from starsift.sources.tables import KeyedTable, Transaction
from starsift.streaming.counters import CounterTable
from starsift.streaming.runner import Progress, start

LATE_AFTER_HOURS = 168


class DistinctReviews:
    """Deduplicates reviews across files, tracking the first record, copy count and arrival times.

    State is keyed by a 32-byte digest of each review rather than its text, and duplicates are
    partially aggregated before the shuffle.
    """

    _FIRST: Schema = {
        "row_id": "bigint",
        "file_name": "string",
        "reviewer_name": "string",
        "review_title": "string",
    }
    _VALUES: Schema = {
        **_FIRST,
        "copies": "bigint",
        "first_arrival": "timestamp_ntz",
        "last_arrival": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, location: str):
        schema = {"review": "binary", **self._VALUES}
        self._table = KeyedTable(spark, location, schema, ["review"])

    def start(self, records_df: DataFrame, config: Progress) -> StreamingQuery:
        review_key = unhex(digest(*REVIEW_DEDUP_KEY)).alias("review")
        reviews_df = (
            records_df.where(is_complete())
            .select(review_key, struct(*self._FIRST).alias("record"), "arrived_at")
            .groupBy("review")
            .agg(
                F.min("record").alias("first"),
                count("*").alias("copies"),
                F.min("arrived_at").alias("first_arrival"),
                F.max("arrived_at").alias("last_arrival"),
            )
        )

        def commit_batch(batch_df: DataFrame, transaction: Transaction) -> int:
            return self._table.update(batch_df, self._newest, transaction)

        return start(
            reviews_df.select("*", "first.*"), config, commit_batch, stateful=True
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("review")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = max_by(struct(*self._VALUES), "copies").alias("newest")
        return df.groupBy("review").agg(latest_values).select("review", "newest.*")


class HourlyIntake:
    """Counts files and total, incomplete, undated and late records per arrival hour.

    Counts are keyed by hour and file, giving exact distinct file counts without a set per hour.
    """

    _COUNTS = ("records", "incomplete", "undated", "late")

    def __init__(self, spark: SparkSession, location: str):
        key_schema: Schema = {"hour_start": "timestamp_ntz", "file_name": "string"}
        schema = {**key_schema, **dict.fromkeys(self._COUNTS, "bigint")}
        self._table = CounterTable(
            spark, location, schema, [*key_schema], combine=F.max
        )

    def start(self, records_df: DataFrame, config: Progress) -> StreamingQuery:
        arrived_at = col("arrived_at")
        review_date = col("review_date")
        is_late = timestamp_add("HOUR", lit(LATE_AFTER_HOURS), review_date) < arrived_at
        counts_df = (
            records_df.withColumn("review_date", parse_timestamp("review_date"))
            .groupBy(hour_start("arrived_at").alias("hour_start"), "file_name")
            .agg(
                count("*").alias("records"),
                count_if(~is_complete()).alias("incomplete"),
                count_if(review_date.isNull()).alias("undated"),
                count_if(is_late).alias("late"),
            )
        )
        return start(counts_df, config, self._table.add, stateful=True)

    def read(self) -> DataFrame:
        record_count, *issue_counts = (F.sum(name).alias(name) for name in self._COUNTS)
        file_count = count("*").alias("files")
        return (
            self._table.read()
            .groupBy("hour_start")
            .agg(record_count, file_count, *issue_counts)
        )


class DailySentiment:
    """Counts positive, negative and neutral reviews per review day.

    Each batch adds its counts to the table, so late data updates past days without streaming state.
    """

    _LABELS = {"positives": POSITIVE, "negatives": NEGATIVE, "neutrals": NEUTRAL}

    def __init__(self, spark: SparkSession, location: str):
        schema = {"review_day": "date", **dict.fromkeys(self._LABELS, "bigint")}
        self._table = CounterTable(spark, location, schema, ["review_day"])

    def start(
        self, records_df: DataFrame, config: Progress, lexicon: Dictionary
    ) -> StreamingQuery:
        review_day = parse_timestamp("review_date").cast("date")
        label_counts = [
            count_if(col("sentiment_label") == label).alias(name)
            for name, label in self._LABELS.items()
        ]

        def commit_batch(batch_df: DataFrame, transaction: Transaction) -> None:
            scored_df = score_records(batch_df, lexicon)
            self._table.add(
                scored_df.groupBy("review_day").agg(*label_counts), transaction
            )

        dated_df = (
            with_column_once(records_df.where(is_complete()), "review_day", review_day)
            .where(isnotnull("review_day"))
            .select("file_name", "row_id", "review_day", "review_title", "review_text")
        )
        return start(dated_df, config, commit_batch)

    def read(self) -> DataFrame:
        return self._table.read()
