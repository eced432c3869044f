"""Streaming upserts of processed records into the review table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import StreamingQuery

from starsift.locations import Locations
from starsift.operators.table_rows import is_valid_record, prepare_rows
from starsift.parallel import run_concurrently
from starsift.sources.quarantine import Quarantine
from starsift.sources.review_table import ReviewTable
from starsift.sources.tables import Transaction
from starsift.streaming.runner import Progress, start


def start_upserts(
    records_df: DataFrame, locations: Locations, config: Progress
) -> StreamingQuery:
    """Start a query that upserts valid string-typed records and quarantines invalid ones by row.

    The record with the highest `file_name` and `line_no` takes precedence, so records may arrive
    late, in separate micro-batches or more than once.
    """
    spark = records_df.sparkSession
    table = ReviewTable(spark, locations.table)
    quarantine = Quarantine(spark, locations.quarantine)
    reason = when(isnull("id"), "the id is missing").otherwise(
        "a number doesn't convert"
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        def upsert_valid() -> None:
            table.upsert(
                prepare_rows(batch_df).where("is_valid"),
                transaction.writer,
                transaction,
            )

        def quarantine_invalid() -> None:
            invalid_df = batch_df.where(~is_valid_record()).withColumn("reason", reason)
            quarantine.rows.append(invalid_df, transaction)

        run_concurrently(spark, [upsert_valid, quarantine_invalid])

    return start(records_df, config, process_batch)
