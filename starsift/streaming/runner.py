"""Runs streaming queries that commit each micro-batch to a table exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.sources.tables import Transaction

# State grows with the data, so keep it on disk in RocksDB and upload only each batch's changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint, trigger and state settings for a streaming query.

    `every` is the trigger interval, e.g. '1 hour'. If set, the query runs until stopped; otherwise
    it processes the available input and terminates. `state_partitions` is fixed on the first run
    and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None


def start(
    stream_df: DataFrame,
    config: Progress,
    commit_batch: Callable[[DataFrame, Transaction], object],
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `commit_batch`.

    `commit_batch` returns whether it wrote any rows. When Spark replays the last batch after a
    restart, the batch gets the same transaction, so a table that already committed it skips it.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> object:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return commit_batch(batch_df, Transaction(query_id, str(batch_id)))

    def process_stateful_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, which must happen exactly once even if
        # nothing is written.
        batch_df.persist()
        try:
            if not process_batch(batch_df, batch_id):
                batch_df.count()
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(
            process_stateful_batch if stateful else process_batch
        )
        .outputMode("update")
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
    )
    settings = dict(_LARGE_STATE_SETTINGS)
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    with _override_settings(spark, settings if stateful else {}):
        return writer.start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query keeps a copy of those it started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
