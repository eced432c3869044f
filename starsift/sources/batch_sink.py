"""Send JSON batches to an external database."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starsift.retry import RetryPolicy
from starsift.session import setting
from starsift.sources.scratch import Staged, stage
from starsift.sources.storage import resolve_folder

# A sink takes a file name, a batch number and a JSON array of records, and raises on failure. Tasks
# call it concurrently, so batches may arrive out of order and are redelivered on task retries.
Sink = Callable[[str, int, str], None]

# Each row holds hundreds of records, so cap Arrow batches by bytes to bound task memory.
MAX_ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_folder_sink(spark: SparkSession, location: str) -> Sink:
    """Create a sink that writes each batch to a JSON file for a downstream consumer."""
    folder = resolve_folder(spark, location)

    def write_batch(file_name: str, batch_no: int, payload: str) -> None:
        with folder.create(f"{file_name}.{batch_no:09d}.json") as file:
            file.write(payload.encode())

    return write_batch


def send_batches(
    batches_df: DataFrame, sink: Sink, retry: RetryPolicy = RetryPolicy()
) -> Staged:
    """Eagerly send batches to the sink; return them with an `error` column and a `failed` count.

    Once a batch exhausts its retries, its task skips the rest of that file and continues with others.
    """

    def send_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        errors_by_file: dict[str, str] = {}

        def try_send(file_name: str, batch_no: int, payload: str) -> str | None:
            if file_name not in errors_by_file:
                error = retry.run(
                    lambda: sink(file_name, batch_no, payload),
                    f"Batch {batch_no} of {file_name}",
                )
                if error:
                    errors_by_file[file_name] = error
            return errors_by_file.get(file_name)

        for arrow_batch in arrow_batches:
            rows = zip(
                arrow_batch["file_name"],
                arrow_batch["batch_no"],
                arrow_batch["payload"],
            )
            errors = [try_send(*(value.as_py() for value in row)) for row in rows]
            yield arrow_batch.append_column("error", pa.array(errors, pa.string()))

    deliveries_df = batches_df.mapInArrow(
        send_partition, f"{batches_df.schema.toDDL()}, error string"
    )
    with setting(
        batches_df.sparkSession, _ARROW_BATCH_BYTES_SETTING, str(MAX_ARROW_BATCH_BYTES)
    ):
        # Materialise the results so that reading them never resends a batch.
        return stage(deliveries_df, "deliveries", failed=count("error"))
