"""Serialise table rows into JSON batches for an external database."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from starsift.functions.arrays import null_if_absent
from starsift.functions.dates import format_iso_seconds
from starsift.schemas import DATE_COLUMNS, OPTIONAL_COLUMNS, REVIEW_SCHEMA

BATCH_SIZE = 500
LINES_PER_BLOCK = 20_000


def with_position(df: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Add a 0-based `position` within each `file_name`, ordered by `line_no`, which may have gaps.

    Rows are ranked within blocks of lines and offset by the row count of the preceding blocks, so
    no task sorts a whole file.
    """
    block_key = ["file_name", "block"]
    rows_with_block = df.withColumn("block", expr(f"line_no DIV {lines_per_block}"))
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_sizes = rows_with_block.groupBy(block_key).count()
    offsets = block_sizes.select(
        *block_key, (running_count - col("count")).alias("offset")
    )
    position_in_block = (
        row_number().over(Window.partitionBy(block_key).orderBy("line_no")) - 1
    )
    return (
        rows_with_block.join(offsets, block_key)
        .withColumn("position", col("offset") + position_in_block)
        .drop("block", "offset")
    )


def with_batch_no(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add `batch_no`, each row's 1-based batch number within its file."""
    return with_position(df).withColumn(
        "batch_no", expr(f"int(position DIV {batch_size} + 1)")
    )


def json_batches(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split each file's rows into batches, with each batch's records as a JSON array in `payload`.

    Nulls are written explicitly because they must overwrite stored values. Absent columns are
    omitted so that their stored values are preserved.
    """
    required_members = expr(
        _json_members_sql(
            [name for name in REVIEW_SCHEMA if name not in OPTIONAL_COLUMNS]
        )
    )
    optional_members = [
        null_if_absent(name, _json_members_sql([name])) for name in OPTIONAL_COLUMNS
    ]
    record_json = concat(
        lit("{"), concat_ws(",", required_members, *optional_members), lit("}")
    )
    df = df.withColumns({name: format_iso_seconds(name) for name in DATE_COLUMNS})
    sorted_records = sort_array(collect_list(struct("line_no", "record")))["record"]
    return (
        with_batch_no(
            df.select("file_name", "line_no", record_json.alias("record")), batch_size
        )
        .groupBy("file_name", "batch_no")
        .agg(
            count("*").cast("int").alias("records"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            concat(lit("["), array_join(sorted_records, ","), lit("]")).alias(
                "payload"
            ),
        )
    )


def _json_members_sql(columns: list[str]) -> str:
    json_object_sql = (
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )
    return f"btrim({json_object_sql}, '{{}}')"
