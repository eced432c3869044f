"""Schemas of the tables that the jobs read and write.

A schema maps column names to Spark SQL types, in column order. Timestamps are timezone-naive and
represent UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

REVIEW_SCHEMA: Schema = {
    "id": "string",
    "reviewer_name": "string",
    "country": "string",
    "review_count": "int",
    "review_date": "timestamp_ntz",
    "rating": "int",
    "review_title": "string",
    "review_text": "string",
    "date_of_experience": "timestamp_ntz",
    "full_review": "string",
    "polarity_score": "double",
    "sentiment_label": "int",
    "sentiment_text": "string",
}

# Review columns that an export may omit. Loading such a file preserves their stored values.
OPTIONAL_COLUMNS = ("country", "review_count", "rating", "date_of_experience")

DATE_COLUMNS = ("review_date", "date_of_experience")

# The fields of an export record, all strings.
RAW_FIELDS = (
    "reviewer_name",
    "profile_link",
    "country",
    "review_count",
    "review_date",
    "rating",
    "review_title",
    "review_text",
    "date_of_experience",
)

RAW_REVIEW_SCHEMA: Schema = {
    "row_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    **dict.fromkeys(RAW_FIELDS, "string"),
}

PACKED_FILE_SCHEMA: Schema = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "file_bytes": "binary",
}

PROCESSED_REVIEW_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "absent_columns": "array<string>",
    **dict.fromkeys(REVIEW_SCHEMA, "string"),
}

RUN_MARKER_SCHEMA: Schema = {"marker_id": "bigint", "marker_json": "string"}

SCORE_REQUEST_SCHEMA: Schema = {
    "request_id": "bigint",
    "sent_at": "timestamp_ntz",
    "request_text": "string",
}

COUNTRY_CODE_SCHEMA: Schema = {"country_code": "string", "country_name": "string"}

LEXICON_ENTRY_SCHEMA: Schema = {"entry": "string", "kind": "string", "score": "double"}

STOP_WORD_SCHEMA: Schema = {"word": "string"}

SAVED_MODEL_SCHEMA: Schema = {
    "model_id": "bigint",
    "saved_at": "timestamp_ntz",
    "c_value": "double",
    "intercept": "double",
}

MODEL_TERM_SCHEMA: Schema = {
    "model_id": "bigint",
    "term": "string",
    "idf": "double",
    "weight": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame whose size the planner knows. An empty one is optimised away."""
    if not rows:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, zip(*rows)))), to_ddl(schema)
    )
