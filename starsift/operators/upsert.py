"""Upsert reviews by id by merging versioned rows.

Every change has a version, and each column takes its value from the highest version that includes
that column. Taking a maximum is commutative, associative and idempotent, so late-arriving files,
replays and restarts need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, count, expr, isnotnull, lit, struct, when

from starsift.functions.arrays import matching_condition_names, null_if_absent
from starsift.operators.joins import split_by_keys
from starsift.schemas import OPTIONAL_COLUMNS, REVIEW_SCHEMA, Schema

_VERSION_TYPE = "struct<tier: int, file_name: string, line_no: bigint>"

# Any change overwrites a stored value, unless the column is absent from that change.
_STORED_VERSION = f"CAST((0, '', 0) AS {_VERSION_TYPE})"
_ABSENT_VERSION = f"CAST((-1, '', 0) AS {_VERSION_TYPE})"

# `version` is the row version; null means `_STORED_VERSION`. An optional column may have its own
# version; null, the usual case, means it inherits the row version.
VERSION_SCHEMA: Schema = dict.fromkeys(
    ["version", *(f"{name}_version" for name in OPTIONAL_COLUMNS)], _VERSION_TYPE
)

_VALUES = [name for name in REVIEW_SCHEMA if name != "id"]
_REQUIRED_COLUMNS = [name for name in _VALUES if name not in OPTIONAL_COLUMNS]


def with_change_versions(df: DataFrame) -> DataFrame:
    """Version rows by `file_name` and `line_no`, giving `absent_columns` the lowest version."""
    return df.withColumns(
        {name: null_if_absent(name) for name in OPTIONAL_COLUMNS}
    ).selectExpr(
        *REVIEW_SCHEMA,
        f"CAST((1, file_name, line_no) AS {_VERSION_TYPE}) AS version",
        *(
            f"if(array_contains(absent_columns, '{name}'), {_ABSENT_VERSION}, NULL) AS {name}_version"
            for name in OPTIONAL_COLUMNS
        ),
    )


def with_stored_versions(reviews: DataFrame) -> DataFrame:
    """Add null version columns to stored reviews so that any change takes precedence."""
    return reviews.withColumns(
        dict.fromkeys(VERSION_SCHEMA, lit(None).cast(_VERSION_TYPE))
    )


def merge_versions(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Merge versioned rows into one row per id, adding the aggregates in `extra_aggs`."""
    latest_exprs = [
        f"max(struct(version, {', '.join(_REQUIRED_COLUMNS)})) AS latest"
    ] + [
        f"max(struct(coalesce({name}_version, version) AS version, {name} AS value)) AS {name}"
        for name in OPTIONAL_COLUMNS
    ]
    return (
        df.withColumn("version", expr(f"coalesce(version, {_STORED_VERSION})"))
        .groupBy("id")
        .agg(
            *map(expr, latest_exprs),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .selectExpr(
            "id",
            "latest.*",
            *(
                f"nullif({c}.version, latest.version) AS {c}_version"
                for c in OPTIONAL_COLUMNS
            ),
            *(f"{name}.value AS {name}" for name in OPTIONAL_COLUMNS),
            *extra_aggs,
        )
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return the latest row for each id, with the number of merged rows in `versions`.

    Absent columns are filled from earlier rows, so upserting the result in any order is equivalent
    to upserting all input rows in version order.
    """
    absent_columns = matching_condition_names(
        {name: f"{name}_version = {_ABSENT_VERSION}" for name in OPTIONAL_COLUMNS}
    )
    return merge_versions(with_change_versions(df), versions=count("*")).select(
        "version.file_name",
        "version.line_no",
        absent_columns.alias("absent_columns"),
        *REVIEW_SCHEMA,
        "versions",
    )


def build_change_report(
    stored_df: DataFrame, changes: DataFrame, change_count: int
) -> DataFrame:
    """Report whether upserting `changes` would insert, update or leave each id unchanged."""
    matched_df, _ = split_by_keys(stored_df, changes, ["id"], change_count)
    change_conditions = {
        name: f"NOT array_contains(absent_columns, '{name}') AND NOT {name} <=> before.{name}"
        for name in _VALUES
    }
    changed_columns = when(
        isnotnull("before"),
        array_join(matching_condition_names(change_conditions), ","),
    )
    return (
        deduplicate_by_id(changes)
        .join(matched_df.select("id", struct(_VALUES).alias("before")), "id", "left")
        .withColumn("changed_columns", changed_columns)
        .selectExpr(
            "id",
            "decode(changed_columns, NULL, 'insert', '', 'unchanged', 'update') AS action",
            "changed_columns",
            "versions",
            "file_name AS last_file",
        )
    )
