"""Map country codes to country names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    upper,
)

from starsift.functions.text import strip

UNKNOWN_COUNTRY = "Do not mention"

# Normalised values that mean the country is missing rather than invalid.
MISSING_COUNTRY_VALUES = ("", "NAN", "NONE")


def normalised_code(column: str) -> Column:
    """Strip surrounding whitespace from the raw value and convert it to upper case."""
    return upper(strip(column))


def with_country_name(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `country_name` for the raw `country`, or null if the lookup table has no match.

    The planner broadcasts the lookup table if its files are small, as expected. Otherwise adaptive
    query execution splits skewed partitions.
    """
    join_condition = normalised_code("country") == col("country_code")
    return records.join(codes, join_condition, "left").drop("country_code")


def resolve_countries(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace the raw `country` with its name or the default, and add `is_known`."""
    resolved = {
        "country": coalesce("country_name", lit(UNKNOWN_COUNTRY)),
        "is_known": isnotnull("country_name"),
    }
    return with_country_name(records, codes).withColumns(resolved).drop("country_name")


def find_unmapped_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Find codes that would silently fall back to the default, with counts and arrival times."""
    spelling_stats = records.groupBy("country", "file_name").agg(
        count("*").alias("records"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return (
        spelling_stats.withColumn("raw_code", normalised_code("country"))
        .where(~col("raw_code").isin(*MISSING_COUNTRY_VALUES))
        .join(codes, col("raw_code") == col("country_code"), "left_anti")
        .groupBy("raw_code")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("country").alias("spellings"),
            count_distinct("file_name").alias("files"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
