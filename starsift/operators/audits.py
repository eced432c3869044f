"""Data quality checks for problems that the transform's defaults and the upsert would mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    sha2,
    stack,
    unhex,
    when,
)

from starsift.functions.arrays import matching_condition_names
from starsift.functions.dates import parse_timestamp
from starsift.functions.labels import NEUTRAL, sentiment_label, sentiment_text
from starsift.functions.numbers import extract_first_integer, nan_to_null
from starsift.functions.text import full_review
from starsift.operators.countries import UNKNOWN_COUNTRY, with_country_name
from starsift.operators.transform import is_complete, parse_fields


def find_rule_violations(reviews: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per stored review and `rule` that it violates."""
    score = nan_to_null("polarity_score")
    label = col("sentiment_label")
    expected_label = when(score.isNotNull(), sentiment_label("polarity_score"))
    text_matches_label = col("sentiment_text") == sentiment_text("sentiment_label")
    rules = {
        "rating_range": ~col("rating").between(0, 5),
        "polarity_range": score.isNull() | (F.abs(score) > 1),
        "neutral_row": expected_label == NEUTRAL,
        "label_mismatch": (expected_label != NEUTRAL)
        & ~label.eqNullSafe(expected_label),
        "label_text": ~coalesce(text_matches_label, lit(False)),
        "full_review_mismatch": ~equal_null("full_review", full_review()),
        "unknown_country": (col("country") != UNKNOWN_COUNTRY) & isnull("country_name"),
    }
    country_names = countries.select("country_name").distinct()
    joined = reviews.join(country_names, col("country") == col("country_name"), "left")
    return joined.select("id", explode(matching_condition_names(rules)).alias("rule"))


def find_id_collisions(records: DataFrame) -> DataFrame:
    """Find ids shared by different texts, where an upsert would replace one review with another."""
    text_hash = unhex(sha2("review_text", 256)).alias("text_hash")
    return (
        parse_fields(records.where(is_complete()))
        .select("id", text_hash, "file_name", "profile_link", "row_id")
        .groupBy("id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("text_hash").alias("distinct_texts"),
            count_distinct("file_name").alias("file_count"),
            count_distinct("profile_link").alias("distinct_profiles"),
            F.min("row_id").alias("first_row_id"),
        )
        .where("distinct_texts > 1")
    )


def profile_field_quality(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable values per file and parsed field.

    Also reports the most frequent unparseable value.
    """
    parsed = {
        "country": col("country_name"),
        "rating": extract_first_integer("rating"),
        "review_count": extract_first_integer("review_count"),
        "review_date": parse_timestamp("review_date"),
        "date_of_experience": parse_timestamp("date_of_experience"),
    }
    flagged = with_country_name(records, countries).withColumns(
        {f"{name}_reads": value.isNotNull() for name, value in parsed.items()}
    )
    stack_args = [arg for name in parsed for arg in (lit(name), name, f"{name}_reads")]
    unpivoted_fields = stack(lit(len(parsed)), *stack_args).alias(
        "field_name", "value", "reads"
    )
    return (
        flagged.select("file_name", unpivoted_fields)
        .groupBy(
            "file_name",
            "field_name",
            "reads",
            expr("if(reads, NULL, value) AS bad_value"),
        )
        .count()
        .groupBy("file_name", "field_name")
        .agg(
            expr("sum(if(NOT reads AND bad_value IS NULL, count, 0)) AS missing"),
            expr("sum(if(bad_value IS NOT NULL, count, 0)) AS unreadable"),
            expr("sum(if(reads, count, 0)) AS readable"),
            expr(
                "min_by(bad_value, (bad_value IS NULL, -count, bad_value)) AS top_unreadable"
            ),
        )
    )
