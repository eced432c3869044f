"""Summaries of reviews by country, month, author, rating and lexicon word."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    month,
    struct,
    trunc,
    when,
    year,
)

from starsift.functions.dates import format_month
from starsift.functions.labels import NEGATIVE, POSITIVE, TRAINING_THRESHOLD, stars
from starsift.functions.numbers import nan_to_null
from starsift.operators.countries import UNKNOWN_COUNTRY
from starsift.operators.curation import with_target
from starsift.operators.polarity import tokenize_for_lexicon
from starsift.operators.transform import is_complete, parse_fields


def sentiment_by_country(reviews: DataFrame) -> DataFrame:
    """Compute positive and negative review counts, mean polarity and mean rating per country."""
    positive_count = count_if(col("sentiment_label") == POSITIVE)
    return reviews.groupBy("country").agg(
        count("*").alias("reviews"),
        positive_count.alias("positives"),
        count_if(col("sentiment_label") == NEGATIVE).alias("negatives"),
        (positive_count / count("*")).alias("positive_share"),
        avg("polarity_score").alias("mean_polarity"),
        avg(stars("rating")).alias("mean_rating"),
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute the monthly, previous-month and rolling three-month positive share per country."""
    date = col("review_date")
    label = col("sentiment_label")
    monthly_counts = (
        reviews.where(date.isNotNull() & label.isin(NEGATIVE, POSITIVE))
        .groupBy(
            coalesce("country", lit(UNKNOWN_COUNTRY)).alias("country"),
            trunc(date.cast("date"), "month").alias("month"),
        )
        .agg(
            count("*").alias("reviews"), count_if(label == POSITIVE).alias("positives")
        )
    )
    # Window frames range over calendar months, not rows, so a month without reviews leaves a gap.
    month_window = Window.partitionBy("country").orderBy(
        12 * year("month") + month("month")
    )
    previous_window = month_window.rangeBetween(-1, -1)
    rolling_window = month_window.rangeBetween(-2, 0)
    positive_share = col("positives") / col("reviews")
    return monthly_counts.select(
        "country",
        format_month("month").alias("review_month"),
        "reviews",
        "positives",
        positive_share.alias("positive_share"),
        F.max(positive_share).over(previous_window).alias("previous_share"),
        (
            F.sum("positives").over(rolling_window)
            / F.sum("reviews").over(rolling_window)
        ).alias("share_3_months"),
    )


def activity_by_name(records: DataFrame) -> DataFrame:
    """Count records, reviews and profiles per display name, with its latest reported review count.

    Records are pre-aggregated by review and by profile to avoid skew from very common names.
    """
    named_records = parse_fields(
        records.where(is_complete() & isnotnull("reviewer_name"))
    )
    review_stats = named_records.groupBy(
        "id", "reviewer_name", stars("rating").alias("stars")
    ).agg(
        count("*").alias("records"),
        F.min("review_date").alias("first_review"),
        F.max(struct("review_date", "row_id", "review_count")).alias("latest"),
    )
    name_stats = review_stats.groupBy("reviewer_name").agg(
        F.sum("records").alias("records"),
        count("*").alias("reviews"),
        F.min("first_review").alias("first_review"),
        F.max("latest").alias("latest"),
        avg("stars").alias("mean_rating"),
    )
    profile_counts = named_records.groupBy("reviewer_name").agg(
        count_distinct("profile_link").alias("profiles")
    )
    return name_stats.join(profile_counts, "reviewer_name").selectExpr(
        "reviewer_name",
        "records",
        "reviews",
        "profiles",
        "first_review",
        "latest.review_date AS last_review",
        "latest.review_count AS claimed_count",
        "mean_rating",
    )


def rating_agreement(reviews: DataFrame) -> DataFrame:
    """Count total and training-eligible reviews per star rating and polarity band."""
    rating = col("rating")
    score = nan_to_null("polarity_score")
    rating_group = (
        when(rating.isNull(), "missing")
        .when(rating.between(0, 5), rating.cast("string"))
        .otherwise("other")
    )
    polarity_band = (
        when(score.isNull(), "missing")
        .when(score > TRAINING_THRESHOLD, "positive")
        .when(score < -TRAINING_THRESHOLD, "negative")
        .otherwise("weak")
    )
    return (
        with_target(reviews)
        .groupBy(
            rating_group.alias("rating_group"), polarity_band.alias("polarity_band")
        )
        .agg(count("*").alias("reviews"), count("target").alias("kept"))
        .selectExpr(
            "rating_group",
            "polarity_band",
            "reviews",
            "reviews / sum(reviews) OVER (PARTITION BY rating_group) AS share_of_rating",
            "kept",
        )
    )


def lexicon_usage(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute occurrences, review count and mean rating for each sentiment word, even if unused."""
    sentiment_words = lexicon.where("kind = 'word'").select("entry", "score")
    rated_reviews = reviews.withColumn("stars", stars("rating"))
    usage = (
        tokenize_for_lexicon(rated_reviews, ["id", "stars"], "full_review")
        .withColumnRenamed("token", "entry")
        .join(sentiment_words, "entry", "left_semi")
        .groupBy("entry", "id", "stars")
        .count()
        .groupBy("entry")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("reviews"),
            avg("stars").alias("mean_rating"),
        )
    )
    return sentiment_words.join(usage, "entry", "left").fillna(
        0, ["occurrences", "reviews"]
    )
