"""Thresholds for deriving labels from polarity scores and star ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

POSITIVE = 1
NEGATIVE = 0
NEUTRAL = -1

# Minimum absolute polarity for a positive or negative label.
LABEL_THRESHOLD = 0.05

# A review is used for training if its absolute polarity exceeds this and agrees with its rating.
TRAINING_THRESHOLD = 0.1
HIGH_RATING = 4
LOW_RATING = 2


def sentiment_label(polarity: str) -> Column:
    """Return 1 for positive, 0 for negative and -1 for neutral polarity."""
    return expr(f"""
        CASE
            WHEN {polarity} >= {LABEL_THRESHOLD} THEN {POSITIVE}
            WHEN {polarity} <= -{LABEL_THRESHOLD} THEN {NEGATIVE}
            ELSE {NEUTRAL}
        END
    """)


def sentiment_text(label: str) -> Column:
    """Map a label to 'Positive' or 'Negative'; return null for any other label."""
    return expr(
        f"CASE {label} WHEN {POSITIVE} THEN 'Positive' WHEN {NEGATIVE} THEN 'Negative' END"
    )


def training_target(rating: str, polarity: str) -> Column:
    """Return the class label if rating and polarity agree, otherwise null.

    An unrated review has rating 0 and so counts as a low rating. Spark sorts NaN above every
    number, so it must be excluded explicitly.
    """
    return expr(f"""
        CASE
            WHEN isnan({polarity}) THEN NULL
            WHEN {rating} >= {HIGH_RATING} AND {polarity} > {TRAINING_THRESHOLD} THEN {POSITIVE}
            WHEN {rating} <= {LOW_RATING} AND {polarity} < -{TRAINING_THRESHOLD} THEN {NEGATIVE}
        END
    """)


def stars(rating: str) -> Column:
    """Replace ratings outside 1 to 5 with null, so averages skip unrated reviews."""
    return expr(f"CASE WHEN {rating} BETWEEN 1 AND 5 THEN {rating} END")
