"""Approximate aggregations with known error, used where exact results would shuffle every value."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from starsift.operators.terms import Corpus, partial_term_totals, term_length

ALL_COUNTRIES = "(all)"

# A theta sketch retains the 2^14 smallest hashes. It is exact up to that many distinct values, has
# a standard error of 0.8% above that, and is unaffected by input order and duplicates.
_SKETCH_LG_NOM_ENTRIES = 14

PERCENTILES = (5, 25, 50, 75, 95)
_RANK_ERROR = 0.001

# The minimum frequency for a term to be reported and the maximum undercount per term, both as
# fractions of all term occurrences.
MIN_TERM_SUPPORT = 0.0004
COUNTING_ERROR = 0.0001


def estimate_distinct_authors(records: DataFrame) -> DataFrame:
    """Estimate distinct names and profiles per `country`, and overall by merging the sketches."""
    country_sketches = records.groupBy("country").agg(
        count("*").alias("records"),
        _build_theta_sketch("reviewer_name").alias("names"),
        _build_theta_sketch("profile_link").alias("profiles"),
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)).alias(
            f"distinct_{name}"
        )
        for name in ("names", "profiles")
    ]
    rolled_up = country_sketches.rollup("country").agg(
        F.sum("records").alias("records"), *estimates
    )
    return rolled_up.fillna({"country": ALL_COUNTRIES})


def estimate_polarity_quantiles(reviews: DataFrame) -> DataFrame:
    """Return approximate polarity percentiles per star rating, without interpolation."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    scores = percentile_approx("polarity_score", quantiles, math.ceil(1 / _RANK_ERROR))
    scores_by_percentile = explode(map_from_arrays(lit([*PERCENTILES]), "scores"))
    return (
        reviews.where("rating BETWEEN 0 AND 5 AND polarity_score BETWEEN -1 AND 1")
        .groupBy("rating")
        .agg(count("*").alias("reviews"), scores.alias("scores"))
        .select(
            "rating",
            "reviews",
            scores_by_percentile.alias("percentile_rank", "polarity"),
        )
        .select("rating", "percentile_rank", "reviews", "polarity")
    )


def find_frequent_terms(corpus: Corpus) -> DataFrame:
    """Find heavy hitters by lossy counting. Rare terms are pruned per batch before the shuffle."""
    counts = (
        partial_term_totals(corpus, negligible_share=COUNTING_ERROR)
        .rollup("term")
        .agg(F.sum("total_count").alias("estimated_count"))
    )
    # At most 1 / MIN_TERM_SUPPORT terms can qualify. The two extra rows allow for the grand total
    # and the null bucket of pruned terms.
    candidates = counts.orderBy(desc("estimated_count")).limit(
        math.ceil(1 / MIN_TERM_SUPPORT) + 2
    )
    return (
        candidates.withColumn(
            "total_terms", F.max("estimated_count").over(Window.partitionBy())
        )
        .where(isnotnull("term"))
        .where(f"estimated_count >= {MIN_TERM_SUPPORT} * total_terms")
        .select(
            "term", term_length("term").alias("words"), "estimated_count", "total_terms"
        )
    )


def estimate_vocabulary_size(corpus: Corpus) -> DataFrame:
    """Return the exact occurrence count and approximate distinct term count per n-gram length."""
    return (
        partial_term_totals(corpus)
        .groupBy(term_length("term").alias("words"))
        .agg(
            F.sum("total_count").alias("occurrences"),
            theta_sketch_estimate(_build_theta_sketch("term")).alias("distinct_terms"),
        )
    )


def _build_theta_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return theta_sketch_agg(
        when(isnotnull(column), xxhash64(column)), _SKETCH_LG_NOM_ENTRIES
    )
