"""Text scoring with a linear sentiment model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from starsift.functions.labels import NEGATIVE, POSITIVE
from starsift.functions.predictions import (
    confidence,
    prediction,
    probability,
    sentiment,
)
from starsift.functions.text import has_content
from starsift.operators.dictionary import Dictionary
from starsift.operators.terms import Corpus, term_counts
from starsift.operators.tfidf import features, with_term_sums

NUM_EXPLANATION_TERMS = 3


@dataclass(frozen=True)
class Model:
    """Model parameters needed for scoring. `terms` has `model_id`, `term`, `idf` and `weight`."""

    model_id: int
    intercept: float
    terms: Dictionary
    stop_words: Dictionary


def margin(model_id: Column, intercept: Column) -> Column:
    """Compute a model's log-odds of the positive class from the `term_sums` column."""
    term_sum = try_element_at("term_sums", model_id.cast("bigint"))
    return intercept + coalesce(term_sum, lit(0.0))


def with_margin(corpus: Corpus, model: Model) -> DataFrame:
    """Add `model_id` and `margin`, which equals the intercept if a text has no vocabulary terms."""
    model_id = lit(model.model_id).cast("bigint")
    columns = {"model_id": model_id, "margin": margin(model_id, lit(model.intercept))}
    return (
        with_term_sums(corpus, model.terms)
        .withColumns(columns)
        .drop("term_sums", "text")
    )


def with_prediction(df: DataFrame) -> DataFrame:
    """Add the positive-class `probability` and the `prediction`, both derived from `margin`."""
    log_odds = col("margin")
    return df.withColumns(
        {"probability": probability(log_odds), "prediction": prediction(log_odds)}
    )


def build_request_corpus(requests: DataFrame, stop_words: Dictionary) -> Corpus:
    """Build a corpus from scoring requests. `request_id` must be unique."""
    return Corpus.of(requests, ["request_id"], "request_text", stop_words)


def build_review_corpus(reviews: DataFrame, stop_words: Dictionary) -> Corpus:
    """Build a corpus from rows of the review table."""
    return Corpus.of(reviews, ["id"], "full_review", stop_words)


def answer_requests(
    requests: DataFrame, model: Model, decimals: int | None = 2
) -> DataFrame:
    """Add `model_id`, `sentiment` and `confidence` in percent. Blank texts are left unscored."""
    log_odds = when(has_content("request_text"), col("margin"))
    confidence_pct = confidence(col("verdict"))
    return (
        with_margin(build_request_corpus(requests, model.stop_words), model)
        .withColumn("verdict", log_odds)
        .withColumns(
            {
                "sentiment": sentiment(col("verdict")),
                "confidence": (
                    confidence_pct
                    if decimals is None
                    else F.round(confidence_pct, decimals)
                ),
            }
        )
        .drop("request_text", "margin", "verdict")
    )


def prediction_counts() -> list[Column]:
    """Return aggregate expressions that count `positives`, `negatives` and `unscored` requests."""
    return [
        count_if(col("sentiment") == "POSITIVE").alias("positives"),
        count_if(col("sentiment") == "NEGATIVE").alias("negatives"),
        count_if(isnull("sentiment")).alias("unscored"),
    ]


def score_reviews(reviews: DataFrame, model: Model) -> DataFrame:
    """Score stored reviews and flag whether each prediction matches the lexicon label."""
    label = col("sentiment_label")
    matches_label = when(label.isin(NEGATIVE, POSITIVE), col("prediction") == label)
    return with_prediction(
        with_margin(build_review_corpus(reviews, model.stop_words), model)
    ).select(
        "id",
        "model_id",
        "probability",
        "prediction",
        matches_label.alias("agrees_with_lexicon"),
    )


def explain(
    corpus: Corpus, model: Model, limit: int = NUM_EXPLANATION_TERMS
) -> DataFrame:
    """Return each text's top terms by absolute margin contribution, using a per-row array sort."""

    def to_sortable_struct(feature: Column) -> Column:
        contribution = feature["value"] * feature["weight"]
        return struct(
            (-F.abs(contribution)).alias("order"),
            feature["term"].alias("term"),
            contribution.alias("contribution"),
        )

    top_terms = F.slice(sort_array(transform("features", to_sortable_struct)), 1, limit)
    ranked_terms = features(corpus, model.terms).select(
        *corpus.key,
        size("features").cast("bigint").alias("known_terms"),
        posexplode(top_terms).alias("place", "top"),
    )
    return ranked_terms.selectExpr(
        *corpus.key,
        "place + 1 AS term_rank",
        "top.term",
        "top.contribution",
        "known_terms",
    )


def vocabulary_drift(requests: Corpus, model: Model) -> DataFrame:
    """Count out-of-vocabulary words, and requests with no known words, per `sent_at` day."""
    sent_day = col("sent_at").cast("date").alias("sent_day")
    vocabulary = model.terms.for_join.select("term", lit(True).alias("known"))
    unknown_word = col("unknown_word")
    matched_request_id = col("seen_request")
    # Compute both metrics in one grouping: unknown words group by word, known words by request.
    daily_word_stats = (
        term_counts(requests, "sent_at", longest=1)
        .join(vocabulary, "term", "left")
        .groupBy(
            sent_day,
            when(isnull("known"), col("term")).alias("unknown_word"),
            when(col("known"), col("request_id")).alias("seen_request"),
        )
        .agg(F.sum("occurrences").alias("uses"))
        .groupBy("sent_day")
        .agg(
            F.sum("uses").alias("words"),
            F.sum(when(unknown_word.isNotNull(), col("uses"))).alias("unknown_words"),
            count(matched_request_id).alias("seen_requests"),
            F.min(
                when(unknown_word.isNotNull(), struct(-col("uses"), unknown_word))
            ).alias("top"),
        )
    )
    return (
        requests.rows.groupBy(sent_day)
        .agg(count("*").alias("requests"))
        .join(daily_word_stats, "sent_day", "left")
        .fillna(0)
        .selectExpr(
            "sent_day",
            "requests",
            "words",
            "unknown_words",
            "try_divide(unknown_words, words) AS unknown_share",
            "requests - seen_requests AS blind_requests",
            "top.unknown_word AS top_unknown_word",
        )
    )
