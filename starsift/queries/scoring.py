"""Queries for applying, explaining and evaluating saved models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, isnotnull

from starsift.operators import evaluation, scoring
from starsift.operators.curation import select_labelled_reviews
from starsift.operators.dictionary import Dictionary
from starsift.operators.terms import Corpus
from starsift.operators.tfidf import features
from starsift.plans.packaging import package_models, smoke_test_models
from starsift.plans.score import score_requests, score_table
from starsift.sources.models import ModelStore
from starsift.sources.scratch import stage
from starsift.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def score_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job and return the sentiment and confidence for each request with text."""
    snapshot = Snapshot(spark, folder)
    models_path = snapshot.restore("saved_models").models
    output_path = snapshot.workspace.child("answers")
    predictions = score_requests(
        snapshot.table("score_requests"), models_path, output_path
    )
    return predictions.select("request_id", "sentiment", "confidence")


def score_stored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current model's predictions for all stored reviews."""
    snapshot = Snapshot(spark, folder)
    reviews = _read_stored_reviews(snapshot)
    output_path = snapshot.workspace.child("scores")
    return score_table(reviews, snapshot.model, output_path)


def package_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Package each model with its terms and the stop words, and return the smoke test results."""
    snapshot = Snapshot(spark, folder)
    models = snapshot.table("saved_models")
    store = ModelStore(spark, snapshot.restore().models)
    package_models(
        models, snapshot.table("model_terms"), snapshot.table("stop_words"), store
    )
    test_results = smoke_test_models(store, snapshot.table("score_requests"))
    is_packaged = isnotnull("term_count").alias("packaged")
    return models.join(test_results, "model_id", "left").select(
        "model_id", is_packaged, *test_results.columns[1:]
    )


def vectorize_new_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF features for each request using the current model's vocabulary and IDF."""
    snapshot = Snapshot(spark, folder)
    vectors = features(_build_request_corpus(snapshot), snapshot.model.terms)
    exploded_df = vectors.select("request_id", inline("features"))
    return exploded_df.selectExpr(
        "request_id", "term", "occurrences", "value AS feature_value"
    )


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three terms per request that contribute most to the current model's prediction."""
    snapshot = Snapshot(spark, folder)
    return scoring.explain(_build_request_corpus(snapshot), snapshot.model)


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily out-of-vocabulary rate of the requests for the current model."""
    snapshot = Snapshot(spark, folder)
    return scoring.vocabulary_drift(_build_request_corpus(snapshot), snapshot.model)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current model's precision, recall, F1 and accuracy on the curated reviews."""
    snapshot = Snapshot(spark, folder)
    scored_df = scoring.with_margin(_build_curated_corpus(snapshot), snapshot.model)
    return evaluation.classification_report(scoring.with_prediction(scored_df))


def compare_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's confusion matrix on curated reviews; warn if any has no terms."""
    snapshot = Snapshot(spark, folder)
    models = snapshot.table("saved_models")
    terms = Dictionary(snapshot.table("model_terms"))
    confusion_df, totals = stage(
        evaluation.confusion_by_model(_build_curated_corpus(snapshot), models, terms),
        "confusion",
        broken=count_if(col("term_count") == 0),
        best=evaluation.best_model(),
    )
    if totals["broken"]:
        log.warning("%(broken)d saved models are broken: they have no terms", totals)
    is_best = col("model_id").eqNullSafe(totals["best"])
    return confusion_df.withColumn("is_best", is_best).drop("saved_at")


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Report the current model's agreement with ratings, per prediction and confidence bucket."""
    snapshot = Snapshot(spark, folder)
    corpus = scoring.build_review_corpus(
        _read_stored_reviews(snapshot), snapshot.stop_words
    )
    return evaluation.calibration(corpus, snapshot.model)


def _read_stored_reviews(snapshot: Snapshot) -> DataFrame:
    return snapshot.spread_table("stored_reviews", "id")


def _build_curated_corpus(snapshot: Snapshot) -> Corpus:
    return scoring.build_review_corpus(
        select_labelled_reviews(_read_stored_reviews(snapshot), "id"),
        snapshot.stop_words,
    )


def _build_request_corpus(snapshot: Snapshot) -> Corpus:
    return scoring.build_request_corpus(
        snapshot.table("score_requests").distinct(), snapshot.stop_words
    )
