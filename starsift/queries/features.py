"""Queries for training set preparation and feature extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from starsift.clock import utc_now
from starsift.operators import stratify, vocabulary
from starsift.operators.curation import (
    class_balance,
    select_labelled_reviews,
    sample_training_reviews,
)
from starsift.operators.dictionary import Dictionary
from starsift.operators.scoring import build_review_corpus
from starsift.operators.terms import Corpus, term_counts, term_length
from starsift.operators.tfidf import features
from starsift.plans.train import TrainingData
from starsift.sources.scratch import materialize
from starsift.sources.snapshot import Snapshot


def training_extract_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training columns for a deterministic sample of at most 50,000 reviews."""
    return sample_training_reviews(Snapshot(spark, folder).table("stored_reviews"))


def curate_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the reviews whose rating and polarity agree, with target labels."""
    return TrainingData.of(
        Snapshot(spark, folder).table("stored_reviews"), ["id"], utc_now()
    ).rows


def training_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts and balanced class weights for the curated reviews."""
    return class_balance(Snapshot(spark, folder).table("stored_reviews"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write a stratified 80/20 train/test split of the curated reviews."""
    snapshot = Snapshot(spark, folder)
    split_df = stratify.stratified_split(
        select_labelled_reviews(snapshot.table("stored_reviews"), "id"), ["id"]
    )
    output_path = snapshot.workspace.child("split")
    split_df.write.parquet(output_path, partitionBy="subset")
    return spark.read.schema(split_df.schema).parquet(output_path).drop("full_review")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the curated reviews to five stratified folds of equal size."""
    curated_df = select_labelled_reviews(
        Snapshot(spark, folder).table("stored_reviews"), "id"
    )
    return stratify.stratified_folds(curated_df, ["id"]).rows.select(
        "id", "target", "fold"
    )


def review_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each unigram, bigram and trigram in each stored review."""
    snapshot = Snapshot(spark, folder)
    corpus = build_review_corpus(
        snapshot.spread_table("stored_reviews", "id"), snapshot.stop_words
    )
    word_count = term_length("term").alias("words")
    return term_counts(corpus).select("id", "term", word_count, "occurrences")


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the most frequent terms in the curated reviews, with their IDF."""
    corpus = _build_curated_corpus(Snapshot(spark, folder))
    return materialize(vocabulary.fit_vocabulary(corpus), "vocabulary")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return TF-IDF weights, with one row per curated review and vocabulary term it contains."""
    corpus = _build_curated_corpus(Snapshot(spark, folder))
    idf_lookup = Dictionary(vocabulary.fit_vocabulary(corpus).select("term", "idf"))
    exploded_df = features(corpus, idf_lookup).select("id", inline("features"))
    return exploded_df.select("id", "term", col("value").alias("weight"))


def distinctive_terms_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most distinctive terms for each class of curated reviews."""
    doc_counts = vocabulary.documents_by_class(
        _build_curated_corpus(Snapshot(spark, folder))
    )
    return vocabulary.distinctive_terms(materialize(doc_counts, "term-documents"))


def _build_curated_corpus(snapshot: Snapshot) -> Corpus:
    curated_df = select_labelled_reviews(
        snapshot.spread_table("stored_reviews", "id"), "id"
    )
    return build_review_corpus(curated_df, snapshot.stop_words)
