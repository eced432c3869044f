"""Convert raw documents to token ids: filter toxic texts, deduplicate, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the table directory. Its output is
materialized as Parquet in shared storage, so losing an executor only reruns tasks of one stage.

Edge cases: each stage inherits its operator's handling of nulls, empty and very long texts, ties
and duplicate rows, as noted in its docstring. Empty input produces empty output. Extra columns
of any name pass through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import exact_dedup, jaccard, mixing, queries, toxicity
from starsift.llm.frames import word_count
from starsift.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `sf_dir` labels. Empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Null and blank compare equal."""
    return exact_dedup.drop_exact_duplicates(docs, queries.IGNORE_WHITE_SPACE_RULE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates.

    Uses Jaccard similarity on five-word shingles with a 0.8 threshold. Empty texts are kept.
    """
    return jaccard.drop_near_duplicates(docs, jaccard.JaccardSimilarity())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build an ordered, source-weighted sample with the input's word count as its budget.

    A document appears at most three times. Empty documents are excluded.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    return mixing.mix_sources(docs, weights, word_count()).sequence()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check the round trip. Null texts have no ids."""
    return queries.encode_and_check(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs
