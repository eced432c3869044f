"""Corpus operators with production settings, each taking a SparkSession and a data directory.

The directory contains `documents`, `labels`, `embeddings` and `pages`, each as `<name>.parquet`.
"""

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
    zeroifnull,
)

from starsift.llm import (
    exact_dedup,
    jaccard,
    language_model,
    line_dedup,
    mixing,
    pieces,
    suffix_dedup,
    top_k,
    toxicity,
    warc,
)
from starsift.llm.frames import word_count
from starsift.llm.piece_model import PieceModel
from starsift.sources.scratch import create_scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
IGNORE_WHITE_SPACE_RULE = exact_dedup.DedupRule(
    exact_dedup.without_white_space, prefer=length
)

# Arrow batches sent to Python use off-heap memory, up to 64 MB each by default.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1_800_000
# A single file below the upper bound usually has one row group, so only one core would process it.
_REPARTITION_BYTES_RANGE = range(4 << 20, 128 << 20)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector.

    Components are quantized in steps of 1/256.
    """

    def quantize(component: Column) -> Column:
        return floor(256 * component.cast("double"))

    vectors_df = (
        _table(spark, data_dir, "embeddings")
        .where(top_k.is_finite_vector(col("embedding")))
        .select("vec_id", transform("embedding", quantize).alias("embedding"))
    )
    return top_k.top_inner_products(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarize removed and retained text per document."""
    return suffix_dedup.remove_duplicate_spans(
        _read_documents(spark, data_dir), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix of up to three passes."""
    docs_df = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("words")
    )
    mix = mixing.mix_sources(
        docs_df, mixing.cyclic_weights(docs_df, SOURCE_WEIGHT_CYCLE), col("words")
    )
    return mix.usage().select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    marked_df = exact_dedup.mark_exact_duplicates(
        _table(spark, data_dir, "documents"), IGNORE_WHITE_SPACE_RULE
    )
    digest = lower(F.hex("sha256")).alias("text_sha256")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of three folds held out."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", _in_fold(1, 3).alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    similarity = jaccard.JaccardSimilarity(width=4, threshold=Fraction(85, 100))
    return jaccard.near_copy_groups(_read_documents(spark, data_dir), similarity)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_check(_read_documents(spark, data_dir))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability using models trained with one of seven folds held out."""
    docs_df = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = language_model.train_language_model(docs_df.where(~is_held_out))
    return language_model.score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of earlier lines in the corpus."""
    return line_dedup.remove_duplicate_lines(_read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and describe the records."""
    archive_path = create_scratch_folder(spark, "web-archive").location
    warc.write_archives(_table(spark, data_dir, "pages"), archive_path)
    return warc.describe_records(warc.read_archives(spark, archive_path)).drop("url")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the `labels` table, holding out one of three folds."""
    train_labels_df = _table(spark, data_dir, "labels").where(~_in_fold(1, 3))
    return toxicity.train_toxicity(
        _table(spark, data_dir, "documents"), train_labels_df
    )


def encode_and_check(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens`, `token_ids` and `round_trip`.

    By default, the model is loaded from the directory in the `TOKENIZER_DIR` environment variable.
    """
    model = PieceModel.load(
        model_path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    n_tokens = zeroifnull(array_size("token_ids")).cast("long").alias("n_tokens")
    return pieces.encode_and_verify(docs_df, model).select(
        "doc_id", n_tokens, "token_ids", "round_trip"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` maps to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, setting the Arrow batch size if the session has not configured one.

    The default is applied here because every job starts by calling this function.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for CPU-intensive work, repartitioning if the scan would leave cores idle."""
    docs_df = _table(spark, data_dir, "documents")
    if len(docs_df.inputFiles()) == 1:
        file_sizes = docs_df.select(
            docs_df.metadataColumn("_metadata")["file_size"]
        ).take(1)
        if file_sizes and file_sizes[0][0] in _REPARTITION_BYTES_RANGE:
            return docs_df.repartition(spark.sparkContext.defaultParallelism)
    return docs_df
