"""TF-IDF vectorization with a fixed vocabulary: (1 + ln count) * idf, L2-normalized.

A vocabulary that fits in memory is sent to the executors, which avoids a shuffle. A larger one is
joined to the per-text term counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    ln,
    map_from_entries,
    sqrt,
    struct,
)

from starsift.functions.arrow_text import (
    TermCounts,
    TermOccurrences,
    count,
    group_by_text,
    filter_to_vocabulary,
    to_struct_array,
    terms,
)
from starsift.operators.dictionary import Dictionary
from starsift.operators.terms import Corpus, term_counts


def features(corpus: Corpus, vocabulary: Dictionary) -> DataFrame:
    """Return each text's key and a `features` array of its in-vocabulary terms.

    Each element has the vocabulary's columns (including `term` and `idf`), `occurrences` and
    `value`. A text with no vocabulary terms either has an empty array or is omitted.
    """
    if vocabulary.local is None:
        l2_norm = sqrt(F.sum(_raw_tfidf() ** 2).over(Window.partitionBy(corpus.key)))
        feature_struct = struct(*vocabulary.frame.columns, "occurrences", "value")
        return (
            term_counts(corpus)
            .join(vocabulary.frame, "term")
            .withColumn("value", _raw_tfidf() / l2_norm)
            .groupBy(corpus.key)
            .agg(collect_list(feature_struct).alias("features"))
        )

    local_terms = vocabulary.local
    stop_words = corpus.stop_words
    fields_ddl = "".join(
        f"{name}: {dtype}, " for name, dtype in vocabulary.frame.dtypes
    )

    @arrow_udf(f"array<struct<{fields_ddl}occurrences: bigint, value: double>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        count_matrix, tfidf = _compute_batch_tfidf(
            terms(texts, stop_words), local_terms
        )
        columns = {
            name: local_terms[name].combine_chunks().take(count_matrix.codes)
            for name in local_terms.column_names
        }
        feature_structs = to_struct_array(
            **columns, occurrences=count_matrix.counts, value=tfidf
        )
        return group_by_text(count_matrix.rows, len(texts), feature_structs)

    return corpus.rows.select(
        *corpus.key, vectorize.asNondeterministic()("text").alias("features")
    )


def with_term_sums(corpus: Corpus, model_terms: Dictionary) -> DataFrame:
    """Add `term_sums`, a map from `model_id` to the dot product of TF-IDF values and weights.

    Each text is tokenized once for all models. A model with no matching terms has no entry.
    """
    if model_terms.local is None:
        term_sum = F.sum(_raw_tfidf() * col("weight")) / sqrt(F.sum(_raw_tfidf() ** 2))
        entries = collect_list(struct("model_id", "term_sum"))
        term_sums = (
            term_counts(corpus)
            .join(model_terms.frame, "term")
            .groupBy(*corpus.key, "model_id")
            .agg(term_sum.alias("term_sum"))
            .groupBy(corpus.key)
            .agg(map_from_entries(entries).alias("term_sums"))
        )
        return corpus.rows.join(term_sums, corpus.key, "left")

    # Sort by term so that floating-point sums are reproducible regardless of storage order.
    local_terms = model_terms.local.sort_by("term")
    stop_words = corpus.stop_words
    model_ids = pc.unique(local_terms["model_id"])
    models = [
        local_terms.filter(pc.equal(local_terms["model_id"], model_id))
        for model_id in model_ids
    ]

    @arrow_udf("array<struct<model_id: bigint, term_sum: double>>")
    def compute_term_sums(texts: pa.Array) -> pa.Array:
        ngrams = terms(texts, stop_words)
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for model_index, model in enumerate(models):
            count_matrix, tfidf = _compute_batch_tfidf(ngrams, model)
            matched_rows = np.flatnonzero(np.bincount(count_matrix.rows))
            term_sums = np.bincount(
                count_matrix.rows,
                tfidf * model["weight"].to_numpy()[count_matrix.codes],
            )
            results.append(
                (
                    matched_rows,
                    np.full(len(matched_rows), model_index),
                    term_sums[matched_rows],
                )
            )
        rows, model_indices, term_sums = map(np.concatenate, zip(*results))
        order = np.argsort(rows, kind="stable")
        entries = to_struct_array(
            model_id=model_ids.take(model_indices[order]), term_sum=term_sums[order]
        )
        return group_by_text(rows[order], len(texts), entries)

    term_sums = map_from_entries(compute_term_sums.asNondeterministic()("text"))
    return corpus.rows.withColumn("term_sums", term_sums)


def compute_normalized_tfidf(count_matrix: TermCounts, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF values for a batch. `count_matrix.codes` indexes into `idf`."""
    raw_tfidf = (1 + np.log(count_matrix.counts)) * idf[count_matrix.codes]
    return (
        raw_tfidf
        / np.sqrt(np.bincount(count_matrix.rows, raw_tfidf * raw_tfidf))[
            count_matrix.rows
        ]
    )


def _raw_tfidf() -> Column:
    return (1 + ln("occurrences")) * col("idf")


def _compute_batch_tfidf(
    ngrams: TermOccurrences, vocabulary: pa.Table
) -> tuple[TermCounts, np.ndarray]:
    count_matrix = count(filter_to_vocabulary(ngrams, vocabulary["term"]))
    return count_matrix, compute_normalized_tfidf(
        count_matrix, vocabulary["idf"].to_numpy()
    )
