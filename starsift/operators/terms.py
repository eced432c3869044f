"""Extraction and counting of unigrams, bigrams and trigrams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from starsift.functions.arrow_text import (
    MAX_NGRAM_LENGTH,
    count,
    group_by_text,
    terms,
    to_numpy,
    words,
)
from starsift.operators.dictionary import Dictionary

_EMPTY_WORDS = pa.array([], pa.string())
_NULL_TERM = pa.nulls(1, pa.int64())

# Cap the output batch size: keys are repeated for every term, and long texts yield too many terms
# to materialize at once.
_OUTPUT_BATCH_ROWS = 50_000

# The minimum number of texts that justifies a task, and the approximate number in Spark's smallest
# file split.
_MIN_TEXTS_PER_TASK = 2_000
_TEXTS_PER_SCAN_TASK = 30_000


@dataclass(frozen=True)
class Corpus:
    """A DataFrame with a `text` column, its unique key, and the stop words still to be removed."""

    rows: DataFrame
    key: list[str]
    stop_words: pa.Array

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        text_column: str,
        stop_words: Dictionary,
    ) -> "Corpus":
        """Build a corpus from a text column.

        A stop word list that fits in memory is applied during tokenization. A larger one is
        applied up front, with an anti join on the same tokens.
        """
        key_columns = list(key_columns)
        if stop_words.local is not None:
            local_stop_words = stop_words.local["word"].combine_chunks()
            return cls(
                df.withColumn("text", col(text_column)), key_columns, local_stop_words
            )

        @arrow_udf("array<string>")
        def tokenize(texts: pa.Array) -> pa.Array:
            tokens = words(texts, _EMPTY_WORDS)
            return group_by_text(
                tokens.rows, len(texts), tokens.values.take(tokens.codes)
            )

        ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
        filtered_texts = (
            df.select(
                *key_columns,
                posexplode(tokenize(text_column)).alias("position", "word"),
            )
            .join(stop_words.frame, "word", "left_anti")
            .groupBy(key_columns)
            .agg(array_join(ordered_words, " ").alias("text"))
        )
        return cls(
            df.join(filtered_texts, key_columns, "left"), key_columns, _EMPTY_WORDS
        )

    def where(self, condition: Column) -> "Corpus":
        return replace(self, rows=self.rows.where(condition))

    def spread(self, num_texts: int) -> "Corpus":
        """Repartition the corpus if scanning roughly `num_texts` texts would leave cores idle."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_cores, num_texts // _MIN_TEXTS_PER_TASK)
        if num_partitions < 2 * (1 + num_texts // _TEXTS_PER_SCAN_TASK):
            return self
        return replace(self, rows=self.rows.repartition(num_partitions, *self.key))


def term_length(term: Column | str) -> Column:
    """Return the number of words in a term."""
    return octet_length(term) - octet_length(F.replace(term, lit(" "))) + 1


def term_counts(
    corpus: Corpus, *passthrough_columns: str, longest: int = MAX_NGRAM_LENGTH
) -> DataFrame:
    """Return one row per text and distinct `term` with its `occurrences`, without a shuffle."""
    columns = [*corpus.key, *passthrough_columns]
    stop_words = corpus.stop_words

    def explode_term_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = terms(batch["text"], stop_words, longest)
            count_matrix = count(ngrams)
            for start in range(0, len(count_matrix.rows), _OUTPUT_BATCH_ROWS):
                rows, codes, counts = (
                    array[start : start + _OUTPUT_BATCH_ROWS] for array in count_matrix
                )
                yield (
                    batch.select(columns)
                    .take(rows)
                    .append_column("term", ngrams.values.take(codes))
                    .append_column("occurrences", pa.array(counts))
                )

    schema = (
        f"{corpus.rows.select(columns).schema.toDDL()}, term string, occurrences bigint"
    )
    return corpus.rows.select(*columns, "text").mapInArrow(explode_term_counts, schema)


def partial_term_totals(
    corpus: Corpus, group: Column | None = None, negligible_share: float = 0.0
) -> DataFrame:
    """Compute per-batch `doc_count` and `total_count` by `group` and `term`, to be summed later.

    `group` is a small integer such as a class label or fold index. Terms with at most
    `negligible_share` of a batch's occurrences are combined under a null term, which undercounts
    each term by at most that fraction of all occurrences.
    """
    stop_words = corpus.stop_words

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = terms(batch["text"], stop_words)
            count_matrix = count(ngrams)
            group_ids = to_numpy(batch["group"])[count_matrix.rows]
            for group_id in pc.unique(batch["group"]):
                codes, counts = (
                    array[group_ids == group_id.as_py()] for array in count_matrix[1:]
                )
                totals = np.bincount(codes, counts).astype(np.int64)
                frequent_codes = np.flatnonzero(
                    totals > negligible_share * totals.sum()
                )
                columns = {
                    "group": pa.repeat(group_id, len(frequent_codes) + 1),
                    "term": ngrams.values.take(
                        pa.concat_arrays([pa.array(frequent_codes), _NULL_TERM])
                    ),
                    "doc_count": np.append(np.bincount(codes)[frequent_codes], 0),
                    "total_count": np.append(
                        totals[frequent_codes],
                        totals.sum() - totals[frequent_codes].sum(),
                    ),
                }
                yield pa.record_batch(columns)

    input_df = corpus.rows.select(
        (lit(0) if group is None else group).alias("group"), "text"
    )
    schema = "group int, term string, doc_count bigint, total_count bigint"
    return input_df.mapInArrow(aggregate_batches, schema).where("total_count > 0")
