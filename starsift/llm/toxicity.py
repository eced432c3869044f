"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled text.

A labelled text is a sentence or a whole document. A clean label applies to every word, but a toxic
label does not identify which words are toxic. Training therefore alternates between two steps, as
in multiple-instance learning (Andrews, Tsochantaridis and Hofmann, NIPS 2002): Spark finds the
highest-margin words of every labelled text, and the `string_kernel` SVM learns to separate those
of toxic texts from those of clean ones. A text's score is a logistic function of its highest
margins, so toxic words are not diluted in long texts.

Case and punctuation within a word are ignored, and a run of space-separated letters counts as a
word. The kernel tolerates inserted letters and digits.

Edge cases:
- A null or empty text is scored as having no toxic words.
- Texts are never truncated, and very long words are split into overlapping chunks.
- A score equal to the threshold is rejected.
- Labels with a null ID or value are ignored. An ID or text with conflicting labels is toxic.
- All scores are 0.5 unless the training data contains both classes.
- A row's score depends only on its text, not on its ID or number of duplicates.
- Empty input produces an empty result.
- Other columns do not affect scoring, regardless of their names.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from starsift.llm import arrays
from starsift.llm.frames import CountedFrame, text_or_empty
from starsift.llm.string_kernel import KernelMachine, fit_machine
from starsift.sources.scratch import materialize, stage

THRESHOLD = 0.7

_MAX_WORD_LENGTH = 24
_MIN_SPACED_LETTERS = 3
_SEED_NGRAM_LENGTH = 5
_NUM_TOP_WORDS = 8
_NUM_REFITS = 3
_COST = 4.0
_NUM_MARGIN_FEATURES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic regression weights for a text's `_margin_features`."""

    machine: KernelMachine
    calibration: np.ndarray

    def score(self) -> Column:
        """Return the toxicity score of `text` in [0, 1], calibrated for balanced classes."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(_margin_features(self.machine, texts) @ self.calibration)
            )

        return arrow_udf(score_batch, "double")(make_valid_utf8(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(model.score() < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 10_000,
    num_landmarks: int = 768,
    num_clean_seeds: int = 4000,
) -> ToxicityModel:
    """Train a toxicity model from `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    At most `texts_per_class` labelled texts are sampled from each class by ID hash, and the
    highest-margin words of every sampled text are used for fitting. The initial negative examples
    are the `num_clean_seeds` most frequent words in clean texts, with ties broken by hash.
    """
    sample, metrics = stage(
        _labelled_sample(docs, labels, texts_per_class),
        "labelled-texts",
        mixed=F.max("toxic") & ~F.min("toxic"),
    )
    toxic_words, clean_words = (
        _seed_words(sample, num_clean_seeds) if metrics["mixed"] else ({}, {})
    )
    if not toxic_words or not clean_words:
        empty_svm = KernelMachine(np.zeros(0, np.uint32), np.zeros(0, np.float32), 0.0)
        return ToxicityModel(empty_svm, np.zeros(_NUM_MARGIN_FEATURES + 1))

    svm = _fit_word_classifier(toxic_words, clean_words, num_landmarks)
    for _ in range(_NUM_REFITS):
        top_words = sample.mapInArrow(
            partial(_top_margin_words, svm), "toxic boolean, word string, margin float"
        )
        word_stats = top_words.groupBy("toxic", "word").agg(
            count("*").alias("texts"), F.max("margin").alias("margin")
        )
        word_stats = materialize(word_stats, "worst-words")
        toxic_words = _collect_top_words(word_stats.where("toxic"), "texts")
        hard_negatives = _collect_top_words(word_stats.where("NOT toxic"), "margin")
        # Put the hard negatives first so they are selected as landmarks.
        clean_words = hard_negatives | clean_words | hard_negatives
        svm = _fit_word_classifier(toxic_words, clean_words, num_landmarks)
    return ToxicityModel(svm, _calibrate(sample, svm))


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, texts_per_class: int
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    toxic_labels, clean_labels = (
        valid_labels.where(condition).orderBy(xxhash64("doc_id")).limit(texts_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .join(
            CountedFrame(toxic_labels.union(clean_labels), 2 * texts_per_class).lookup,
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .repartition(num_partitions)
    )


def _words(texts: pa.Array) -> arrays.EncodedWords:
    """Tokenize into lowercase alphanumeric words, appending spaced-out letter runs as words."""
    tokens = arrays.encode_words(pc.ascii_split_whitespace(texts))
    lowercased = pc.utf8_lower(tokens.distinct)
    has_punctuation = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_punctuation), r"[^\pL\pN]+", ""
    )
    vocab = pc.replace_with_mask(lowercased, has_punctuation, stripped)
    lengths = pc.utf8_length(vocab).to_numpy()

    letter_positions = np.flatnonzero((lengths == 1)[tokens.codes])
    text_indices = np.searchsorted(tokens.offsets, letter_positions, "right") - 1
    run_starts = np.flatnonzero(
        arrays.run_start_mask(
            letter_positions - np.arange(len(letter_positions)) + text_indices
        )
    )
    runs = arrays.to_list_array(
        vocab.take(tokens.codes[letter_positions]),
        np.append(run_starts, len(letter_positions)),
    )
    is_spaced_word = arrays.value_lengths(runs) >= _MIN_SPACED_LETTERS
    joined_words = pc.binary_join(runs.filter(is_spaced_word), "")
    joined_text_indices = text_indices[run_starts[is_spaced_word]]

    encoded = pa.concat_arrays([vocab, joined_words]).dictionary_encode()
    codes = np.insert(
        tokens.codes,
        tokens.offsets[joined_text_indices + 1],
        len(vocab) + np.arange(len(joined_words)),
    )
    offsets = tokens.offsets + arrays.lengths_to_offsets(
        np.bincount(joined_text_indices, minlength=len(texts))
    )
    return _split_long_words(
        arrays.EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[codes], offsets
        )
    )


def _split_long_words(words: arrays.EncodedWords) -> arrays.EncodedWords:
    """Split words longer than `_MAX_WORD_LENGTH` into chunks with 50% overlap."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    stride = _MAX_WORD_LENGTH // 2
    is_too_long = lengths > _MAX_WORD_LENGTH
    extra_chunks = [
        [
            word[start : start + _MAX_WORD_LENGTH]
            for start in range(stride, len(word) - stride, stride)
        ]
        for word in words.distinct.filter(is_too_long).to_pylist()
    ]
    extra_counts = np.zeros(len(lengths), np.int64)
    extra_counts[is_too_long] = [len(chunks) for chunks in extra_chunks]
    positions = np.flatnonzero(is_too_long[words.codes])
    insert_counts = extra_counts[words.codes[positions]]
    new_codes = len(lengths) + arrays.ranges(
        arrays.lengths_to_offsets(extra_counts)[words.codes[positions]], insert_counts
    )
    positions = np.repeat(positions, insert_counts)
    first_chunks = pc.utf8_slice_codeunits(words.distinct, 0, _MAX_WORD_LENGTH)
    return arrays.EncodedWords(
        pa.concat_arrays(
            [first_chunks, pa.array(extra_chunks, pa.list_(pa.string())).flatten()]
        ),
        np.insert(words.codes, positions, new_codes),
        words.offsets + np.searchsorted(positions, words.offsets),
    )


def _word_slices(texts: pa.Array) -> Iterator[tuple[slice, arrays.EncodedWords]]:
    for rows in arrays.iter_batch_slices(texts):
        yield rows, _words(texts[rows].cast(pa.string()))


def _margin_features(svm: KernelMachine, texts: pa.Array) -> np.ndarray:
    """Return each text's mean margin over its top 1, top 2 and top 1% of words, and a bias term."""
    features = np.ones((len(texts), _NUM_MARGIN_FEATURES + 1))
    for rows, words in _word_slices(texts):
        shifted_margins = (np.clip(svm.margins(words.distinct), -1, 1) + 1)[words.codes]
        for row, text_margins in enumerate(
            np.split(shifted_margins, words.offsets[1:-1]), rows.start
        ):
            text_margins.sort()
            k_values = 1, 2, max(2, len(text_margins) // 100)
            features[row, :-1] = [text_margins[-k:].sum() / k - 1 for k in k_values]
    return features


def _seed_words(
    sample: DataFrame, num_clean_seeds: int
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the initial toxic and clean training words.

    Toxic seeds are the words of toxic texts whose n-grams have the highest toxic-to-clean odds.
    Clean seeds are the most frequent words in clean texts.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        chunks = (words for _, words in _word_slices(texts))
        return pa.concat_arrays(
            [arrays.to_list_array(w.distinct.take(w.codes), w.offsets) for w in chunks]
        )

    distinct_words = array_distinct(arrow_udf(tokenize, "array<string>")("text"))
    text_words = sample.select(
        "toxic", xxhash64("text").alias("text_no"), distinct_words.alias("words")
    )
    text_words = text_words.select(
        "toxic", "text_no", explode_outer("words").alias("word")
    ).where("word != ''")
    word_counts = text_words.groupBy("word").agg(
        count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias("texts")
    )
    word_counts = materialize(word_counts, "labelled-words")

    padded = concat(lit(" "), "word", lit(" "))
    starts = sequence(lit(1), greatest(length(padded) - _SEED_NGRAM_LENGTH + 1, lit(1)))
    ngrams = word_counts.withColumn("at", explode(starts)).withColumn(
        "gram", substring(padded, "at", _SEED_NGRAM_LENGTH)
    )
    ngram_odds = ngrams.groupBy("gram").agg(
        ((F.sum("in_toxic") - 0.5) / (F.sum("texts") + 2)).alias("odds")
    )
    candidates = ngrams.where("in_toxic > 0").join(ngram_odds.where("odds > 0"), "gram")
    candidates = candidates.groupBy("word").agg(F.max("odds").alias("odds"))

    odds_window = Window.partitionBy("text_no").orderBy(desc("odds"), "word")
    toxic_seeds = (
        text_words.where("toxic")
        .join(candidates, "word")
        .withColumns(
            {
                "place": row_number().over(odds_window),
                "best": first("odds").over(odds_window),
            }
        )
        .where((col("place") <= _NUM_TOP_WORDS) & (2 * col("odds") >= col("best")))
        .groupBy("word")
        .agg(count("*").alias("texts"))
    )
    return _collect_top_words(toxic_seeds, "texts"), _collect_top_words(
        word_counts.where("texts > 0"), "texts", num_clean_seeds
    )


def _top_margin_words(
    svm: KernelMachine, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the highest-margin words of each text.

    For toxic texts, words after the first are included only if their margin is positive.
    """
    for batch in batches:
        for rows, words in _word_slices(batch["text"]):
            margins, labels, top_codes = (
                svm.margins(words.distinct),
                batch["toxic"][rows],
                [],
            )
            for codes, is_toxic in zip(
                np.split(words.codes, words.offsets[1:-1]), labels.to_pylist()
            ):
                codes = codes[np.argsort(-margins[codes], kind="stable")]
                codes = codes[arrays.run_start_mask(codes)][:_NUM_TOP_WORDS]
                top_codes.append(
                    codes[: max(1, (margins[codes] > 0).sum())] if is_toxic else codes
                )
            text_indices, codes = arrays.parent_indices(
                [len(codes) for codes in top_codes]
            ), np.concatenate(top_codes)
            columns = [
                labels.take(text_indices),
                words.distinct.take(codes),
                margins[codes],
            ]
            yield pa.record_batch(columns, ["toxic", "word", "margin"])


def _collect_top_words(
    words: DataFrame, sort_col: str, limit: int | None = None
) -> dict[str, int]:
    """Collect a mapping from word to text count, ordered by `sort_col` descending."""
    sorted_words = words.orderBy(desc(sort_col), xxhash64("word")).select(
        "word", "texts"
    )
    return dict(sorted_words.collect() if limit is None else sorted_words.take(limit))


def _fit_word_classifier(
    toxic_words: dict[str, int], clean_words: dict[str, int], num_landmarks: int
) -> KernelMachine:
    landmark_candidates = dict.fromkeys(
        [*list(toxic_words)[: (num_landmarks + 1) // 2], *clean_words]
    )
    return fit_machine(
        pa.array([*toxic_words, *clean_words]),
        np.repeat([1, -1], [len(toxic_words), len(clean_words)]),
        _COST * np.sqrt([*toxic_words.values(), *clean_words.values()]),
        pa.array(list(landmark_candidates)[:num_landmarks]),
    )


def _calibrate(sample: DataFrame, svm: KernelMachine) -> np.ndarray:
    """Fit a class-balanced logistic regression on the margin features using Newton's method."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_margin_features(svm, texts)), pa.list_(pa.float64()))

    features_col = arrow_udf(extract_features, "array<double>")("text").alias(
        "evidence"
    )
    table = sample.select("toxic", features_col).toArrow()
    features = np.stack(table["evidence"].to_numpy())
    labels = table["toxic"].to_numpy()
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    coefs = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (probs - labels)) + coefs
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
