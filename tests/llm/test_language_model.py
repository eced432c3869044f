"""Test the baseline against plain token counts, and the mixer's probabilities on unseen text."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import language_model
from starsift.llm.context_mixing import Mixer
from starsift.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import (
    by_id,
    documents,
    tokenize_lowercase,
    build_edge_case_rows,
    generate_text,
)

PHRASES = [generate_text(seed, 4) for seed in range(60)]


def generate_phrase_text(seed: int) -> str:
    return (
        " ".join(random.Random(seed).choices(PHRASES, k=40))
        + " "
        + generate_text(seed, 10)
    )


TRAINING_ROWS = [
    *((seed, generate_phrase_text(seed)) for seed in range(300)),
    (400, "The THE É é"),
    *build_edge_case_rows(3000),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS))


@pytest.mark.parametrize("common_words", [20, 100_000])
def test_baseline_is_exact_regardless_of_joined_word_count(spark, model, common_words):
    counts = Counter(
        token
        for _, text in TRAINING_ROWS
        for token in [*tokenize_lowercase(text), None]
    )
    rows = [
        (1, generate_phrase_text(1000)),
        (2, "the É unheard-of"),
        (3, "x" * 300_000),
        *build_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*tokenize_lowercase(text), None]]
        log_probs = (
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in freqs
        )
        expected.append(
            (by_id(doc_id), len(freqs), sum(map(bool, freqs)), sum(log_probs))
        )
    scored = score_texts(documents(spark, rows), model, common_words).collect()
    actual = sorted(
        (by_id(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in scored
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in sorted(expected)]
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize("history", [b" the ", b"    \n", b"\xff\x00zq "])
def test_next_byte_probabilities_sum_to_one(model, history):
    ngrams = pa.array([history + bytes([byte]) for byte in range(256)])
    bits = Mixer(model.parameters).cost(model.predictors, ngrams, np.ones(256, bool))
    assert (2**-bits).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_text_scores_higher_than_shuffled_and_untrained_baselines(spark, model):
    text = generate_phrase_text(2000)
    rng = random.Random(1)
    words = text.split()
    texts = [
        text,
        " ".join(rng.sample(words, len(words))),
        "".join(rng.sample(text, len(text))),
    ]
    docs_df = documents(spark, enumerate(texts))
    original, word_shuffled, char_shuffled = (
        score_texts(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        original.bits_per_byte
        < 0.9 * word_shuffled.bits_per_byte
        < 0.5 * char_shuffled.bits_per_byte
    )
    untrained_df = score_texts(
        docs_df.where("doc_id = 0"), replace(model, parameters=Mixer().parameters)
    )
    assert original.score > untrained_df.first().score
    assert score_texts(
        docs_df.where("doc_id = 1"), model
    ).first().score == pytest.approx(word_shuffled.score)


@pytest.mark.parametrize("table_entries", [0, 500])
def test_scores_match_regardless_of_joined_context_count(
    spark, model, monkeypatch, table_entries
):
    monkeypatch.setattr(language_model, "_PAIRS_PER_BUCKET", 5000, raising=False)
    small_model = train_language_model(documents(spark, TRAINING_ROWS), table_entries)
    docs_df = documents(
        spark,
        enumerate(
            [
                generate_phrase_text(1),
                generate_phrase_text(2000),
                "the É unheard-of",
                None,
            ]
        ),
    )
    expected = dict(score_texts(docs_df, model).select("doc_id", "score").collect())
    actual = dict(
        score_texts(docs_df, small_model, common_words=5)
        .select("doc_id", "score")
        .collect()
    )
    assert actual == pytest.approx(expected)


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    empty_model = train_language_model(documents(spark, []))
    (row,) = score_texts(documents(spark, [(1, "some words")]), empty_model).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, 8)
    assert score_texts(documents(spark, []), empty_model).isEmpty()
