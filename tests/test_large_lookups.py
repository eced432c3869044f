"""Test that lookup tables too large to broadcast fall back to a join with identical results."""

import pytest

from starsift import queries
from starsift.operators import dictionary
from starsift.operators.dictionary import Dictionary
from starsift.operators.terms import Corpus, term_counts
from tests.support import values


def test_lookup_size_is_checked_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "MAX_LOCAL_ROWS", 10)
    assert Dictionary(spark.range(10)).local.num_rows == 10
    assert Dictionary(spark.range(10**12)).local is None
    assert (
        Dictionary(
            spark.range(3).selectExpr("repeat('x', 30000000 + id) AS word")
        ).local
        is None
    )


def test_unicode_tokenization_is_independent_of_stop_word_table_size(
    spark, monkeypatch
):
    text = "the \U00031350\U00031351 old \U0001e290\U0001e291 İstanbul ΟΔΟΣ"
    reviews_df = spark.createDataFrame([(1, text)], "id long, review string")

    def extract_terms() -> list[str]:
        stop_words = Dictionary(spark.sql("SELECT 'the' AS word"))
        return values(
            term_counts(Corpus.of(reviews_df, ["id"], "review", stop_words)), "term"
        )

    broadcast_terms = extract_terms()
    monkeypatch.setattr(dictionary, "MAX_LOCAL_ROWS", 0)
    assert extract_terms() == broadcast_terms and len(broadcast_terms) == 12
