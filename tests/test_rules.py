"""Tests for field-level parsing, cleaning and scoring rules against hand-computed results."""

import hashlib
import math
import re
import sys
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsift.functions import arrow_text
from starsift.functions.dates import parse_timestamp
from starsift.functions.numbers import first_number_or_zero, strict_double, strict_int
from starsift.functions.text import clean_text
from starsift.operators.dictionary import Dictionary
from starsift.operators.polarity import with_polarity
from starsift.operators.transform import parse_fields
from starsift.schemas import LEXICON_ENTRY_SCHEMA, RAW_REVIEW_SCHEMA, create_local_df
from tests.awkward import build_static_tables
from tests.support import frame, values


def create_texts_df(spark, texts):
    return create_local_df(spark, {"text": "string"}, [(text,) for text in texts])


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            first_number_or_zero,
            {"Rated 4 out of 5": 4, "1,204": 1, "-7": 7, "9" * 19: 0, None: 0},
        ),
        (strict_int, {" -07 ": -7, "4.0": None, "2147483648": None, "4\n": None}),
        (
            strict_double,
            {"-.5e1": -5.0, "0,73": None, "NaN": None, "1e999": None, "1f": None},
        ),
        (clean_text, {" a \r\n\xa0b\x1c": "a b", "\t": "", "a​b": "a​b", None: None}),
        (
            parse_timestamp,
            {
                "2024-03-05": datetime(2024, 3, 5),
                "2024-03-05T01:20:30.5+07:00": datetime(
                    2024, 3, 4, 18, 20, 30, 500_000
                ),
                "MARCH 5, 2024": datetime(2024, 3, 5),
                "2023-02-29": None,
                "05/03/2024": None,
                "2262-01-01": None,
            },
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["false", "true"])
def test_parsers_handle_valid_and_invalid_strings(spark, rule, expected, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert (
            dict(
                create_texts_df(spark, expected).select("text", rule("text")).collect()
            )
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_spark_and_arrow_split_on_same_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    text = "x".join(characters)
    tokens = arrow_text.pieces(pa.array([text]))
    assert tokens.values.take(tokens.codes).to_pylist() == text.split()
    assert create_texts_df(spark, [text]).select(clean_text("text")).first()[
        0
    ] == " ".join(text.split())


def test_review_id_hashes_name_rating_date_and_title_prefix(spark):
    records = [
        {"row_id": 1, "review_title": " A\ntitle "},
        {
            "row_id": 2,
            "reviewer_name": "Zoë",
            "rating": "Rated 4",
            "review_date": "2024-03-05T23:00:00-02:00",
            "review_title": "😀" * 51,
        },
    ]
    keys = ["nan|0|NaT|A title", "Zoë|4|2024-03-06|" + "😀" * 50]
    ids = values(parse_fields(frame(spark, RAW_REVIEW_SCHEMA, records)), "row_id", "id")
    assert [id_ for _, id_ in ids] == [
        hashlib.sha256(key.encode()).hexdigest() for key in keys
    ]


# Lexicon valences: 'good' = 1.9, 'bad' = -2.5, 'kind' = 2.4, 'bomb' = -2.2.
PLAIN_VALENCES = {
    "": 0,
    "nothing!!!": 0,
    "(good)": 1.9,
    "GOOD stuff": 1.9 + 0.733,
    "GOOD STUFF": 1.9,
    "very bad": -2.5 - 0.293,
    "very far from good": 1.9 + 0.293 * 0.9,
    "very far away from good": 1.9,
    "not a very good": (1.9 + 0.293) * -0.74,
    "good but bad": 1.9 * 0.5 - 2.5 * 1.5,
    "good!!!!!": 1.9 + 4 * 0.292,
    "bad?": -2.5,
    "bad???": -2.5 - 0.54,
}
PHRASE_VALENCES = {
    "never so good": ((1.9 + 0.293) * -0.74, (1.9 + 0.293) * 1.5),
    "the bomb": (-2.2, 3.0),
    "least good": (1.9, 1.9 * -0.74),
    "at least good": (1.9, 1.9),
    "kind of": (2.4, 0),
}


@pytest.mark.parametrize("special_phrases", [False, True])
def test_polarity(spark, special_phrases):
    lexicon = Dictionary(
        frame(spark, LEXICON_ENTRY_SCHEMA, build_static_tables()["polarity_lexicon"])
    )
    valences = PLAIN_VALENCES | {
        t: pair[special_phrases] for t, pair in PHRASE_VALENCES.items()
    }
    texts_df = create_texts_df(spark, valences).coalesce(1)

    scored_df = with_polarity(texts_df, ["text"], col("text"), lexicon, special_phrases)

    assert dict(scored_df.collect()) == {
        text: round(valence / math.sqrt(valence**2 + 15), 4)
        for text, valence in valences.items()
    }


@given(st.lists(st.none() | st.text("abAB_1½İΣßé好 \n\xa0'-", max_size=30), max_size=5))
@settings(max_examples=500, deadline=None)
def test_terms_are_unigrams_bigrams_and_trigrams(texts):
    expected = Counter()
    for row, text in enumerate(texts):
        words = [
            word for word in re.findall(r"\w\w+", (text or "").lower()) if word != "ab"
        ]
        for n in (1, 2, 3):
            starts = range(len(words) - n + 1)
            expected.update(
                (row, " ".join(words[start : start + n])) for start in starts
            )

    ngrams = arrow_text.terms(pa.array(texts, pa.string()), pa.array(["ab"]))
    rows, codes, counts = arrow_text.count(ngrams)
    assert (
        dict(zip(zip(rows, ngrams.values.take(codes).to_pylist()), counts)) == expected
    )
