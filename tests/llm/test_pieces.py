"""Tests for tokenization: round trips, and parity with SentencePiece and a reference Viterbi."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import pieces
from starsift.llm.piece_model import DoubleArray, PieceModel
from starsift.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import to_multiset, documents, build_edge_case_rows, generate_text

TEXTS = [
    "Hello world",
    "  two  spaces \n",
    "汉字 and \U0001f9ea",
    " ",
    "a" * 999,
    generate_text(1, 500),
]


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel.load(model_path)


@given(st.sets(st.binary(min_size=1, max_size=4)), st.binary(max_size=4))
def test_trie_contains_only_inserted_keys(keys, probe_key):
    values = {key: value for value, key in enumerate(keys)}
    trie = DoubleArray.build(values)

    def look_up(key: bytes) -> int:
        state = 0
        for byte in key:
            parent, state = state, trie.base[state] + byte
            if trie.check[state] != parent:
                return -1
        return trie.value[state]

    assert all(look_up(key) == values.get(key, -1) for key in [*keys, probe_key])


@settings(max_examples=100, deadline=None)
@given(
    text=st.text("the rnaigé▁汉\n", min_size=1, max_size=60) | st.sampled_from(TEXTS)
)
def test_encoding_finds_highest_scoring_segmentation(model, text):
    data, best_scores = f" {text}".encode(), [0.0]
    scores = dict(
        sorted(zip(model.surfaces, model.log_scores.tolist()), key=lambda pair: pair[1])
    )
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(0, end - 64), end) if data[start:end] in scores
        ]
        best_scores.append(
            max(best_scores[start] + scores[data[start:end]] for start in starts)
        )
    (ids,) = pieces.encode_texts(model, pa.array([text])).to_pylist()
    assert b"".join(model.surfaces[token_id] for token_id in ids) == data
    assert model.log_scores[ids].sum() == pytest.approx(best_scores[-1])


def test_encoding_is_independent_of_lattice_size(model, monkeypatch):
    expected = pieces.encode_texts(model, pa.array(TEXTS))
    monkeypatch.setattr(pieces, "_LATTICE_BYTES", 7)
    assert pieces.encode_texts(model, pa.array(TEXTS)) == expected


def test_unigram_encoding_score_matches_sentencepiece(model_path, tmp_path):
    # Later protobuf fields override earlier ones, so these bytes set the model type to unigram.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(model_path.read_bytes() + b"\x12\x02\x18\x01")
    reference = sentencepiece.SentencePieceProcessor(model_file=str(unigram_path))
    unigram = PieceModel.load(unigram_path)
    texts = ["Hello world", "a\tb\U0001f9ea", generate_text(2, 20)]
    for text, ids in zip(
        texts, pieces.encode_texts(unigram, pa.array(texts)).to_pylist()
    ):
        assert reference.decode(ids) == text
        assert (
            unigram.log_scores[ids].sum()
            == unigram.log_scores[reference.encode(text)].sum()
        )


def test_encode_decode_round_trip(spark, model):
    rows = [
        *enumerate([*TEXTS, "a literal ▁ marker", "ab" * 20_000]),
        *build_edge_case_rows(700_000),
    ]
    encoded_df = pieces.encode(documents(spark, rows), model)
    assert to_multiset(
        pieces.decode(encoded_df.drop("text"), model), "doc_id", "text"
    ) == Counter(rows)
    null_or_empty_df = encoded_df.where("doc_id IN (9001, 9002)").select(
        "doc_id", "token_ids"
    )
    assert dict(null_or_empty_df.collect()) == {9001: None, 9002: []}


def test_decode_handles_special_and_invalid_token_ids(spark, model):
    hello_id = model.surfaces.index(b" Hello")
    invalid_byte_id = int(model.byte_ids[0xFF])
    token_ids_df = spark.createDataFrame(
        [([1, hello_id, None, -4, 99_999, invalid_byte_id, 2],)], "token_ids array<int>"
    )
    assert pieces.decode(token_ids_df, model).first().text == "Hello�"


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.encode(documents(spark, []), model).collect() == []
