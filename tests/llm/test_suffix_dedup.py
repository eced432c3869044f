"""Test suffix sorting against `sorted` and span deduplication against brute-force window counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.suffix_dedup import remove_duplicate_spans
from starsift.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import documents, edited, build_edge_case_rows, generate_text

REPETITIVE_BYTES = st.lists(
    st.builds(
        bytes.__mul__,
        st.sampled_from([b"a", b"ab", b"\0", b"abc\xff"]),
        st.integers(1, 90),
    ),
    min_size=1,
    max_size=8,
).map(b"".join)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([1, 9, 62, 63, 100, 200]))
def test_concatenated_buckets_form_suffix_array(data, depth):
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), depth)
    suffix_array = np.concatenate(list(sorter.buckets(np.arange(len(data)))))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )

    suffix_array = suffix_array[suffix_array + depth <= len(data)]
    prefixes = [data[start : start + depth] for start in suffix_array]
    match_indices = [
        i for i in range(len(suffix_array) - 1) if prefixes[i] == prefixes[i + 1]
    ]
    assert (
        sorter.agreeing(suffix_array[:-1], suffix_array[1:]).tolist() == match_indices
    )


def brute_force(rows, min_length) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[doc_id, len(text), spans, deduped] += 1
    return results


def corpus(min_length: int) -> list[tuple]:
    letters = "".join(random.Random(1).choices("abcdefghijklmnop", k=4 * min_length))
    exact_span = letters[:min_length]
    short_span = letters[min_length + 1 : 2 * min_length]
    split_span = letters[-min_length:]
    texts = [
        f"{generate_text(seed, 30)} {generate_text(500, 150)} {generate_text(100 + seed, 30)}"
        for seed in range(40)
    ]
    texts += [edited(generate_text(501, 600), seed, 2) for seed in range(6)]
    texts += [
        f"1{exact_span}é",
        f"2{exact_span}è",
        f"3{short_span}4",
        f"5{short_span}6",
        short_span,
        short_span,
    ]
    texts += [
        split_span[:5],
        split_span[5:],
        split_span,
        "z" * min_length,
        "y" * (min_length + 1),
        "no " * 30_000,
    ]
    texts += [
        f"{generate_text(seed, 3)} {'again ' * (70 + seed)}" for seed in range(60)
    ]
    texts += [
        f"{generate_text(502, 90)}|{generate_text(503, 40)}|{generate_text(502, 90)}"
    ]
    return [*enumerate(texts), *build_edge_case_rows()]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(400, 1 << 20), (400, 3000), (24, 1 << 20)]
)
def test_span_deduplication_matches_brute_force(spark, length, bucket_bytes):
    rows = corpus(length)
    result_rows = remove_duplicate_spans(
        documents(spark, rows), length, bucket_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    )
    assert actual == brute_force(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
