"""Test the filtered Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starsift.llm.jaccard import (
    JaccardSimilarity,
    drop_near_duplicates,
    near_copy_groups,
    similar_pairs,
)
from tests.llm.corpus import (
    to_multiset,
    by_id,
    documents,
    edited,
    find_connected_components,
    tokenize_lowercase,
    build_edge_case_rows,
    generate_text,
)


def corpus() -> list[tuple]:
    rng, texts = random.Random(5), []
    for seed in range(25):
        base = generate_text(seed, rng.randint(20, 200))
        texts += [
            edited(base, rng.random(), rng.randint(0, 6))
            for _ in range(rng.randint(1, 6))
        ]
    texts += [edited(generate_text(100, 150), seed, 1 + seed % 5) for seed in range(60)]
    texts += [
        f"{generate_text(101, 60)} {generate_text(200 + seed, seed)}"
        for seed in range(30)
    ]
    words = generate_text(102, 300).split()
    texts += [" ".join(words[start : start + 150]) for start in range(0, 150, 10)]
    texts += [" ".join(words[:length]) for length in (19, 20, 23, 24)]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É a",
        "é a",
        "go " * 50,
        "go " * 9,
    ]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *build_edge_case_rows()]


def brute_force(rows, similarity):
    shingle_sets = []
    for _, text in rows:
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= similarity.threshold * (len(a) + len(b) - overlap)
    ]
    return shingle_sets, find_connected_components(len(rows), edges), edges


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(4, Fraction(85, 100)), JaccardSimilarity(2, Fraction(1, 2))],
)
def test_groups_match_brute_force(spark, similarity):
    rows = corpus()
    expected = Counter(
        (doc_id, len(shingles), min((rows[i][0] for i in group), key=by_id), len(group))
        for (doc_id, _), shingles, group in zip(
            rows, *brute_force(rows, similarity)[:2]
        )
    )
    assert to_multiset(near_copy_groups(documents(spark, rows), similarity)) == expected


def test_keeps_one_row_per_group(spark):
    rows = corpus()
    docs_df = documents(spark, rows)
    groups = set(map(frozenset, brute_force(rows, JaccardSimilarity())[1]))
    expected = [
        min((rows[i] for i in group), key=lambda row: by_id(row[0])) for group in groups
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_shingle_set_pairs_expand_to_all_similar_document_pairs(spark):
    rows = list(enumerate(text for _, text in corpus()))
    pairs_df, members_df = similar_pairs(documents(spark, rows))
    set_pairs = set(map(frozenset, pairs_df.collect()))
    set_ids = dict(members_df.dropna().collect())
    edges = [
        (i, j)
        for i, j in combinations(sorted(set_ids), 2)
        if set_ids[i] == set_ids[j] or {set_ids[i], set_ids[j]} in set_pairs
    ]
    assert edges == brute_force(rows, JaccardSimilarity())[2]


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(documents(spark, [])).isEmpty()
