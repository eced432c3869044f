"""Test that source mixing meets its targets, both overall and in every prefix of the sequence."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starsift.llm.frames import word_count
from starsift.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpus import (
    to_multiset,
    documents,
    tokenize_lowercase,
    build_edge_case_rows,
    generate_text,
)

MAX_WORDS = 12
DOCUMENTS_BY_SOURCE = {"A": 10, "B": 600, "a": 200, "é": 40, None: 150}
WEIGHTS = {"A": 5.0, "B": 2.0, "a": 1.0, "é": 5.0, None: 2.0}
SOURCES = [
    source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    (i, generate_text(i, 1 + i % MAX_WORDS), source) for i, source in enumerate(SOURCES)
]


def mixed(docs_df, **options):
    return mix_sources(
        docs_df, cyclic_weights(docs_df, (5, 2, 1)), word_count(), **options
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mixed(documents(spark, ROWS))


def expected_targets() -> dict:
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(text.split())
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    assert dict(cyclic_weights(documents(spark, ROWS), (5, 2, 1)).collect()) == WEIGHTS


def test_targets_are_capped_redistributed_and_met(mix):
    usage = mix.usage().collect()
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.row.source] += row.taken
        assert row.copies <= 3 and abs(row.copies - row.target / row.source_size) <= 1
    assert {row.row.source: row.target for row in usage} == pytest.approx(
        expected_targets()
    )
    assert sampled_words == pytest.approx(expected_targets(), abs=2 * MAX_WORDS)
    assert 0 <= sum(row.size for row in usage) - sampled_words.total() < MAX_WORDS


def test_sequence_is_ordered_by_virtual_finish_time(mix):
    targets = expected_targets()
    cumulative_words = Counter()
    finish_times = []
    sequence = mix.sequence().collect()
    for row in sequence:
        cumulative_words[row.source] += len(row.text.split())
        finish_times.append(cumulative_words[row.source] / targets[row.source])
    assert finish_times == pytest.approx(sorted(finish_times))
    copies = {row.row.doc_id: row.copies for row in mix.usage().collect() if row.copies}
    assert Counter(row.doc_id for row in sequence) == copies


def test_sequence_is_independent_of_input_order_and_partitioning(spark, mix):
    repartitioned_mix = mixed(documents(spark, ROWS[::-1]).repartition(7))
    assert repartitioned_mix.sequence().collect() == mix.sequence().collect()


def test_treats_each_edge_case_row_as_separate_document(spark):
    docs_df = documents(spark, build_edge_case_rows())
    edge_case_mix = mixed(docs_df)
    sizes = [
        (doc_id, len(tokenize_lowercase(text)))
        for doc_id, text in build_edge_case_rows()
    ]
    assert to_multiset(edge_case_mix.usage(), "row.doc_id", "taken") == Counter(sizes)
    assert edge_case_mix.sequence().dtypes == docs_df.dtypes


def test_excludes_unweighted_sources_and_allows_budget_above_available_data(spark):
    weights_df = spark.sql("SELECT 'A' AS source, 1.0 AS weight")
    source_a_mix = mix_sources(
        documents(spark, ROWS), weights_df, lit(1), budget=500, max_passes=2
    )
    assert to_multiset(source_a_mix.sequence(), "doc_id") == {
        (doc_id,): 2 for doc_id in range(10)
    }


def test_empty_input_returns_empty_mix(spark):
    assert mixed(documents(spark, [])).usage().isEmpty()
