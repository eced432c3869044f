"""Test exact deduplication against a plain Python reference implementation."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from starsift.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from starsift.llm.queries import IGNORE_WHITE_SPACE_RULE
from tests.llm.corpus import (
    to_multiset,
    by_id,
    documents,
    build_edge_case_rows,
    generate_text,
)

ROWS = [
    *((doc_id, generate_text(doc_id % 300, 6)) for doc_id in range(400)),
    *((doc_id, "the same text") for doc_id in range(1000, 1200)),
    (1300, "the same  text"),
    (1301, "the\tsame\ttext\n"),
    (1302, "the same text"),
    (None, generate_text(1, 6)),
    *build_edge_case_rows(),
]


def expected_duplicate_flags() -> Counter:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[b"".join((text or "").encode().split())].append((doc_id, text or ""))
    flags = Counter()
    for content, rows in groups.items():
        rows.sort(key=lambda row: (-len(row[1]), by_id(row[0])))
        for rank, (doc_id, _) in enumerate(rows):
            flags[
                doc_id,
                rows[0][0],
                len(rows),
                rank == 0,
                hashlib.sha256(content).digest(),
            ] += 1
    return flags


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_are_exact_despite_hash_collisions(spark, hash_bytes):
    rule = replace(IGNORE_WHITE_SPACE_RULE, hash_bytes=hash_bytes)
    assert (
        to_multiset(mark_exact_duplicates(documents(spark, ROWS), rule))
        == expected_duplicate_flags()
    )


def test_keeps_smallest_id_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    expected_by_text = {}
    for doc_id, text in sorted(ROWS, key=lambda row: by_id(row[0])):
        expected_by_text.setdefault(text or "", (doc_id, text, "kept"))
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df, "doc_id", "text", "kept") == Counter(
        expected_by_text.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
