"""Test line deduplication against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    levenshtein,
    raise_error,
    when,
    xxhash64,
)

from starsift.llm import edit_join, frames, line_dedup
from starsift.llm.edit_distance import filter_by_edit_distance
from starsift.llm.line_dedup import remove_duplicate_lines
from starsift.schemas import create_local_df
from starsift.session import setting
from starsift.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    by_id,
    documents,
    edited,
    find_connected_components,
    build_edge_case_rows,
    generate_text,
)


def corpus() -> list[tuple]:
    rng, lines = (
        random.Random(3),
        ["", "---", "All rights reserved.", "ALL  rights, reserved"] * 5,
    )
    for seed in range(12):
        base = generate_text(seed, 70)
        lines += [base, " ".join(sorted(base.split()))]
        lines += [
            edited(base, rng.random(), rng.randint(0, 2)) for _ in range(2 * seed)
        ]
    rng.shuffle(lines)
    return [
        (500 - i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)
    ] + build_edge_case_rows()


def edit_distance(a: str, b: str) -> int:
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = offsets
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force(spark, rows, max_bits) -> tuple[Counter, int]:
    """Return the expected rows and the number of similar pairs among distinct normalised lines."""

    def normalise(line: str) -> str:
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    doc_lines = [text.split("\n") if text else [] for _, text in rows]
    forms = sorted({normalise(line) for lines in doc_lines for line in lines} - {""})
    words_df = spark.createDataFrame(
        [(w,) for w in {w for f in forms for w in f.split()}], "w string"
    )
    hashes = dict(words_df.select("w", xxhash64("w")).collect())

    def compute_simhash(words: set[str]) -> np.ndarray:
        bits = np.array([hashes[word] for word in words])[:, None] >> np.arange(64) & 1
        return [len(word.encode()) for word in words] @ (2 * bits - 1) > 0

    simhashes = [compute_simhash(set(form.split())) for form in forms]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(forms), 2)
        if (simhashes[i] != simhashes[j]).sum() <= max_bits
        and 10 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    group_ids = {
        form: min(members)
        for form, members in zip(forms, find_connected_components(len(forms), edges))
    }

    first_seen, results = {}, Counter()
    for (doc_id, text), lines in sorted(
        zip(rows, doc_lines), key=lambda pair: by_id(pair[0][0])
    ):
        removed = tuple(
            line_no
            for line_no, form in enumerate(map(normalise, lines))
            if form
            and first_seen.setdefault(group_ids[form], (doc_id, line_no))
            != (doc_id, line_no)
        )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text and deduped_text, len(lines), removed] += 1
    return results, len(edges)


@pytest.mark.parametrize("max_bits", [3, 7])
def test_keeps_one_line_per_group(spark, max_bits):
    expected, num_edges = brute_force(spark, corpus(), max_bits)
    actual = remove_duplicate_lines(documents(spark, corpus()), max_bits).collect()
    assert num_edges > 20
    assert (
        Counter((r.doc_id, r.text, r.n_lines, tuple(r.removed_lines)) for r in actual)
        == expected
    )


def test_deduplicates_by_edit_similarity_alone(spark):
    # Synthetic lines, deliberately corrupted with edit counts close to the threshold.
    rng = random.Random(5)
    lines = []
    alphabet = "xyzß\U00020000"
    for seed, num_words in enumerate([1, 2, 3, 4, 6, 9, 13, 20, 35, 60] * 12):
        base = generate_text(seed, num_words)
        lines.append(base)
        for extra in (0, 1):
            chars = list(base)
            edit_ops = rng.sample([(0, 1), (1, 0), (1, 1)], rng.randint(1, 3))
            num_edits = len(base) // 10 + extra
            positions = rng.sample(range(0, len(base), rng.choice([1, 9])), num_edits)
            for position in sorted(positions, reverse=True):
                num_deleted, num_inserted = rng.choice(edit_ops)
                chars[position : position + num_deleted] = rng.choices(
                    alphabet, k=num_inserted
                )
            lines.append(" ".join("".join(chars).split()))

    docs_df = documents(spark, enumerate(lines))
    texts_df = docs_df.select("doc_id", "text")
    pairs_df = texts_df.toDF("i", "a").join(texts_df.toDF("j", "b"), expr("i < j"))
    edges = to_multiset(
        pairs_df.where("10 * levenshtein(a, b) <= greatest(length(a), length(b))"),
        "i",
        "j",
    )
    expected_ids = {
        min(group) for group in find_connected_components(len(lines), edges)
    }
    assert len(edges) > 100
    assert {
        row.doc_id for row in remove_duplicate_lines(docs_df).collect() if row.text
    } == expected_ids


@pytest.mark.parametrize("similarity", [Fraction(9, 10), Fraction(3, 4)])
def test_join_finds_all_pairs_across_cell_tile_and_batch_boundaries(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(edit_join, "PIECES_PER_CELL", 1_200)
    monkeypatch.setattr(edit_join, "PIECES_PER_TASK", 1_000)
    monkeypatch.setattr(edit_join, "SMALLEST_WAVE", 1_200_000)
    monkeypatch.setattr(edit_join, "GRAMS_PER_ROW", 25)
    # Synthetic strings, deliberately corrupted with the maximum edits allowed, spaced or clustered.
    rng = random.Random(7)
    strings = []
    alphabet = "abcdß\U00020000"
    for length in [10, 19, 45, 130, 131, 200] * 40:
        base = rng.choices(alphabet, k=length)
        strings.append("".join(base))
        for _ in range(4):
            chars = list(base)
            edit_ops = rng.sample([(0, 1), (1, 0), (1, 1)], rng.randint(1, 3))
            num_edits = int(length * (1 - similarity))
            step = rng.randint(1, length // num_edits)
            start = rng.choice(
                [
                    0,
                    rng.randint(0, length - step * num_edits),
                    length - step * num_edits,
                ]
            )
            for position in reversed(range(start, start + step * num_edits, step)):
                num_deleted, num_inserted = rng.choice(edit_ops)
                chars[position : position + num_deleted] = rng.choices(
                    alphabet, k=num_inserted
                )
            strings.append("".join(chars))

    rows = [(node, node // 2, form) for node, form in enumerate(strings)]
    forms_df = create_local_df(
        spark, {"node": "bigint", "group": "bigint", "form": "string"}, rows
    )
    pairs_df = forms_df.toDF("a", "g", "x").join(
        forms_df.toDF("b", "h", "y"), expr("g < h")
    )
    edit_ratio = 1 - similarity
    max_edits_sql = f"int(greatest(length(x), length(y)) * {edit_ratio.numerator} DIV {edit_ratio.denominator})"
    expected = to_multiset(
        pairs_df.where(f"levenshtein(x, y, {max_edits_sql}) >= 0"), "a", "b"
    )
    actual_df = edit_join.links_between_groups(forms_df, similarity)
    assert len(expected) > 500
    assert Counter(tuple(sorted(pair)) for pair in actual_df.collect()) == expected


def test_join_shuffles_text_rather_than_one_row_per_character(spark):
    rows = [(seed, seed, generate_text(seed, 60)) for seed in range(1_000)]
    forms_df = create_local_df(
        spark, {"node": "bigint", "group": "bigint", "form": "string"}, rows
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_bytes()
    assert edit_join.links_between_groups(forms_df, Fraction(9, 10)).isEmpty()
    assert (
        0 < get_shuffle_bytes() - bytes_before < 5 * sum(len(form) for *_, form in rows)
    )


def test_line_lookup_shuffles_text_once_when_too_large_to_broadcast(spark, monkeypatch):
    lines = [generate_text(seed, 300) for seed in range(200)]
    rows = [*enumerate(lines), (0, lines[0]), (200, f"{lines[1]} a")]
    jvm_context = spark.sparkContext._jsc.sc()
    shuffle_sizes = []

    def get_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def materialize_and_measure(df):
        bytes_before = get_shuffle_bytes()
        materialized_df = materialize(df, "measured")
        shuffle_sizes.append(get_shuffle_bytes() - bytes_before)
        return materialized_df

    def measure_and_find_links(forms_df, similarity):
        return edit_join.links_between_groups(
            materialize_and_measure(forms_df), similarity
        )

    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(line_dedup, "links_between_groups", measure_and_find_links)
    docs_df = documents(spark, rows)
    materialize_and_measure(docs_df.select("doc_id", "text").repartition("doc_id"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = to_multiset(remove_duplicate_lines(docs_df), "doc_id", "text")
    assert actual == Counter([*rows[:-1], (200, "")])
    single_shuffle_bytes, lookup_bytes = shuffle_sizes
    assert 0 < lookup_bytes < 1.5 * single_shuffle_bytes


def test_edit_distance_fast_paths_match_reference(spark):
    rng, rows = random.Random(1), []
    for i in range(300):
        a, b = ("".join(rng.choices("aé ", k=rng.randint(0, 40))) for _ in range(2))
        a, b = (f"{'é' * (i % 7)}{text}a" for text in (a, b if i % 10 else a))
        distance = int(edit_distance(a, b))
        rows += [
            (a, b, distance, True),
            *[(a, b, distance - 1, False)] * bool(distance),
        ]
    pairs_df = spark.createDataFrame(
        rows, "of_a string, of_b string, allowed int, within boolean"
    )
    assert to_multiset(filter_by_edit_distance(pairs_df), "within") == {(True,): 300}


def corrupt_text(text: str, rng: random.Random, num_edits: int) -> str:
    """Apply random bursts of edits, inserting characters that share the same last UTF-8 byte."""
    chars = list(text)
    while num_edits > 0:
        burst = min(num_edits, rng.choice([1, 1, 3, 40]))
        position = rng.randint(0, len(chars))
        num_deleted, num_inserted = rng.choice([(0, burst), (burst, 0), (burst, burst)])
        chars[position : position + num_deleted] = rng.choices(
            "éЩ丩\U00020029", k=num_inserted
        )
        num_edits -= burst
    return "".join(chars)


def test_edit_distance_bounds_hold_for_shifted_and_repetitive_strings(spark):
    rng, rows = random.Random(2), []
    for seed in range(200):
        a = f"{'né ' * rng.choice([0, 90])}{generate_text(seed, rng.choice([30, 150]))}"
        a, b = rng.sample([a, corrupt_text(a, rng, rng.randint(0, len(a) // 5))], 2)
        distance = int(edit_distance(a, b))
        rows += [
            (a, b, distance, True),
            *[(a, b, distance - 1, False)] * bool(distance),
        ]
    pairs_df = spark.createDataFrame(
        rows, "of_a string, of_b string, allowed int, within boolean"
    )
    assert to_multiset(filter_by_edit_distance(pairs_df), "within") == {(True,): 200}


def test_join_is_exact_with_repeated_substrings_and_shared_utf8_bytes(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_join, "PIECES_PER_CELL", 300)
    rng, strings = random.Random(4), []
    for seed in range(60):
        base = f"{generate_text(seed, seed % 3)}{rng.choice(['é', 'Щ', 'no ', 'éЩ丩 ']) * (40 + seed % 7)}"
        strings += [
            base,
            *(corrupt_text(base, rng, len(base) // 10 + extra) for extra in (0, 0, 1)),
        ]
    rows = [(node, node, form) for node, form in enumerate(strings)]
    forms_df = create_local_df(
        spark, {"node": "bigint", "group": "bigint", "form": "string"}, rows
    )
    pairs_df = forms_df.toDF("a", "g", "x").join(
        forms_df.toDF("b", "h", "y"), expr("a < b")
    )
    similar_df = pairs_df.where(
        "10 * levenshtein(x, y) <= greatest(length(x), length(y))"
    )
    expected = to_multiset(similar_df, "a", "b")
    actual_df = edit_join.links_between_groups(forms_df, Fraction(9, 10))
    assert len(expected) > 200
    assert Counter(tuple(sorted(pair)) for pair in actual_df.collect()) == expected


def test_skips_full_levenshtein_for_clearly_similar_or_unrelated_lines(
    spark, monkeypatch
):
    def require_short(text):
        return when(F.length(text) <= 1_000, concat(text)).otherwise(
            raise_error("too long")
        )

    real_levenshtein = levenshtein
    real_call_function = call_function
    monkeypatch.setattr(
        F, "levenshtein", lambda a, *args: real_levenshtein(require_short(a), *args)
    )
    monkeypatch.setattr(
        F,
        "call_function",
        lambda name, a, *args: real_call_function(name, require_short(a), *args),
    )
    line = generate_text(1, 1_200)
    repetitive_line = "again " * 1_200
    lines = [
        line,
        edited(line, 1, 40),
        generate_text(2, 1_300)[: len(line)],
        repetitive_line,
        edited(repetitive_line, 2, 30),
    ]
    forms_df = create_local_df(
        spark, {"node": "bigint", "form": "string"}, list(enumerate(lines))
    )
    pairs_df = create_local_df(
        spark, {"a": "bigint", "b": "bigint"}, [(0, 1), (0, 2), (3, 4)]
    )
    assert to_multiset(
        edit_join.filter_similar_pairs(pairs_df, forms_df, Fraction(9, 10))
    ) == {(0, 1): 1, (3, 4): 1}


def test_compares_very_long_lines_without_truncation(spark):
    line = f"{generate_text(1, 30_000)} {'x' * 70_000}"
    edited_line = f"{line[:90_000]} inserted {line[90_000:]}"
    actual_df = remove_duplicate_lines(
        documents(spark, [(1, line), (2, f"{edited_line}\nown line")])
    )
    assert dict(actual_df.select("doc_id", "text").collect()) == {
        1: line,
        2: "own line",
    }


def test_treats_many_identical_rows_as_one_document(spark):
    line = generate_text(1, 200)
    actual_df = remove_duplicate_lines(
        documents(spark, [(1, line)] * 500 + [(2, f"{line} a")])
    )
    assert to_multiset(actual_df, "doc_id", "text") == {(1, line): 500, (2, ""): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
