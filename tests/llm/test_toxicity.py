"""Test the string kernel against its definition and the toxicity classifier on unseen text."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from starsift.llm import queries, string_kernel, toxicity
from starsift.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from tests.llm.corpus import to_multiset, documents, build_edge_case_rows, generate_text

# Mild insults to inject into synthetic test sentences.
INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]


def test_kernel_sums_over_common_subsequences():
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        padded = f" {word} "
        length = string_kernel.SUBSEQUENCE_LENGTH
        for indices in combinations(range(len(padded)), length):
            num_skipped = indices[-1] - indices[0] + 1 - length
            if num_skipped <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**num_skipped
                )
        norm = math.hypot(*weights.values())
        return Counter({subseq: weight / norm for subseq, weight in weights.items()})

    words = ["dimwit", "dimxwit", "diiiimwit", "banananana", "müßig", "ab", "x", ""]
    vectors = [compute_subsequence_weights(word) for word in words]
    expected = [
        sum(a[subseq] * b[subseq] for subseq in a) for a in vectors for b in vectors
    ]
    kernel = string_kernel.Landmarks(pa.array(words)).kernel(pa.array(words))
    assert kernel.ravel() == pytest.approx(expected, abs=1e-5)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        (
            i,
            f"{generate_text(i, 6)} {rng.choice(INSULTS) if i % 5 == 0 else 'friend'} {generate_text(-i, 5)}.",
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    return train_toxicity(
        documents(spark, sentences + build_edge_case_rows()),
        create_labels_df(spark, labels),
    )


def test_detects_insults_when_obfuscated_or_in_long_text(spark, model):
    obfuscated = [
        "BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "n u m b s k u l l",
        "nincomxpoop",
        "block7head",
    ]
    texts = [
        f"{generate_text(1000, 5)} {insult} {generate_text(1001, 5)}"
        for insult in obfuscated
    ]
    texts += [f"{generate_text(1002, 200_000)} dimwit"]
    scores = documents(spark, enumerate(texts)).select(model.score()).collect()
    assert [score >= THRESHOLD for (score,) in scores] == [True] * len(texts)


def test_drop_toxic_preserves_schema_and_non_toxic_rows(spark, model):
    clean_rows = [(i, generate_text(2000 + i, 30)) for i in range(100)] + [
        (200, "x" * 100_000),
        *build_edge_case_rows(),
    ]
    docs_df = documents(spark, clean_rows + [(None, "you dimwit"), (5, "you dimwit")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(9004, 1)], [(9004, 0)], [(9001, 1), (9004, 0)]]
)
def test_training_without_both_classes_yields_neutral_scores(spark, labels):
    docs_df = documents(spark, build_edge_case_rows())
    assert set(
        to_multiset(
            docs_df.select(
                train_toxicity(docs_df, create_labels_df(spark, labels)).score()
            )
        )
    ) == {(0.5,)}


def test_every_fit_includes_all_toxic_spellings(spark, monkeypatch):
    # Synthetic obfuscated spellings.
    spellings = [f"{INSULTS[i % 4]}{i}" for i in range(4200)]
    positives_per_fit = []

    def fit_machine_spy(words, signs, *args):
        positives_per_fit.append(set(words.filter(signs > 0).to_pylist()))
        return string_kernel.fit_machine(words, signs, *args)

    monkeypatch.setattr(toxicity, "fit_machine", fit_machine_spy)
    texts = spellings + [generate_text(i, 5) for i in range(100)]
    labels_df = create_labels_df(
        spark, [(i, int(i < len(spellings))) for i in range(len(texts))]
    )
    train_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert {len(set(spellings) - words) for words in positives_per_fit} == {0}


def test_held_out_accuracy_on_sample_tables(spark, data):
    labels_df = spark.read.parquet(str(data / "sf0.1" / "labels.parquet"))
    scores_df = queries.toxicity_scores(spark, str(data / "sf0.1")).where("held_out")
    confusion_matrix = to_multiset(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
