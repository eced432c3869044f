"""Test that approximate queries stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from starsift.operators.sketches import estimate_distinct_authors
from starsift.queries import estimates
from tests.awkward import write_edge_case_snapshot
from tests.support import run_reference_sql, values


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def folder(request, data, tmp_path_factory):
    if request.param == "awkward":
        return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))
    return data / request.param


@pytest.fixture(scope="module")
def term_totals(folder) -> Counter:
    counts = run_reference_sql("review_term_counts", folder)
    totals = counts.group_by("term").aggregate([("occurrences", "sum")])
    return Counter(dict(zip(*totals.to_pydict().values())))


def about(count: int):
    return pytest.approx(count, rel=0.03)


def test_approx_distinct_reviewers_is_within_tolerance(spark, folder):
    countries = run_reference_sql("resolve_countries", folder).select(
        ["row_id", "country"]
    )
    records = pq.read_table(folder / "raw_reviews.parquet").drop_columns("country")
    records_by_country = defaultdict(list)
    for record in records.join(countries, "row_id").to_pylist():
        records_by_country[record["country"]].append(record)
        records_by_country["(all)"].append(record)

    def approx_count_distinct(group, column):
        return about(len({record[column] for record in group} - {None}))

    assert values(estimates.approx_distinct_reviewers(spark, str(folder))) == [
        (
            country,
            len(group),
            approx_count_distinct(group, "reviewer_name"),
            approx_count_distinct(group, "profile_link"),
        )
        for country, group in sorted(records_by_country.items())
    ]


def test_distinct_count_is_unaffected_by_duplicates_and_partitioning(spark):
    records_df = spark.range(100_000, numPartitions=2).selectExpr(
        "string(id % 2) AS country",
        "string(id) AS reviewer_name",
        "string(NULL) AS profile_link",
    )
    baseline = values(estimate_distinct_authors(records_df).drop("records"))
    assert (
        values(
            estimate_distinct_authors(records_df.union(records_df).repartition(7)).drop(
                "records"
            )
        )
        == baseline
    )
    assert baseline == [
        ("(all)", about(100_000), 0),
        ("0", about(50_000), 0),
        ("1", about(50_000), 0),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    scores_by_rating = defaultdict(list)
    for review in pq.read_table(folder / "stored_reviews.parquet").to_pylist():
        rating, score = review["rating"], review["polarity_score"]
        if rating in range(6) and score is not None and -1 <= score <= 1:
            scores_by_rating[rating].append(score)

    actual = values(estimates.approx_polarity_quantiles(spark, str(folder)))

    assert [row[:2] for row in actual] == list(
        product(sorted(scores_by_rating), (5, 25, 50, 75, 95))
    )
    for rating, percentile, num_reviews, polarity in actual:
        ranks = [
            n
            for n, score in enumerate(sorted(scores_by_rating[rating]), 1)
            if score == polarity
        ]
        assert num_reviews == len(scores_by_rating[rating])
        assert (
            min(abs(rank - num_reviews * percentile / 100) for rank in ranks)
            <= 0.01 * num_reviews + 1
        )


def test_approx_top_terms_includes_frequent_and_excludes_rare_terms(
    spark, folder, term_totals
):
    total = term_totals.total()
    actual = values(estimates.approx_top_terms(spark, str(folder)))

    frequent_terms = {
        term for term, count in term_totals.items() if count >= 0.0005 * total
    }
    assert frequent_terms <= {term for term, *_ in actual}
    for term, num_words, estimate, total_terms in actual:
        assert (num_words, total_terms) == (len(term.split(" ")), total)
        assert term_totals[term] >= 0.0004 * total
        assert abs(estimate - term_totals[term]) <= 0.0001 * total


def test_vocabulary_size_by_term_length(spark, folder, term_totals):
    counts_by_length = defaultdict(list)
    for term, count in term_totals.items():
        counts_by_length[len(term.split(" "))].append(count)

    assert values(estimates.approx_vocabulary_size(spark, str(folder))) == [
        (num_words, sum(counts), about(len(counts)))
        for num_words, counts in sorted(counts_by_length.items())
    ]
