"""An n-gram Jaccard self-join with prefix filtering under multiple global orderings.

Under any global ordering of the shingles, the prefixes of two similar sets overlap. Candidates must
pass this filter under several orderings (Rong et al., TKDE 2013):

1. Hash order, which needs no statistics, prunes documents with too few shared shingles in their
   prefix. This eliminates most of a corpus after counting only its prefixes.
2. Ascending frequency order buckets documents by prefix shingle. Boilerplate sorts last, so it
   generates no candidate pairs for documents that have rarer shingles.
3. A pair from a bucket must also have overlapping prefixes under every hash ordering.

Only then are the full sets compared. Identical sets are treated as one throughout, and `linking`
skips pairs that are already connected. The filters have no false negatives; shingles are identified
by 64-bit hashes.

Edge cases: a null or blank text has no shingles, matches nothing and is always kept. Texts are
never truncated. The threshold is inclusive. Duplicate rows belong to the same group, of which one
row is kept. Rows that only share an id are separate documents. Null ids sort last, and a group with
only null ids has a null `component_id`. Empty input gives an empty result. Other columns do not
affect matching, regardless of their names.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zip_with,
)

from starsift.llm.arrays import to_list_array, lengths_to_offsets, rebatch_by_size
from starsift.llm.frames import (
    CountedFrame,
    materialize_and_count,
    document_key,
    salt,
    text_bytes,
)
from starsift.llm.linking import (
    WORST_RANK,
    compatible_pairs,
    find_connected_groups,
    with_root,
)
from starsift.llm.shingles import prefix, shingle_sets
from starsift.sources.scratch import materialize

# The first filter extends the prefix by one shingle per this many, and raises the required overlap
# to match. This keeps a single shared line or passage from being enough to pass.
_PREFIX_EXTENSION = 20


@dataclass(frozen=True)
class JaccardSimilarity:
    """Documents match if their `width`-word shingle sets have a Jaccard index >= `threshold`."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    hash_orders: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1 or self.hash_orders < 1:
            raise ValueError(f"{self} needs a threshold in (0, 1] and positive counts")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with a match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        return (
            overlap.cast("long") * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def near_copy_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `group_size`.
    """
    profiles = _shingle_profiles(docs, similarity)
    doc_id = col("document.doc_id")
    is_singleton = col("group_size").isNull()
    return profiles.join(
        _find_duplicate_groups(docs, profiles, similarity).lookup, "set_key", "left"
    ).select(
        doc_id,
        col("size").alias("n_shingles"),
        when(is_singleton, doc_id).otherwise(col("first.doc_id")).alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    profiles = _shingle_profiles(docs, similarity)
    grouped = profiles.join(
        _find_duplicate_groups(docs, profiles, similarity).lookup, "set_key"
    )
    keep_flags = grouped.selectExpr("document", "document = first AS stays").distinct()
    keep_flags = materialize_and_count(keep_flags, "near-copies").lookup
    keyed_rows = docs.select(document_key().alias("document"), struct("*").alias("row"))
    singletons = keyed_rows.join(keep_flags, "document", "left_anti")
    representatives = keyed_rows.join(
        keep_flags.where("stays"), "document", "left_semi"
    )
    return singletons.union(representatives.dropDuplicates(["document"])).select(
        "row.*"
    )


def similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (`a`, `b`) of distinct sets, and each row's `doc_id` and `set_no`.

    `set_no` is null for rows without shingles. Unlike the groups, the pairs can grow quadratically
    with the number of near-duplicates.
    """
    profiles = _shingle_profiles(docs, similarity)
    distinct_sets = _distinct_shingle_sets(profiles)
    sets = _candidate_sets(docs, profiles, distinct_sets, similarity)
    pairs = compatible_pairs(
        _prefix_bucket_entries(sets, similarity),
        partial(_can_reach_threshold, similarity),
    )
    numbered = profiles.join(distinct_sets.lookup, "set_key", "left")
    members = numbered.selectExpr("document.doc_id", "node AS set_no")
    return _verify_pairs(sets, similarity, pairs), members


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), text_bytes().alias("text"))


def _as_lists(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _shingle_profiles(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's set size, set key, extended prefix and limit on unshared prefix shingles."""

    def compute_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            sets = list(shingle_sets(batch["text"], similarity.width))
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            min_overlaps = similarity.least_overlap(sizes)
            prefix_lengths = np.minimum(
                sizes, sizes - min_overlaps + 1 + sizes // _PREFIX_EXTENSION
            )
            # The smallest set that could match has the shortest prefix extension.
            min_prefix_overlaps = 1 + min_overlaps // _PREFIX_EXTENSION
            columns = {
                "document": batch["document"],
                "size": sizes,
                "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "prefix": _as_lists(
                    [prefix(*args, 0) for args in zip(sets, prefix_lengths)]
                ),
                "spare": prefix_lengths - min_prefix_overlaps,
            }
            yield pa.record_batch(columns)

    texts = _keyed_texts(docs)
    key_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, size long, set_key binary, prefix array<long>, spare long"
    profiles = texts.mapInArrow(compute_profiles, schema)
    return materialize(
        profiles.withColumn("row_no", monotonically_increasing_id()), "profiles"
    )


def _distinct_shingle_sets(profiles: DataFrame) -> CountedFrame:
    """Return the `node` id, `first` document and count of `rows` for each distinct non-empty set."""
    distinct_sets = (
        profiles.where("size > 0")
        .groupBy("set_key", "spare")
        .agg(
            F.min("row_no").alias("node"),
            F.min("document").alias("first"),
            count("*").alias("rows"),
        )
    )
    return materialize_and_count(distinct_sets, "set-classes")


def _candidate_sets(
    docs: DataFrame,
    profiles: DataFrame,
    distinct_sets: CountedFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the shingles and prefixes of each distinct set that passes the first filter."""
    nodes = CountedFrame(distinct_sets.rows.select("node"), distinct_sets.count)
    unshared_counts = (
        profiles.join(nodes.lookup, col("row_no") == col("node"))
        .select("node", explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    candidates = distinct_sets.rows.join(unshared_counts, "node", "left").where(
        "coalesce(unshared, 0) <= spare"
    )
    candidates = materialize_and_count(
        candidates.selectExpr("node", "first AS document"), "contenders"
    )

    def compute_sets_and_prefixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_orders = similarity.hash_orders
        for batch in rebatch_by_size(batches, "text"):
            sets = list(shingle_sets(batch["text"], similarity.width))
            prefixes = [
                prefix(
                    shingles,
                    len(shingles) - similarity.least_overlap(len(shingles)) + 1,
                    order,
                )
                for shingles in sets
                for order in range(num_orders)
            ]
            prefixes_by_order = to_list_array(
                _as_lists(prefixes), num_orders * np.arange(len(sets) + 1)
            )
            columns = [batch["node"], _as_lists(sets), prefixes_by_order]
            yield pa.record_batch(columns, ["node", "shingles", "prefixes"])

    sets = (
        _keyed_texts(docs)
        .join(candidates.lookup, "document")
        .dropDuplicates(["document"])
        .select("node", "text")
        .mapInArrow(
            compute_sets_and_prefixes,
            "node long, shingles array<long>, prefixes array<array<long>>",
        )
    )
    return materialize(sets, "shingle-sets")


def _prefix_bucket_entries(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build bucket entries from each set's prefix in ascending frequency order.

    `rest` counts a set's shingles from the current one to the most frequent. If the current shingle
    is the first that two sets share, the smaller `rest` is an upper bound on their overlap.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = sets.select("node", size, "shingles").selectExpr(
        "node", "size", "explode(shingles) AS bucket"
    )
    shared_shingles = exploded.groupBy("bucket").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), desc("bucket"))
    suffix_length, size = col("rest"), col("size")
    entries = (
        exploded.join(shared_shingles, "bucket")
        .withColumn("rest", row_number().over(frequency_window))
        .where(similarity.reached(suffix_length, suffix_length, size))
        .select(
            "bucket",
            "node",
            struct(size, suffix_length).alias("traits"),
            floor(WORST_RANK * (1 - suffix_length / size)).alias("rank"),
        )
    )
    return materialize(entries, "rarest-prefixes")


def _can_reach_threshold(similarity: JaccardSimilarity, a: Column, b: Column) -> Column:
    return similarity.reached(least(a["rest"], b["rest"]), a["size"], b["size"])


def _verify_pairs(
    sets: DataFrame, similarity: JaccardSimilarity, pairs: CountedFrame
) -> DataFrame:
    def join_both_sides(pairs: CountedFrame, column: str) -> DataFrame:
        left = sets.select(col("node").alias("a"), col(column).alias("of_a"))
        right = sets.select(col("node").alias("b"), col(column).alias("of_b"))
        return left.join(pairs.lookup, "a").join(
            right.join(pairs.lookup, "b"), ["a", "b"]
        )

    prefix_overlaps = zip_with("of_a", "of_b", arrays_overlap)
    candidates = (
        join_both_sides(pairs, "prefixes")
        .where(array_min(prefix_overlaps))
        .select("a", "b")
    )
    overlap = F.size(array_intersect("of_a", "of_b"))
    sizes = F.size("of_a").cast("long"), F.size("of_b").cast("long")
    paired_sets = join_both_sides(
        materialize_and_count(candidates, "candidates"), "shingles"
    )
    return paired_sets.where(similarity.reached(overlap, *sizes)).select("a", "b")


def _find_duplicate_groups(
    docs: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> CountedFrame:
    """Return `set_key`, the `first` document and `group_size` for sets in multi-row groups."""
    distinct_sets = _distinct_shingle_sets(profiles)
    sets = _candidate_sets(docs, profiles, distinct_sets, similarity)
    entries = _prefix_bucket_entries(sets, similarity)
    verify = partial(_verify_pairs, sets, similarity)
    roots = find_connected_groups(
        entries, partial(_can_reach_threshold, similarity), verify
    )

    members = with_root(distinct_sets.rows, roots, "node", "root").withColumn(
        "salt", salt("node")
    )
    group_stats = (
        members.groupBy("root")
        .agg(
            F.min("first").alias("first"),
            F.sum("rows").alias("group_size"),
            collect_set("salt").alias("salts"),
        )
        .where("group_size > 1")
        .select("root", explode("salts").alias("salt"), "first", "group_size")
    )
    groups = members.select("set_key", "root", "salt").join(
        group_stats, ["root", "salt"]
    )
    return materialize_and_count(groups.drop("root", "salt"), "near-copy-groups")
