"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

The first pass writes only ids and digests. Only documents that share a hash are reread and grouped
by content, so a hash collision never merges different texts. To avoid skew, groups are partially
aggregated before the shuffle and joined back on salted keys.

Edge cases: null text is treated as empty, and empty texts are duplicates of each other. Texts are
compared in full. Ties in `prefer` are broken by the smallest id, with nulls last. Identical rows
are deduplicated like any others, so exactly one is kept. Empty input produces an empty result.
Other columns do not affect deduplication, regardless of their names.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from starsift.llm.frames import (
    WHITE_SPACE,
    materialize_and_count,
    document_key,
    salt,
    text_or_empty,
)
from starsift.sources.scratch import materialize


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


@dataclass(frozen=True)
class DedupRule:
    """Treat texts equal after `normalise` as duplicates, and keep the highest `prefer` score."""

    normalise: Callable[[Column], Column] = lambda text: text
    prefer: Callable[[Column], Column] = lambda text: lit(0)
    hash_bytes: int = 16


def mark_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and normalised-text `sha256`."""
    digests = _compute_digests(docs, rule)
    candidates = _find_duplicate_candidates(digests)
    doc_id = col("document.doc_id")
    unique_docs = digests.join(candidates, "document", "left_anti").select(
        doc_id,
        doc_id.alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "sha256",
    )
    keyed_docs = docs.select(document_key().alias("document"), "text")
    marked_docs = _mark_duplicates_by_content(
        keyed_docs.join(candidates, "document", "left_semi"), rule
    )
    return unique_docs.unionByName(
        marked_docs.select(doc_id, "keep_id", "group_size", "kept", "sha256")
    )


def drop_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with all original columns."""
    candidates = _find_duplicate_candidates(_compute_digests(docs, rule))
    keyed_docs = docs.select(
        document_key().alias("document"), "text", struct("*").alias("row")
    )
    unique_docs = keyed_docs.join(candidates, "document", "left_anti")
    marked_docs = _mark_duplicates_by_content(
        keyed_docs.join(candidates, "document", "left_semi"), rule
    )
    return unique_docs.select("row.*").union(marked_docs.where("kept").select("row.*"))


def _with_content_hash(df: DataFrame, rule: DedupRule) -> DataFrame:
    return (
        df.withColumn("content", rule.normalise(text_or_empty()).cast("binary"))
        .withColumn("sha256", unhex(sha2("content", 256)))
        .withColumn("hash", substring("sha256", 1, rule.hash_bytes))
    )


def _compute_digests(docs: DataFrame, rule: DedupRule) -> DataFrame:
    hashed_docs = _with_content_hash(
        docs.select(document_key().alias("document"), "text"), rule
    )
    return materialize(hashed_docs.select("document", "sha256", "hash"), "digests")


def _find_duplicate_candidates(digests: DataFrame) -> DataFrame:
    salted = digests.select("document", "hash", salt("document").alias("salt"))
    duplicate_hashes = (
        salted.groupBy("hash")
        .agg(count("*").alias("rows"), collect_set("salt").alias("salts"))
        .where("rows > 1")
        .select("hash", explode("salts").alias("salt"))
    )
    candidates = (
        salted.join(duplicate_hashes, ["hash", "salt"], "left_semi")
        .select("document")
        .distinct()
    )
    return materialize_and_count(candidates, "shared-hashes").lookup


def _mark_duplicates_by_content(df: DataFrame, rule: DedupRule) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, grouping by both the hash and the full content."""
    row_id = monotonically_increasing_id().alias("row_no")
    sort_key = struct(
        (-rule.prefer(text_or_empty())).alias("demerit"), "document", row_id
    )
    with_sort_key = (
        _with_content_hash(df, rule).withColumn("standing", sort_key).drop("text")
    )
    salted = materialize(with_sort_key, "suspected-copies").withColumn(
        "salt", salt("standing.row_no")
    )
    groups = (
        salted.groupBy("hash", "content")
        .agg(
            F.min("standing").alias("best"),
            count("*").alias("group_size"),
            collect_set("salt").alias("salts"),
        )
        .select("hash", "content", "best", "group_size", explode("salts").alias("salt"))
    )
    is_kept = col("standing.row_no") == col("best.row_no")
    return salted.join(groups, ["hash", "salt", "content"]).withColumns(
        {"keep_id": col("best.document.doc_id"), "kept": is_kept}
    )
