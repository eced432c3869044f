"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

A line is normalised to its lowercase runs of letters and digits. Two lines match if their
normalised forms have an edit similarity of at least `similarity`. In each connected component, the
occurrence with the smallest document id and line number is kept.

SimHash finds the closest matches first. Each distinct word is weighted by its length, so short,
common words have little effect. When split into k + n blocks, two SimHashes within Hamming distance
k agree on at least n blocks, so joining on every combination of n blocks finds them (Manku, Jain
and Das Sarma, WWW 2007). The block count grows with the number of lines to keep collisions rare.
Identical lines are one node, and `linking` avoids all-pairs comparison within large groups of
variants. No Hamming distance threshold covers all similar lines, so `edit_join` then finds every
remaining match between components.

Edge cases: lines end at a line feed. A line without letters or digits is always kept. A null text
stays null and, like an empty text, has no lines. Lines are never truncated. Null ids sort last, and
rows that share an id are ordered by a hash of their text. Duplicate rows are treated as the same
document, and each gets a result. Empty input gives an empty result. Other columns are ignored,
regardless of their names.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_sum,
    when,
    xxhash64,
)

from starsift.llm.edit_join import (
    allowed_edits,
    links_between_groups,
    filter_similar_pairs,
)
from starsift.llm.frames import (
    CountedFrame,
    materialize_and_count,
    document_key,
    salt,
    text_or_empty,
)
from starsift.llm.linking import (
    WORST_RANK,
    connected_components,
    find_connected_groups,
    with_root,
)
from starsift.session import setting
from starsift.sources.scratch import materialize, stage

_SIMHASH_BITS = 64
_CLOSE_HAMMING_DISTANCE = 3
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_lines(
    docs: DataFrame,
    max_hamming_distance: int | None = None,
    similarity: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines` and zero-based `removed_lines` per row.

    If `max_hamming_distance` is set, lines only match if their SimHashes differ in at most that
    many bits. This is much cheaper, but misses some similar lines.
    """
    # Each step is materialized, so its shuffle files can be deleted without waiting for GC.
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        removals = _find_duplicate_lines(docs, max_hamming_distance, similarity)

    lines = when(text_or_empty() != "", split(text_or_empty(), "\n")).otherwise(array())
    retained_indices = array_except(
        sequence(lit(0), size("parts") - 1), "removed_lines"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col("parts")[index]), "\n"
    )
    return (
        _keyed_texts(docs)
        .join(removals.lookup, "document", "left")
        .withColumn("parts", lines)
        .select(
            "document.doc_id",
            when(isnull("removed_lines"), col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            size("parts").alias("n_lines"),
            coalesce("removed_lines", array()).alias("removed_lines"),
        )
    )


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return `place`, `length`, `key` and `simhash` for each line that contains words.

    `key` and `simhash` together identify the normalised line. 16-bit counters suffice for nearly
    all lines; the few that overflow are recomputed with 32-bit counters.
    """
    fingerprints = _compute_simhashes(
        _numbered_lines(_keyed_texts(docs)), counter_bits=16
    )
    fingerprints, totals = stage(
        fingerprints, "line-fingerprints", overflows=count_if(isnull("simhash"))
    )
    if not totals["overflows"]:
        return fingerprints
    overflow_locations = CountedFrame(
        fingerprints.where("simhash IS NULL").select("place.*"), totals["overflows"]
    )
    recomputed = _compute_simhashes(
        _lookup_sparse_lines(docs, overflow_locations), counter_bits=32
    )
    return fingerprints.where("simhash IS NOT NULL").union(
        materialize(recomputed, "line-fingerprints")
    )


def _find_duplicate_lines(
    docs: DataFrame, max_hamming_distance: int | None, similarity: Fraction
) -> CountedFrame:
    hamming_radius = (
        _CLOSE_HAMMING_DISTANCE
        if max_hamming_distance is None
        else max_hamming_distance
    )
    occurrences = fingerprint_lines(docs)
    distinct_lines = (
        occurrences.groupBy("key", "simhash", "length")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    lines = materialize_and_count(distinct_lines, "distinct-lines")

    entries = lines.rows.select(
        explode(_blocking_keys(col("simhash"), hamming_radius, lines.count)).alias(
            "bucket"
        ),
        "node",
        struct("simhash", "length").alias("traits"),
        (WORST_RANK - floor(log2("copies"))).alias("rank"),
    )

    # In a bucket of two, the XOR gives their Hamming distance, so false positives are pruned early.
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            bit_count(bit_xor("traits.simhash")).alias("apart"),
        )
        .where(f"size > 2 OR size = 2 AND apart <= {hamming_radius}")
    )
    candidate_buckets = materialize_and_count(
        candidate_buckets.select("bucket"), "promising-buckets"
    )
    entries = materialize(
        entries.join(candidate_buckets.lookup, "bucket", "left_semi"), "line-entries"
    )

    def is_compatible(a: Column, b: Column) -> Column:
        within_radius = (
            bit_count(a["simhash"].bitwiseXOR(b["simhash"])) <= hamming_radius
        )
        length_diff = F.abs(a["length"] - b["length"])
        return within_radius & (
            length_diff <= allowed_edits(a["length"], b["length"], similarity)
        )

    roots = find_connected_groups(
        entries, is_compatible, partial(_verify_pairs, docs, lines.rows, similarity)
    )
    if max_hamming_distance is None:
        # Look up groups while the rows are narrow, so that the text is shuffled only once.
        locations = with_root(
            lines.rows.select("node", "first.*"), roots, "node", "group"
        )
        normalised = _normalise_lines(
            _lookup_lines(_keyed_texts(docs), CountedFrame(locations, lines.count)),
            "group",
        )
        roots = connected_components(
            links_between_groups(normalised, similarity), roots
        )
    return _lines_to_remove(occurrences, lines.rows, roots)


def _compute_simhashes(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Compute each line's SimHash, packing several per-bit counters into each 64-bit sum."""
    normalised = col("normalised")
    word_hashes = (
        lines.withColumn("words", _words(col("line")))
        .withColumn("normalised", array_join("words", " "))
        .select(
            "document.doc_id",
            "document.text_hash",
            "line_no",
            xxhash64(normalised).alias("key"),
            length(normalised).alias("length"),
            array_distinct("words").alias("voters"),
        )
        .withColumn("word", explode_outer("voters"))
        .where(isnotnull("word"))
        .withColumns({"vote": xxhash64("word"), "weight": octet_length("word")})
    )
    low_bit_mask = lit(
        sum(1 << offset for offset in range(0, _SIMHASH_BITS, counter_bits))
    )
    max_weight = (1 << counter_bits - 1) - 1
    weight = least("weight", lit(max_weight))
    packed_sums = [
        try_sum(
            shiftrightunsigned("vote", bit).bitwiseAND(low_bit_mask) * weight
        ).alias(f"tally_{bit}")
        for bit in range(counter_bits)
    ]
    # With this bias, a counter's second-highest bit is set if and only if it has a weighted majority.
    bias = ((1 << counter_bits - 2) - 1 - shiftright(F.sum("weight"), 1)) * low_bit_mask
    fits_in_counter = F.sum("weight") <= max_weight
    simhash = lit(0)
    for bit in range(counter_bits):
        majority_bits = shiftright(
            col(f"tally_{bit}") + col("head_start"), counter_bits - 2
        )
        simhash = simhash.bitwiseOR(
            shiftleft(majority_bits.bitwiseAND(low_bit_mask), bit)
        )

    has_null_id = isnull("doc_id").alias("unnamed")
    document = struct(has_null_id, "doc_id", "text_hash").alias("document")
    return (
        word_hashes.groupBy("doc_id", "text_hash", "line_no", "key", "length")
        .agg(when(fits_in_counter, bias).alias("head_start"), *packed_sums)
        .select(
            struct(document, "line_no").alias("place"),
            "key",
            "length",
            simhash.alias("simhash"),
        )
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), "text")


def _lookup_sparse_lines(docs: DataFrame, locations: CountedFrame) -> DataFrame:
    """Like `_lookup_lines`, but optimised for locations that span only a few documents."""
    return _lookup_lines(
        _keyed_texts(docs).join(locations.lookup, "document", "left_semi"), locations
    )


def _lookup_lines(keyed_texts: DataFrame, locations: CountedFrame) -> DataFrame:
    """Join the `line` onto each (`document`, `line_no`) row, deduplicating repeated documents."""
    # An implicit cast of the join key hides its partitioning, so `distinct` would shuffle again.
    document = col("document").cast(locations.rows.schema["document"].dataType)
    lines = _numbered_lines(keyed_texts.withColumn("document", document))
    return lines.join(locations.lookup, ["document", "line_no"]).distinct()


def _numbered_lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        "document", posexplode(split(text_or_empty(), "\n")).alias("line_no", "line")
    )


def _words(line: Column) -> Column:
    # Listing a-z first skips the Unicode category lookup for most characters.
    return regexp_extract_all(lower(line), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def _blocking_keys(simhash: Column, hamming_radius: int, num_lines: int) -> Column:
    """Build one key per combination of blocks, wide enough that most keys map to a single line."""
    key_bits = min(math.log2(num_lines + 1) + 2, _SIMHASH_BITS * 2 / 3)
    blocks_per_key = max(
        1, math.ceil(hamming_radius * key_bits / (_SIMHASH_BITS - key_bits))
    )
    num_blocks = hamming_radius + blocks_per_key
    offsets = [block * _SIMHASH_BITS // num_blocks for block in range(num_blocks + 1)]

    def build_key(
        combination_index: int, blocks: tuple[tuple[int, int], ...]
    ) -> Column:
        packed = lit(combination_index).cast("long")
        for start, end in blocks:
            block = shiftrightunsigned(
                shiftleft(simhash, start), _SIMHASH_BITS - (end - start)
            )
            packed = shiftleft(packed, end - start).bitwiseOR(block)
        return packed

    return array(
        *(
            build_key(*args)
            for args in enumerate(combinations(pairwise(offsets), blocks_per_key))
        )
    )


def _normalise_lines(lines: DataFrame, *kept: str) -> DataFrame:
    return lines.select(
        "node", *kept, array_join(_words(col("line")), " ").alias("form")
    )


def _verify_pairs(
    docs: DataFrame, lines: DataFrame, similarity: Fraction, pairs: CountedFrame
) -> DataFrame:
    """Re-read the paired lines and keep the pairs within the allowed edit distance."""
    paired_nodes = pairs.rows.select(explode(array("a", "b")).alias("node"))
    locations = lines.join(
        CountedFrame(paired_nodes, 2 * pairs.count).lookup, "node", "left_semi"
    )
    normalised = _normalise_lines(
        _lookup_sparse_lines(
            docs,
            materialize_and_count(locations.select("node", "first.*"), "paired-lines"),
        )
    )
    return filter_similar_pairs(
        pairs.rows, materialize(normalised, "paired-forms"), similarity
    )


def _lines_to_remove(
    occurrences: DataFrame, lines: DataFrame, roots: CountedFrame
) -> CountedFrame:
    """Return `document` and `removed_lines` for each document with lines to remove."""
    linked_nodes = CountedFrame(
        roots.rows.select(explode(array("node", "root")).alias("node")), 2 * roots.count
    )
    duplicates = lines.where("copies = 1").join(
        linked_nodes.lookup, "node", "left_semi"
    )
    duplicates = with_root(
        duplicates.unionByName(lines.where("copies > 1")), roots, "node", "root"
    )
    duplicates = duplicates.withColumn("salt", salt("node"))
    first_occurrences = (
        duplicates.groupBy("root")
        .agg(F.min("first").alias("kept"), collect_set("salt").alias("salts"))
        .select("root", "kept", explode("salts").alias("salt"))
    )
    representatives = duplicates.join(first_occurrences, ["root", "salt"]).select(
        "key", "simhash", "kept"
    )
    representatives = materialize_and_count(representatives, "kept-lines")
    removals = (
        occurrences.join(representatives.lookup, ["key", "simhash"])
        .where("place != kept")
        .groupBy("place.document")
        .agg(sort_array(collect_list("place.line_no")).alias("removed_lines"))
    )
    return materialize_and_count(
        removals, "removed-lines", 1 + shiftright(size("removed_lines"), 3)
    )
