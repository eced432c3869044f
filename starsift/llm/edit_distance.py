"""Exact edit distance filter that avoids the quadratic cost on long strings where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    col,
    concat,
    exists,
    greatest,
    least,
    levenshtein,
    lit,
    log2,
    octet_length,
    position,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    substr,
    substring,
    when,
)

# Chunk width as a fraction of the characters per allowed edit. Narrower chunks match by chance,
# and wider ones leave too few chunks to reject a pair.
_CHUNK_FRACTION = 0.85
_MIN_CHUNKS = 16
_ANCHOR_WIDTH = 8
_MIN_STEP_LENGTH = 24
_MAX_STEPS = 5


def filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Keep rows where the edit distance between `of_a` and `of_b` is at most `allowed`.

    Each chunk of one string missing from the other costs an edit, giving a lower bound that rejects
    unrelated strings. The remaining pairs are split at matching anchors, and the sum of the segment
    distances gives an upper bound. The full distance is computed only if that bound is too high,
    after stripping the common prefix and suffix.
    """
    # Wrap the lengths in an array so they are evaluated once rather than at every reference.
    lengths_array = array(
        struct(F.length("of_a").alias("a"), F.length("of_b").alias("b"))
    )
    a = col("of_a")
    b = col("of_b")
    max_edits = col("allowed").cast("int")

    def is_within_distance(lengths: Column) -> Column:
        return (
            when(_count_missing_chunks(a, b, lengths, max_edits) > max_edits, False)
            .when(_within_segmented_distance(a, b, lengths, max_edits), True)
            .otherwise(_within_full_distance(a, b, max_edits))
        )

    return pairs.where(exists(lengths_array, is_within_distance))


def _count_missing_chunks(
    a: Column, b: Column, lengths: Column, max_edits: Column
) -> Column:
    """Count the chunks of `a` not found in `b` at any position reachable within `max_edits`."""
    width = greatest(
        (_CHUNK_FRACTION * lengths["a"] / (max_edits + 1)).cast("int"), lit(1)
    )
    pattern = concat(lit("(?s).{"), width, lit("}"))
    block_size = width * ((max_edits / width).cast("int") + _MIN_CHUNKS)
    min_shift = shiftright(lengths["b"] - lengths["a"] - max_edits, 1)

    def add_block(missing: Column, start: Column) -> Column:
        chunks = regexp_extract_all(substring(a, start, block_size), pattern, 0)
        search_window = substring(
            b, greatest(start + min_shift, lit(1)), block_size + max_edits + 1
        )

        def add_missing(total: Column, window: Column) -> Column:
            return total + size(F.filter(chunks, lambda chunk: ~window.contains(chunk)))

        return aggregate(array(search_window), missing, add_missing)

    return aggregate(sequence(lit(1), lengths["a"] + 1, block_size), lit(0), add_block)


def _within_segmented_distance(
    a: Column, b: Column, lengths: Column, max_edits: Column
) -> Column:
    """Check whether the sum of the segment edit distances is at most `max_edits`.

    Splits `a` at fixed intervals and `b` at the matching anchors, skipping anchors with no match.
    """
    step = greatest(sqrt(lengths["a"]).cast("int"), lit(_MIN_STEP_LENGTH))

    def make_state(pos_a: Column, pos_b: Column, remaining_edits: Column) -> Column:
        return struct(
            pos_a.alias("a"), pos_b.alias("b"), remaining_edits.alias("spare")
        )

    def count_edits(state: Column, width_a: Column, width_b: Column) -> Column:
        """Count a segment's edits, assuming a full rewrite if it is too long to compare cheaply."""
        left = substring(a, state["a"], width_a)
        right = substring(b, state["b"], width_b)
        return (
            when(
                least(width_a, width_b) > _MAX_STEPS * step, greatest(width_a, width_b)
            )
            .when(left == right, 0)
            .otherwise(levenshtein(left, right))
        )

    def advance(state: Column, pos_a: Column) -> Column:
        width = pos_a - state["a"]
        max_shift = least(width, state["spare"])
        window = substring(
            b, state["b"] + width - max_shift, 2 * max_shift + _ANCHOR_WIDTH
        )
        anchor = substring(a, pos_a, _ANCHOR_WIDTH)
        # Search from the expected position first, since repetitive text has many anchor matches.
        positions = array(
            position(anchor, window, max_shift + 1), position(anchor, window)
        )

        def split_at_match(_: Column, match_pos: Column) -> Column:
            width_b = width - max_shift + match_pos - 1
            return make_state(
                pos_a,
                state["b"] + width_b,
                state["spare"] - count_edits(state, width, width_b),
            )

        within_budget = (state["spare"] >= 0) & (
            width <= state["spare"] + _MAX_STEPS * step
        )
        first_match = F.slice(array_remove(positions, 0), 1, 1)
        return when(
            within_budget, aggregate(first_match, state, split_at_match)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        remaining_lengths = lengths["a"] + 1 - state["a"], lengths["b"] + 1 - state["b"]
        return count_edits(state, *remaining_lengths) <= state["spare"]

    split_points = sequence(
        lit(1), greatest(lengths["a"] + 1 - _ANCHOR_WIDTH, lit(1)), step
    )
    return aggregate(
        split_points, make_state(lit(1), lit(1), max_edits), advance, finish
    )


def _within_full_distance(a: Column, b: Column, max_edits: Column) -> Column:
    def make_pair(*texts: Column) -> Column:
        return struct(*(text.alias(side) for text, side in zip(texts, "ab")))

    def strip_prefix_and_reverse(pair: Column, prefix_length: Column) -> Column:
        return make_pair(
            *(reverse(substr(pair[side], prefix_length + 1)) for side in "ab")
        )

    def trim(pair: Column, _: Column) -> Column:
        return aggregate(
            array(_common_prefix_length(pair["a"], pair["b"])),
            pair,
            strip_prefix_and_reverse,
        )

    def compare(pair: Column) -> Column:
        return call_function("levenshtein", pair["a"], pair["b"], max_edits) >= 0

    return aggregate(lit(["start", "end"]), make_pair(a, b), trim, compare)


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Find the length of the common prefix by binary search."""

    def extend(length: Column, bit: Column) -> Column:
        candidate = length + F.pow(2, bit).cast("int")
        return when(F.left(a, candidate) == F.left(b, candidate), candidate).otherwise(
            length
        )

    highest_bit = log2(octet_length(a) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), extend)
