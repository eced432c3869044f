"""Every pair of strings that reaches an edit similarity, with built-in functions only.

Cut the longer string into more pieces than it may have edits. Then some piece is whole, has no more
edits than pieces before it, and at most k edits in the k pieces after it, for every k (Kärkkäinen
and Na, ALENEX 2007). It stands in the shorter string near its old place (Li, Deng, Wang and Feng,
PVLDB 2011). So joining the pieces of all strings to the grams of all strings, within bands of
length and cells of position, and comparing what follows them, misses no pair.

There is a gram for every character, so grams are never shuffled. A task gets the stretches of text
that reach into its cell, cuts them up and joins them in place. A cell with too many pieces for one
task is split into tiles, and tiles are joined in waves that each shuffle about the text's size.
Unrelated strings share a piece by chance too. Such meetings take no disk, but their time grows with
the square of the number of strings.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    decode,
    encode,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    log,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from starsift.llm.edit_distance import filter_by_edit_distance
from starsift.llm.frames import CountedFrame
from starsift.schemas import create_local_df
from starsift.sources.scratch import materialize, stage

PIECES_PER_CELL = 300_000
PIECES_PER_TASK = 600_000
SMALLEST_WAVE = 256 << 20
# A task holds all grams of a row at once, so a long stretch travels as several rows.
GRAMS_PER_ROW = 8_192

_BAND_STEP = math.log(1.1)
_MAX_CELLS = 16
_LOOKAHEAD_SEGMENTS = 4
_ROW_BYTES = 24

_SINGLE_BYTE_CHARSET = "ISO-8859-1"
# All bytes of a character in UTF-8 but the last.
_LEADING_BYTES_PATTERN = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
# Bytes in the guise of a string, which unlike a binary value is not copied whenever it is read.
_PASSAGE_SQL = f"string(substr(text, at + 1, {1 + _LOOKAHEAD_SEGMENTS} * width))"


class _Tile(NamedTuple):
    """A task: the grams from `first` to `last` of a band, against one `part` of the pieces.

    About `volume` characters are shuffled for it.
    """

    band: int
    shortest: int
    longest: int
    first: int
    last: int
    part: int
    parts: int
    volume: int


def allowed_edits(length_a: Column, length_b: Column, similarity: Fraction) -> Column:
    share = 1 - similarity
    return floor(
        greatest(length_a, length_b).cast("long") * share.numerator / share.denominator
    )


def filter_similar_pairs(
    pairs: DataFrame, forms: DataFrame, similarity: Fraction
) -> DataFrame:
    """The pairs `a`, `b` whose strings, given as `node` and `form`, reach the similarity."""
    both = pairs.join(forms.toDF("a", "of_a"), "a").join(forms.toDF("b", "of_b"), "b")
    both = both.withColumn(
        "allowed", allowed_edits(F.length("of_a"), F.length("of_b"), similarity)
    )
    return materialize(filter_by_edit_distance(both).select("a", "b"), "similar-pairs")


def links_between_groups(forms: DataFrame, similarity: Fraction) -> DataFrame:
    """From `node`, `group` and `form`: all similar pairs `a`, `b` that lie in different groups."""
    length = col("length")
    measured = (
        forms.withColumn("length", F.length("form").cast("long"))
        .withColumn("edits", allowed_edits(length, length, similarity))
        .withColumn("gram_widths", _gram_widths(length, similarity))
        # In this order, a wave skips the pages that hold other lengths.
        .sortWithinPartitions("length")
    )
    forms, totals = stage(measured, "forms", size=F.sum("length"))
    volume = max(SMALLEST_WAVE, (totals["size"] or 0) * 3 // 2)
    found = [
        materialize(_candidate_pairs(forms, wave, similarity), "met-pairs")
        for wave in _batch_tiles(_plan_tiles(forms, similarity), volume)
    ]
    if not found:
        return forms.selectExpr("node AS a", "node AS b").limit(0)
    return _verify_pairs(
        reduce(lambda a, b: a.union(b), found).distinct(), forms, similarity, volume
    )


def _plan_tiles(forms: DataFrame, similarity: Fraction) -> Iterator[_Tile]:
    """Split each band by its size. Any lengths that strings can have make at most 226 bands."""
    sizes = F.count("*").alias("strings"), F.min("length"), F.max("length")
    shorter = forms.groupBy(_length_band(col("length")).alias("band")).agg(*sizes)
    longer = (
        _explode_length_bands(forms)
        .groupBy("band")
        .agg(F.count("*"), F.sum(col("edits") + 1))
    )
    bands = sorted(shorter.join(longer, "band").collect())
    for band, strings, shortest, longest, partners, pieces in bands:
        span = math.ceil(longest / min(_MAX_CELLS, math.ceil(pieces / PIECES_PER_CELL)))
        reach = min(longest, span + math.ceil(longest * (1 - similarity)))
        parts = math.ceil(pieces * reach / longest / PIECES_PER_TASK)
        extra = _ROW_BYTES + (1 + _LOOKAHEAD_SEGMENTS) * longest * partners // pieces
        volume = strings * (span + extra) + partners * (reach + extra) // parts
        for first, part in product(range(0, longest, span), range(parts)):
            yield _Tile(
                band, shortest, longest, first, first + span - 1, part, parts, volume
            )


def _batch_tiles(tiles: Iterable[_Tile], volume: int) -> Iterator[list[_Tile]]:
    wave, filled = [], 0
    for tile in tiles:
        if wave and filled + tile.volume > volume:
            yield wave
            wave, filled = [], 0
        wave.append(tile)
        filled += tile.volume
    if wave:
        yield wave


def _candidate_pairs(
    forms: DataFrame, wave: list[_Tile], similarity: Fraction
) -> DataFrame:
    """`a`, `b` and the `length` of a, if they share a piece and nearly what follows it."""
    schema = dict.fromkeys(_Tile._fields, "bigint") | {"task": "int"}
    numbered = [(*tile, task) for task, tile in enumerate(wave)]
    tiles = broadcast(create_local_df(forms.sparkSession, schema, numbered))
    forms = forms.where(
        col("length").between(wave[0].shortest, wave[-1].longest // similarity)
    )
    forms = forms.withColumn("form", _byte_per_character(col("form")))
    pieces = _explode_segments(forms, tiles, len(wave), similarity).hint("shuffle_hash")
    eligible = expr("""place BETWEEN earliest AND latest
        AND g.length - place BETWEEN least_left AND most_left
        AND g.length >= p.length - edits AND p.group != g.group
        AND (g.length < p.length OR g.length = p.length AND g.node < p.node)""")
    return (
        _explode_ngrams(forms, tiles, len(wave))
        .alias("g")
        # Two keys of 32 bits are looked up as a single number.
        .join(pieces.alias("p"), ["task", "key"])
        # Unlike a conjunction, this keeps the cheap test first.
        .where(when(eligible, _lookahead_matches()))
        .selectExpr("p.node AS a", "g.node AS b", "p.length")
        .distinct()
    )


def _explode_segments(
    forms: DataFrame, tiles: DataFrame, tasks: int, similarity: Fraction
) -> DataFrame:
    """Each piece and the text `ahead` of it, in every task where a shorter string might hold it."""
    width = col("width")
    half = shiftright("width", 1)
    # Piece i moves by at most i places, and by at most edits - i as seen from the end.
    lowest = """greatest(
        ceil(first / (width + 1)),
        ceil(try_divide(first - edits + greatest(0, length - longest), width - 1)))"""
    highest = """least(
        edits,
        floor(try_divide(last, width - 1)),
        floor((last + edits + least(edits, length - shortest)) / (width + 1)))"""
    stretch = f"substr(form, lowest * width + 1, (highest - lowest + 1 + {_LOOKAHEAD_SEGMENTS}) * width)"
    passages = (
        f"transform(sequence(0, (count - 1) * width, width), at -> {_PASSAGE_SQL})"
    )
    # Once a passage recurs in a stretch, the numbers no longer tell where its pieces stand.
    slack = when(size("passages") == col("count"), 0).otherwise(2 * col("length"))
    has_next = F.length("passage") >= 2 * width
    kept = "task", "node", "group", "length", "edits"
    return (
        _explode_length_bands(forms)
        .withColumn("width", _segment_width(col("length"), similarity))
        .join(tiles, "band")
        .where("pmod(xxhash64(node), parts) = part")
        .withColumns({"lowest": expr(lowest), "highest": expr(highest)})
        .where("lowest <= highest")
        .withColumn("count", expr("int(highest - lowest + 1)"))
        .selectExpr(*kept, "width", "lowest", "count", f"{stretch} AS text")
        .repartitionById(tasks, "task")
        .withColumn("passages", array_distinct(expr(passages)))
        .withColumn("slack", slack)
        .select("*", posexplode_outer("passages").alias("index", "passage"))
        .withColumn("number", expr("lowest + index"))
        .select(
            *kept,
            _hash_substring("passage", lit(0), width).alias("key"),
            expr("number * (width - 1) - slack AS earliest"),
            expr("number * (width + 1) + slack AS latest"),
            expr("length - edits - number * (width - 1) - slack AS least_left"),
            expr("length + edits - number * (width + 1) + slack AS most_left"),
            when(has_next, _hash_substring("passage", width, half)).alias("near_half"),
            _hash_substring("passage", width + half, width - half).alias("far_half"),
            _byte_substring("passage", width, _LOOKAHEAD_SEGMENTS * width)
            .cast("string")
            .alias("ahead"),
        )
    )


def _explode_ngrams(forms: DataFrame, tiles: DataFrame, tasks: int) -> DataFrame:
    """Each gram as wide as a longer string's pieces, its `place`, and the `passage` it begins."""
    width = col("width")
    final = "least(last, length - width)"
    stretch = f"substr(form, start + 1, count - 1 + {1 + _LOOKAHEAD_SEGMENTS} * width)"
    kept = "task", "node", "group", "length", "width"
    return (
        forms.withColumn("band", _length_band(col("length")))
        .withColumn("width", explode("gram_widths"))
        .join(tiles, "band")
        .where("first + width <= length")
        .withColumn(
            "start", explode(expr(f"sequence(first, {final}, {GRAMS_PER_ROW})"))
        )
        .withColumn("count", expr(f"int(least({GRAMS_PER_ROW}, {final} - start + 1))"))
        .selectExpr(*kept, "start", "count", f"{stretch} AS text")
        .repartitionById(tasks, "task")
        .withColumn("at", explode_outer(expr("sequence(0, count - 1)")))
        .select(
            *kept,
            expr("start + at AS place"),
            _hash_substring("text", col("at"), width).alias("key"),
            expr(f"{_PASSAGE_SQL} AS passage"),
        )
    )


def _lookahead_matches() -> Column:
    """Whether the text after a gram can be the text after a piece, with an edit in each piece."""
    width = col("width")
    half = shiftright("width", 1)
    # One edit leaves a half of the next piece whole, which is far quicker to rule out.
    half_whole = isnull("near_half") | (
        _hash_substring("passage", width, half) == col("near_half")
    )
    for shift in (0, -1, 1):
        half_whole |= _hash_substring(
            "passage", width + half + shift, width - half
        ) == col("far_half")
    # Cutting both to the same length can double the edits.
    of_piece = col("ahead").cast("binary")
    of_gram = _byte_substring("passage", width, octet_length("ahead"))
    decoded = decode(of_piece, _SINGLE_BYTE_CHARSET), decode(
        of_gram, _SINGLE_BYTE_CHARSET
    )
    return half_whole & (
        (of_piece == of_gram) | (levenshtein(*decoded, 2 * _LOOKAHEAD_SEGMENTS) >= 0)
    )


def _verify_pairs(
    pairs: DataFrame, forms: DataFrame, similarity: Fraction, volume: int
) -> DataFrame:
    """Compare the pairs in full. A pair takes up to three strings through the shuffles."""
    pairs, totals = stage(pairs, "candidates", count=F.count("*"), size=F.sum("length"))
    waves = 1 + 3 * (totals["size"] or 0) // volume

    def links(wave: int) -> DataFrame:
        own = pairs.where(pmod(xxhash64("a", "b"), waves) == wave).select("a", "b")
        nodes = own.select(explode(array("a", "b")).alias("node"))
        paired = CountedFrame(nodes, 2 * totals["count"] // waves)
        needed = forms.join(paired.lookup, "node", "left_semi")
        return filter_similar_pairs(own, needed.select("node", "form"), similarity)

    return reduce(lambda a, b: a.union(b), map(links, range(waves)))


def _explode_length_bands(forms: DataFrame) -> DataFrame:
    """Each string with every `band` that may hold a similar one that is no longer."""
    bands = sequence(_length_band(expr("length - edits")), _length_band(col("length")))
    return forms.withColumn("band", explode(bands))


def _gram_widths(length: Column, similarity: Fraction) -> Column:
    longest = floor(length * similarity.denominator / similarity.numerator)
    # From this length on, all pieces have the same width.
    settled = greatest(length, lit(min(similarity.denominator**2, 1 << 31)))
    longer = sequence(length, least(longest, settled))
    return array_distinct(
        transform(longer, lambda other: _segment_width(other, similarity))
    )


def _segment_width(length: Column, similarity: Fraction) -> Column:
    return floor(length / (allowed_edits(length, length, similarity) + 1)).cast("int")


def _length_band(length: Column) -> Column:
    return floor(log(length) / _BAND_STEP)


def _byte_per_character(form: Column) -> Column:
    """Each character's last byte in UTF-8. Merging characters never adds to an edit distance."""
    encoded = form.cast("binary")
    last_bytes = regexp_replace(
        decode(encoded, _SINGLE_BYTE_CHARSET), _LEADING_BYTES_PATTERN, ""
    )
    is_ascii = F.length(encoded) == col("length")
    return when(is_ascii, encoded).otherwise(encode(last_bytes, _SINGLE_BYTE_CHARSET))


def _hash_substring(text: str, start: Column, count: Column) -> Column:
    return F.hash(_byte_substring(text, start, count))


def _byte_substring(text: str, start: Column, count: Column) -> Column:
    return substring(col(text).cast("binary"), start + 1, count)
