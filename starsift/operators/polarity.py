"""Lexicon-based polarity scoring of texts.

If the lexicon fits in memory, texts are scored in Arrow batches without a shuffle. A larger
lexicon is joined to the exploded tokens, and window functions supply each token's neighbours.
Both paths apply the rules in `functions.polarity`.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    signum,
    struct,
    try_element_at,
    when,
)

from starsift.functions.arrow_text import (
    TermOccurrences,
    lower,
    iter_ngrams,
    pieces,
    to_struct_array,
    to_numpy,
)
from starsift.functions.polarity import (
    PADDING_FEATURES,
    BUT,
    CUES,
    IDIOM_LENGTHS,
    NO_CUE,
    polarity_score,
    token_valence,
)
from starsift.functions.text import NOT_WHITE_SPACE
from starsift.operators.columns import with_column_once
from starsift.operators.dictionary import Dictionary

MIN_TOKEN_LENGTH = 2

_PUNCTUATION_MARKS = {"exclamations": "!", "questions": "?"}


def with_polarity(
    df: DataFrame,
    key_columns: Sequence[str],
    text: Column,
    lexicon: Dictionary,
    special_phrases: bool = False,
) -> DataFrame:
    """Add `polarity_score` (-1 to 1) for non-null text. `key_columns` must be a unique key."""
    if lexicon.local is None:
        valences = _compute_valences_with_join(
            df, key_columns, text, lexicon.frame, special_phrases
        )
        df = df.join(valences, list(key_columns), "left")
        counts = [
            regexp_count(text, lit(f"[{mark}]")).alias(name)
            for name, mark in _PUNCTUATION_MARKS.items()
        ]
        valence_stats = struct(expr("coalesce(valence, 0) AS valence"), *counts)
    else:
        valence_stats = _compute_valence_stats_with_udf(
            text, lexicon.local, special_phrases
        )
    stats_df = df.withColumn("tally", valence_stats).drop("valence")
    return with_column_once(stats_df, "polarity_score", polarity_score("tally")).drop(
        "tally"
    )


def tokenize_for_lexicon(
    df: DataFrame, columns: Sequence[str], text: Column | str
) -> DataFrame:
    """Return one row per token: `columns`, `position`, the `written` form and lowercase `token`.

    Leading and trailing punctuation is stripped, unless that would leave fewer than two
    characters. This preserves emoticons.
    """
    raw_tokens = regexp_extract_all(
        text, lit(f"{NOT_WHITE_SPACE}{{{MIN_TOKEN_LENGTH},}}"), 0
    )
    stripped = regexp_extract("piece", r"(?s)\P{Punct}.*\P{Punct}", 0)
    return (
        df.select(*columns, posexplode(raw_tokens).alias("position", "piece"))
        .withColumn("core", stripped)
        .selectExpr(*columns, "position", "if(core = '', piece, core) AS written")
        .withColumn("token", F.lower("written"))
    )


def _compute_valence_stats_with_udf(
    text: Column, lexicon: pa.Table, special_phrases: bool
) -> Column:
    @arrow_udf("struct<valence: double, exclamations: int, questions: int>")
    def compute_valence_stats(texts: pa.Array) -> pa.Array:
        counts = {
            name: pc.count_substring(texts, mark)
            for name, mark in _PUNCTUATION_MARKS.items()
        }
        return to_struct_array(
            valence=_compute_batch_valences(texts, lexicon, special_phrases), **counts
        )

    return compute_valence_stats(text)


def _compute_batch_valences(
    texts: pa.Array, lexicon: pa.Table, special_phrases: bool
) -> np.ndarray:
    raw_tokens = pieces(texts)
    stripped = pc.utf8_trim(raw_tokens.values, string.punctuation)
    cased_tokens = pc.if_else(
        pc.greater_equal(pc.utf8_length(stripped), MIN_TOKEN_LENGTH),
        stripped,
        raw_tokens.values,
    )
    length_mask = (to_numpy(pc.utf8_length(cased_tokens)) >= MIN_TOKEN_LENGTH)[
        raw_tokens.codes
    ]
    tokens = TermOccurrences(
        raw_tokens.rows[length_mask], raw_tokens.codes[length_mask], lower(cased_tokens)
    )
    rows, codes = tokens.rows, tokens.codes

    entries = lexicon.take(pc.index_in(tokens.values, lexicon["entry"]))
    kind = entries["kind"].to_numpy()
    score = entries["score"].fill_null(0.0).to_numpy()
    cue = pc.take(list(CUES.values()), pc.index_in(tokens.values, pa.array(list(CUES))))
    features_by_code = {
        "is_word": kind == "word",
        "valence": score,
        "factor": np.where(kind == "negation", score, 1.0),
        "boost": np.where(kind == "booster", score, 0.0),
        "cue": to_numpy(cue.fill_null(NO_CUE)),
    }

    # Only sentiment words have a valence, so evaluate the rules on just those tokens.
    word_indices = np.flatnonzero(features_by_code["is_word"][codes])
    is_all_caps = to_numpy(pc.ascii_is_upper(cased_tokens))[codes]
    has_non_caps_token = np.bincount(rows[~is_all_caps], minlength=len(texts)) > 0
    but_indices = np.flatnonzero((features_by_code["cue"] == BUT)[codes])
    first_but = np.full(len(texts), np.nan)
    np.fmin.at(first_but, rows[but_indices], but_indices)
    context_features = {
        "stressed": is_all_caps[word_indices] & has_non_caps_token[rows[word_indices]],
        "side": np.nan_to_num(np.sign(word_indices - first_but[rows[word_indices]])),
        **(
            _match_batch_idioms(tokens, word_indices, lexicon)
            if special_phrases
            else {}
        ),
    }

    def get_feature(name: str, offset: int) -> np.ndarray:
        if offset == 0:
            return (
                context_features[name]
                if name in context_features
                else features_by_code[name][codes[word_indices]]
            )
        indices = np.clip(word_indices + offset, 0, len(rows) - 1)
        in_same_text = (indices == word_indices + offset) & (
            rows[indices] == rows[word_indices]
        )
        return np.where(
            in_same_text, features_by_code[name][codes[indices]], PADDING_FEATURES[name]
        )

    valences = token_valence(get_feature, np.where, special_phrases)
    return np.bincount(rows[word_indices], valences, len(texts)).astype(float)


def _match_batch_idioms(
    tokens: TermOccurrences, indices: np.ndarray, lexicon: pa.Table
) -> dict:
    idioms = lexicon.filter(pc.equal(lexicon["kind"], "idiom")).sort_by("entry")
    first_words = pc.list_element(pc.split_pattern(idioms["entry"], " "), 0)
    candidates = np.flatnonzero(
        to_numpy(pc.is_in(tokens.values, first_words))[tokens.codes]
    )
    no_idiom = idioms.num_rows
    first_match = np.full(len(tokens.rows), no_idiom)
    ngrams_by_length = iter_ngrams(tokens, candidates, max(IDIOM_LENGTHS))
    for length, (starts, ngrams) in zip(IDIOM_LENGTHS, ngrams_by_length):
        idiom_indices = to_numpy(
            pc.index_in(ngrams.values, idioms["entry"]).fill_null(no_idiom)
        )
        for offset in range(length):
            first_match[starts + offset] = np.minimum(
                first_match[starts + offset], idiom_indices[ngrams.codes]
            )
    scores = np.append(idioms["score"].to_numpy(), 0.0)
    return {
        "in_idiom": first_match[indices] < no_idiom,
        "idiom_valence": scores[first_match[indices]],
    }


def _compute_valences_with_join(
    df: DataFrame,
    key_columns: Sequence[str],
    text: Column,
    lexicon: DataFrame,
    special_phrases: bool,
) -> DataFrame:
    text_window = Window.partitionBy(*key_columns)
    ordered_window = text_window.orderBy("position")
    tokens = tokenize_for_lexicon(df, key_columns, text)
    if special_phrases:
        tokens = _match_idioms_with_join(tokens, lexicon, ordered_window)

    kind = col("kind")
    score = col("score")
    position = col("position")
    cue = try_element_at(map_from_arrays(lit([*CUES]), lit([*CUES.values()])), "token")
    is_all_caps = col("written").rlike("[A-Z]") & ~col("written").rlike("[a-z]")
    first_but = F.min(when(cue == BUT, position)).over(text_window)
    features = tokens.join(lexicon, col("token") == col("entry"), "left").withColumns(
        {
            "is_word": kind.eqNullSafe("word"),
            "valence": score,
            "factor": when(kind == "negation", score).otherwise(1.0),
            "boost": when(kind == "booster", score).otherwise(0.0),
            "cue": coalesce(cue, lit(NO_CUE)),
            "stressed": is_all_caps & bool_or(~is_all_caps).over(text_window),
            "side": signum(position - coalesce(first_but, position)),
        }
    )

    def get_feature(name: str, offset: int) -> Column:
        return (
            lead(name, offset, PADDING_FEATURES[name]).over(ordered_window)
            if offset
            else col(name)
        )

    valence = token_valence(
        get_feature,
        lambda condition, a, b: when(condition, a).otherwise(b),
        special_phrases,
    )
    valences = features.select(*key_columns, valence.alias("value"))
    return valences.groupBy(*key_columns).agg(F.sum("value").alias("valence"))


def _match_idioms_with_join(
    tokens: DataFrame, lexicon: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    lead_tokens = [
        lead("token", offset, "").over(ordered_window)
        for offset in range(max(IDIOM_LENGTHS))
    ]
    tokens = tokens.withColumns(
        {
            f"phrase_{length}": concat_ws(" ", *lead_tokens[:length])
            for length in IDIOM_LENGTHS
        }
    )
    matches = []
    for length in IDIOM_LENGTHS:
        idioms = lexicon.where("kind = 'idiom'").selectExpr(
            f"entry AS phrase_{length}", f"struct(entry, score) AS idiom_{length}"
        )
        tokens = tokens.join(idioms, f"phrase_{length}", "left")
        matches += [
            lag(f"idiom_{length}", offset).over(ordered_window)
            for offset in range(length)
        ]
    first_match = least(*matches)
    return tokens.withColumns(
        {"in_idiom": first_match.isNotNull(), "idiom_valence": first_match["score"]}
    )
