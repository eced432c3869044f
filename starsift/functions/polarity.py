"""Rule-based polarity scoring, based on VADER (Hutto and Gilbert, ICWSM 2014).

A text is a sequence of tokens, and each token has these features:

- `is_word`, `valence`: whether it is a sentiment word in the lexicon, and its score
- `factor`: its score if it is a negation, else 1
- `boost`: its score if it is a booster, else 0
- `cue`: its role in the phrase rules
- `stressed`: whether it is all caps while at least one token in the text isn't
- `side`: -1 before the text's first 'but', 1 after it, else 0
- `in_idiom`, `idiom_valence`: whether it is part of an idiom, and that idiom's score

`token_valence` implements the rules once, using operators common to Spark columns and NumPy arrays.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

Values = TypeVar("Values")

# The model's published weights.
CAPITALS_EMPHASIS = 0.733
BOOSTER_WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEVER_SO_FACTOR = {2: 1.5, 3: 1.25}
LEAST_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_EMPHASIS = (0.0, 0.0, 0.36, 0.54, 0.96)
SMOOTHING = 15

# Built-in cue words, independent of the lexicon.
NO_CUE, BUT, SO, NEVER, LEAST, AT, KIND, OF = range(8)
CUES = {
    "but": BUT,
    "so": SO,
    "this": SO,
    "never": NEVER,
    "least": LEAST,
    "at": AT,
    "very": AT,
    "kind": KIND,
    "of": OF,
}

IDIOM_LENGTHS = (2, 3)

# Default feature values for positions beyond either end of the text.
PADDING_FEATURES = {"factor": 1.0, "boost": 0.0, "cue": NO_CUE}


def token_valence(
    get_feature: Callable[[str, int], Values],
    where: Callable[..., Values],
    use_phrase_rules: bool,
) -> Values:
    """Compute each token's contribution to its text's valence.

    `get_feature(name, offset)` returns a feature of the token at the given relative offset, and
    `where(condition, a, b)` is an element-wise conditional. `use_phrase_rules` enables the rules
    for 'never so', idioms, 'least' and 'kind of'.
    """

    def apply_boost(valence: Values, boost: Values) -> Values:
        return valence + where(valence < 0, -boost, boost)

    def has_cue(offset: int, cue: int) -> Values:
        return get_feature("cue", offset) == cue

    valence = apply_boost(
        get_feature("valence", 0),
        where(get_feature("stressed", 0), CAPITALS_EMPHASIS, 0.0),
    )
    for distance, weight in BOOSTER_WEIGHT_BY_DISTANCE.items():
        factor = get_feature("factor", -distance)
        if use_phrase_rules and distance in NEVER_SO_FACTOR:
            factor = where(
                has_cue(-1, SO) & has_cue(-distance, NEVER),
                NEVER_SO_FACTOR[distance],
                factor,
            )
        valence = apply_boost(
            valence * factor, get_feature("boost", -distance) * weight
        )

    if use_phrase_rules:
        valence = where(
            get_feature("in_idiom", 0), get_feature("idiom_valence", 0), valence
        )
        valence = valence * where(
            has_cue(-1, LEAST) & ~has_cue(-2, AT), LEAST_FACTOR, 1.0
        )
        valence = where(has_cue(0, KIND) & has_cue(1, OF), 0.0, valence)

    side = get_feature("side", 0)
    contrast = where(
        side < 0, BEFORE_BUT_FACTOR, where(side > 0, AFTER_BUT_FACTOR, 1.0)
    )
    return where(get_feature("is_word", 0), valence * contrast, 0.0)


def polarity_score(stats: str) -> Column:
    """Add punctuation emphasis to a text's summed valence and normalize it to [-1, 1].

    `stats` is a struct column with the fields `valence`, `exclamations` and `questions`.
    """
    exclamations = (
        f"{EXCLAMATION_EMPHASIS}D * least({stats}.exclamations, {MAX_EXCLAMATIONS})"
    )
    questions = f"array{QUESTION_EMPHASIS}[least({stats}.questions, {len(QUESTION_EMPHASIS) - 1})]"
    # Values that cancel out must give exactly 0, or the emphasis would apply to a rounding error.
    total = f"round({stats}.valence, 9)"
    raw_score = f"({total} + signum({total}) * ({exclamations} + double({questions})))"
    return expr(
        f"round({raw_score} / sqrt({raw_score} * {raw_score} + {SMOOTHING}), 4)"
    )
