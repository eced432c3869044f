"""A small lexicon for English shop reviews, enough to try the jobs out.

Its words and scores were chosen by hand. Use a full lexicon in production.
"""

_WORDS = {
    3.0: "amazing awesome best brilliant excellent fantastic love loved outstanding perfect superb",
    2.0: "delighted good great happy impressed lovely pleased recommend reliable satisfied :) :-)",
    1.5: "bargain easy friendly helpful nice polite prompt smooth sturdy thanks worth",
    0.8: "decent fair fast fine ok okay quick",
    -1.0: "delay delayed expensive late missing slow",
    -1.8: "broke broken damaged faulty flimsy lost refused unhelpful waste wrong :( :-(",
    -2.3: "bad disappointed disappointing fake poor rude unhappy useless",
    -3.0: "appalling awful disgusting fraud hate horrible scam terrible worst",
}

# The booster increment and negation factor come from the published VADER model.
_BOOSTERS = {
    0.293: "absolutely completely extremely highly incredibly really so totally utterly very",
    -0.293: "almost barely hardly marginally partly slightly somewhat",
}
_NEGATIONS = {
    -0.74: "aren't can't cannot couldn't didn't doesn't don't isn't neither never none nor not "
    "nothing wasn't weren't without won't wouldn't"
}


def _build_entries(
    kind: str, by_score: dict[float, str]
) -> list[tuple[str, str, float]]:
    return [
        (entry, kind, score)
        for score, text in by_score.items()
        for entry in text.split()
    ]


MODIFIERS = _build_entries("booster", _BOOSTERS) + _build_entries(
    "negation", _NEGATIONS
)
LEXICON = _build_entries("word", _WORDS) + MODIFIERS
