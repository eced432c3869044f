"""Whitespace handling for review texts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Unicode whitespace and the four ASCII separators. Exports decoded as Latin-1 often contain U+0085
# and U+00A0, which Java's plain \s doesn't match.
WHITE_SPACE = r"(?U:[\s\x1c-\x1f])"
NOT_WHITE_SPACE = r"(?U:[^\s\x1c-\x1f])"

# Whitespace other than a plain space. The cheap first check rejects nearly every character.
_OTHER_WHITE_SPACE = rf"[^ -~](?<={WHITE_SPACE})"


def null_to_empty(text: str) -> Column:
    """Replace null with an empty string."""
    return expr(f"coalesce({text}, '')")


def clean_text(text: str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    normalized = f"regexp_replace({text}, r'{_OTHER_WHITE_SPACE}', ' ')"
    return expr(f"trim(regexp_replace({normalized}, '  +', ' '))")


def strip(text: str) -> Column:
    """Remove leading and trailing whitespace only."""
    return expr(
        f"regexp_extract({text}, r'(?s){NOT_WHITE_SPACE}(?:.*{NOT_WHITE_SPACE})?', 0)"
    )


def has_content(text: str) -> Column:
    """Return false for null, empty and whitespace-only texts."""
    return null_to_empty(text).rlike(NOT_WHITE_SPACE)


def full_review() -> Column:
    """Concatenate `review_title` and `review_text` with a space, treating nulls as empty."""
    return expr("concat_ws('', review_title, ' ', review_text)")
