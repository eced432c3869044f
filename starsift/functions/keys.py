"""Hash keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholders for a missing name or date, and the title prefix length, used in review ids.
# Stored ids were built with these values, so they must never change.
MISSING_NAME = "nan"
MISSING_DAY = "NaT"
TITLE_LENGTH = 50


def review_id() -> Column:
    """Build the upsert key that matches a reloaded or edited review to its earlier version.

    Hashes the reviewer name, parsed rating and date, and cleaned title. A null rating means the
    export had no rating column.
    """
    return expr(f"""
        sha2(concat_ws('|',
            coalesce(reviewer_name, '{MISSING_NAME}'),
            coalesce(string(rating), ''),
            coalesce(string(date(review_date)), '{MISSING_DAY}'),
            left(review_title, {TITLE_LENGTH})
        ), 256)
    """)


def digest(*values: str) -> Column:
    """Return a SHA-256 hex digest of the values, to avoid shuffling or storing long texts.

    Values are length-prefixed to distinguish null from empty, and ('a', 'bc') from ('ab', 'c').
    """
    prefixed = [
        f"coalesce(octet_length(string({v})) || ':' || string({v}), '-')"
        for v in values
    ]
    return expr(f"sha2({' || '.join(prefixed)}, 256)")
