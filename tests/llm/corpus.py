"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [
    "an",
    "er",
    "th",
    "on",
    "ing",
    "re",
    "st",
    "ou",
    "é",
    "ly",
    "ka",
    "mü",
    "sh",
    "ve",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document row_no size salt hash content kept score node root key bucket count total "
    "value queue weight position words n_tokens token_ids spans payload digest rank cell a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def build_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows covering nulls, empty and long texts, duplicate rows and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (None, generate_text(901, 120)),
        (None, None),
        (9004, generate_text(902, 120)),
        (9004, generate_text(902, 120)),
        (9004, generate_text(903, 120)),
        (9005, generate_text(904, long_text_words)),
        (-7, "Ünï côde \U0001f600 \x00 İ"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (id, text, optional source) rows and add `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, None)[:3] for row in rows]
    table = spark.createDataFrame(
        padded_rows, "doc_id long, text string, source string"
    ).toArrow()
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def by_id(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids ascending, nulls last."""
    return doc_id is None, doc_id or 0


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components
