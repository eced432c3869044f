"""DataFrame helpers that the corpus operators share. They use built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from starsift.sources.scratch import stage

# The six characters that separate words: space, and tab to carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

# Rows of a few numbers or a digest each, so some tens of megabytes at most.
BROADCAST_ROWS = 500_000
_NARROW_ROWS_PER_TASK = 200_000
_SALTS = 1024


@dataclass(frozen=True)
class CountedFrame:
    """Narrow rows that were written to the shared folder, and how many they are."""

    rows: DataFrame
    count: int

    @property
    def lookup(self) -> DataFrame:
        """The rows as the side of a join that is broadcast if they are few, and else shuffled."""
        return broadcast(self.rows) if self.count <= BROADCAST_ROWS else self.rows

    @property
    def tasks(self) -> int:
        """As many tasks as these rows keep busy."""
        return 1 + self.count // _NARROW_ROWS_PER_TASK


def materialize_and_count(
    frame: DataFrame, label: str, weight: Column | None = None
) -> CountedFrame:
    """Write rows and count them. If their width varies, `weight` says for how many each counts."""
    staged = stage(frame, label, count=F.sum(lit(1) if weight is None else weight))
    return CountedFrame(staged.rows, staged.totals["count"] or 0)


def text_or_empty() -> Column:
    """A document's text, with null as empty."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def content_hash(content: Column) -> Column:
    """128 bits that stand for a string or for bytes."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Tells documents apart though ids be null or repeated. It sorts by id, with null last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def salt(*columns: Column | str) -> Column:
    """Splits the rows of one key. Collect a key's salts with its aggregate to join that back."""
    return pmod(xxhash64(*columns), lit(_SALTS)).cast("int")


def text_task_count(frame: DataFrame, total_bytes: int, bytes_per_task: int) -> int:
    """Tasks for costly work on so many bytes: of bounded size, and smaller if cores would idle."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return max(
        1 + total_bytes // bytes_per_task,
        min(cores, 32 * total_bytes // bytes_per_task),
    )
