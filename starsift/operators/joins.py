"""Broadcast joins that avoid shuffling a large table when the other side is known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# A row is an id or a name of at most 255 bytes and a few numbers; a key is sent as an 8-byte hash.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_KEYS = 4_000_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark `rows` for a broadcast join if `count`, an upper bound on their number, is small enough.

    The rows should be narrow, such as per-file metadata. If there are too many to broadcast,
    adaptive query execution splits skewed partitions.
    """
    if count == 0:
        return rows.limit(0)
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match a key in `lookup` and those that definitely don't.

    Neither result is shuffled. `count` is the row count of `lookup`; if it exceeds the broadcast
    limit, all rows are returned as possible matches.
    """
    if count > MAX_BROADCAST_KEYS:
        return rows, rows.limit(0)
    key_hashes = broadcast(lookup.select(xxhash64(*key).alias("wanted_hash")))
    join_condition = xxhash64(*key) == col("wanted_hash")
    return rows.join(key_hashes, join_condition, "left_semi"), rows.join(
        key_hashes, join_condition, "left_anti"
    )
