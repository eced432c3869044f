"""From buckets of possible matches to connected groups, with built-in functions only.

A group of thousands of near copies has millions of links, but a spanning tree of them gives the
same group. So each bucket's members are first compared with one pivot, and after that only pairs
that aren't connected yet are looked at. No link that could join two groups is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from starsift.llm.frames import CountedFrame, materialize_and_count

# A node number leaves room above it for a rank, so that one minimum of longs picks the pivot.
_NODE_BITS = 56
WORST_RANK = 127
_TILE_ROWS = 512


def find_connected_groups(
    entries: DataFrame,
    compatible: Callable[[Column, Column], Column],
    verify: Callable[[CountedFrame], DataFrame],
) -> CountedFrame:
    """`node` and `root`, the smallest node of its group, for the nodes that aren't that one.

    `entries` has `bucket`, `node` (from `monotonically_increasing_id`), `traits`, and `rank`, from
    0 for the likeliest pivot to `WORST_RANK`. Two nodes are linked if they share a bucket in which
    their traits are `compatible`, and `verify` keeps them when given as a pair of `a` and `b`.
    """
    ranked = shiftleft(col("rank").cast("long"), _NODE_BITS) + col("node")
    pivot = F.min(ranked).bitwiseAND((1 << _NODE_BITS) - 1)
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), pivot.alias("pivot")
    )
    shared = materialize_and_count(buckets.where("size > 1"), "shared-buckets")
    members = materialize_and_count(
        entries.drop("rank").join(shared.lookup, "bucket"), "bucket-members"
    ).rows

    pivots = members.where("node = pivot").select(
        "bucket", col("traits").alias("pivot_traits")
    )
    others = members.where("node != pivot")
    spokes = (
        others.join(CountedFrame(pivots, shared.count).lookup, "bucket")
        .where(compatible(col("traits"), col("pivot_traits")))
        .selectExpr("node AS a", "pivot AS b")
    )
    roots = connected_components(
        verify(materialize_and_count(spokes.distinct(), "pivot-pairs"))
    )

    open_pairs = materialize_and_count(
        _unconnected_pairs(others.where("size > 2"), roots, compatible), "pairs"
    )
    return (
        connected_components(verify(open_pairs), roots) if open_pairs.count else roots
    )


def compatible_pairs(
    entries: DataFrame, compatible: Callable[[Column, Column], Column]
) -> CountedFrame:
    """Every pair `a` < `b` that `linked_groups` would have to verify if it skipped none."""
    return materialize_and_count(
        _unconnected_pairs(entries, _empty_roots(entries), compatible), "pairs"
    )


def connected_components(
    links: DataFrame, roots: CountedFrame | None = None
) -> CountedFrame:
    """Connected components of the links `a`, `b`, as in `linked_groups`, on top of earlier `roots`.

    Every root hooks on to the smallest root next to it, paths are halved until all nodes point at
    roots, and the links within a group are dropped. That takes a logarithmic number of steps.
    """
    roots = roots or _empty_roots(links)
    crossing = materialize_and_count(_cross_component_edges(links, roots), "links")
    while crossing.count:
        hooks = crossing.rows.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        forest = roots.rows.unionByName(hooks).coalesce(roots.tasks + crossing.tasks)
        roots = _compress_paths(materialize_and_count(forest, "forest"))
        remaining = _cross_component_edges(crossing.rows, roots).coalesce(
            crossing.tasks
        )
        crossing = materialize_and_count(remaining, "links")
    return roots


def with_root(rows: DataFrame, roots: CountedFrame, node: str, name: str) -> DataFrame:
    """Set the column `name` to the root of the column `node`; an unlinked node is its own."""
    known = roots.lookup.select(
        col("node").alias(node), col("root").alias("known_root")
    )
    joined = rows.join(known, node, "left")
    return joined.withColumn(name, coalesce("known_root", node)).drop("known_root")


def _empty_roots(beside: DataFrame) -> CountedFrame:
    return CountedFrame(
        beside.sparkSession.range(0).selectExpr("id AS node", "id AS root").limit(0), 0
    )


def _cross_component_edges(links: DataFrame, roots: CountedFrame) -> DataFrame:
    ends = with_root(with_root(links, roots, "a", "a"), roots, "b", "b").where("a != b")
    return ends.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _compress_paths(forest: CountedFrame) -> CountedFrame:
    while True:
        jumped = with_root(forest.rows, forest, "root", "above")
        if jumped.where("above != root").isEmpty():
            return forest
        forest = materialize_and_count(
            jumped.selectExpr("node", "above AS root"), "forest"
        )


def _unconnected_pairs(
    members: DataFrame,
    roots: CountedFrame,
    compatible: Callable[[Column, Column], Column],
) -> DataFrame:
    """Pair the members outside each bucket's largest group with the rest, in bounded tiles."""
    members = with_root(
        members.select("bucket", "node", "traits"), roots, "node", "group"
    )
    mixed = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "group")).alias("largest"),
        )
        .selectExpr(
            "bucket",
            "size",
            "size - largest.count AS outsiders",
            "largest.group AS main",
        )
        .where("outsiders > 0")
    )
    members = members.join(
        materialize_and_count(mixed, "mixed-buckets").lookup, "bucket"
    )

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one tile along its `own` side, and in all of them along the `other`."""
        own_tiles, other_tiles = (ceil(col(side) / _TILE_ROWS) for side in (own, other))
        return rows.select(
            "*",
            pmod(xxhash64("node"), own_tiles).alias(f"{own}_tile"),
            explode(sequence(lit(0), other_tiles - 1)).alias(f"{other}_tile"),
        )

    left = tiled(members.where("group != main"), "outsiders", "size").alias("l")
    right = tiled(members, "size", "outsiders").alias("r")
    return (
        left.join(right, ["bucket", "outsiders_tile", "size_tile"])
        .where("r.group = r.main OR l.group < r.group")
        .where(compatible(col("l.traits"), col("r.traits")))
        .selectExpr("least(l.node, r.node) AS a", "greatest(l.node, r.node) AS b")
        .distinct()
    )
