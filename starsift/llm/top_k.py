"""Exact top-k maximum inner product search, pruned with multi-resolution segment statistics.

If two vectors are split into segments of n components, their squared distance is at least the sum
over segments of n * ((difference of means)^2 + (difference of standard deviations)^2) (Hwang, Han
and Ahn, CVPR 2012). Since the norms are known, this gives an upper bound on the inner product: the
sum of n * (product of means + product of standard deviations). Bounds are evaluated from coarse to
fine, and only pairs whose bound reaches the query's current k-th best score are scored exactly.

Neither side is broadcast. Both are hash-partitioned into blocks of bounded size, each task searches
one candidate block for one query block, and the per-task top-k results are merged.

Edge cases:
- A row is skipped if its ID or vector is null, or if any component is null or non-finite.
- Shorter vectors, including empty ones, are zero-padded.
- Ties are broken by ascending ID.
- Duplicate candidates and queries are each processed separately. A query never matches a candidate
  with the same ID.
- Integer vectors get exact integer scores, clamped to the 64-bit range.
- The result is empty if there are no queries or no candidates.
- Other columns are ignored, regardless of their names.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starsift.llm.arrays import value_lengths, parent_indices, ranges
from starsift.sources.scratch import stage

_BLOCK_COMPONENTS = 1 << 20
_MIN_BLOCK_ROWS = 2048
_QUERY_TILE = 128
_CANDIDATE_TILE = 1024
_SCORED_COMPONENTS = 1 << 17
# Relative to the product of the norms, and well above the rounding error of an upper bound.
_TOLERANCE = 1e-9


class _Block(NamedTuple):
    """A block of vectors with their IDs, norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    def part(self, start: int, size: int) -> "_Block":
        rows = slice(start, start + size)
        levels = [level[rows] for level in self.levels]
        return _Block(self.ids[rows], self.vectors[rows], self.norms[rows], levels)


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = _BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and `embedding` columns. Each block holds approximately
    `block_components` vector components.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, query_metrics = _stage_valid_vectors(queries, numeric_type, "queries")
    candidates, candidate_metrics = _stage_valid_vectors(
        candidates, numeric_type, "candidates"
    )

    dim = max(query_metrics["width"] or 1, candidate_metrics["width"] or 1)
    rows_per_block = max(1, block_components // dim)
    num_query_blocks = 1 + query_metrics["rows"] // rows_per_block
    cores_per_query_block = (
        queries.sparkSession.sparkContext.defaultParallelism // num_query_blocks
    )
    num_candidate_blocks = max(
        1 + candidate_metrics["rows"] // rows_per_block,
        min(cores_per_query_block, candidate_metrics["rows"] // _MIN_BLOCK_ROWS),
    )
    num_cells = num_query_blocks * num_candidate_blocks

    def group_by_cell(df: DataFrame, num_blocks: int, stride: int, other_stride: int):
        """Hash rows into blocks and replicate each to one cell per block of the other side."""
        first_cell = pmod(xxhash64("row_no"), lit(num_blocks)) * stride
        last_cell = first_cell + (num_cells // num_blocks - 1) * other_stride
        df = df.withColumn(
            "cell", explode(sequence(first_cell, last_cell, lit(other_stride)))
        )
        return df.repartition(4 * num_cells, "cell").groupBy("cell")

    local_top_k = (
        group_by_cell(queries, num_query_blocks, num_candidate_blocks, 1)
        .cogroup(
            group_by_cell(candidates, num_candidate_blocks, 1, num_candidate_blocks)
        )
        .applyInArrow(
            lambda query_table, candidate_table: _search_cell(
                query_table, candidate_table, k
            ),
            f"query_no long, query_id long, vec_id long, score {numeric_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute scaled segment means and standard deviations, from coarse to fine.

    At each level, the dot product of two rows is an upper bound on their vectors' inner product.
    """
    num_rows, dim = vectors.shape
    levels, segment_length = [], 2
    while not levels or segment_length < 4 * dim:
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -dim % min(segment_length, dim)))
        )
        segments = padded.reshape(num_rows, -1, min(segment_length, dim))
        statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        levels.append(statistics * np.sqrt(segments.shape[2]))
        segment_length *= 4
    return levels[::-1]


def _stage_valid_vectors(df: DataFrame, numeric_type: str, label: str):
    valid_df = df.where(
        col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{numeric_type}>").alias("embedding"),
        monotonically_increasing_id().alias("row_no"),
    )
    return stage(valid_df, label, rows=count("*"), width=F.max(F.size("embedding")))


def _search_cell(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    id_fields = dict.fromkeys(["query_no", "query_id", "vec_id"], pa.int64())
    schema = pa.schema(id_fields | {"score": query_table["embedding"].type.value_type})
    if not query_table.num_rows or not candidate_table.num_rows:
        return schema.empty_table()
    dim = max(
        value_lengths(table["embedding"]).max(initial=1)
        for table in (query_table, candidate_table)
    )
    queries = _build_block(query_table, dim)
    candidates = _build_block(candidate_table.sort_by("vec_id"), dim)
    query_row_ids = query_table["row_no"].to_numpy()
    batches = []
    for start in range(0, query_table.num_rows, _QUERY_TILE):
        rows, vec_ids, scores = _search_top_k(
            queries.part(start, _QUERY_TILE), candidates, k
        )
        rows += start
        batches.append(
            pa.record_batch(
                [query_row_ids[rows], queries.ids[rows], vec_ids, scores], schema
            )
        )
    return pa.Table.from_batches(batches)


def _build_block(table: pa.Table, dim: int) -> _Block:
    embeddings = table["embedding"].combine_chunks()
    lengths = value_lengths(embeddings)
    components = embeddings.flatten().to_numpy()
    vectors = np.zeros((len(lengths), dim), components.dtype)
    vectors[parent_indices(lengths), ranges(0, lengths)] = components
    norms = np.linalg.norm(vectors, axis=1)
    return _Block(
        table["vec_id"].to_numpy(), vectors, norms, segment_statistics(vectors)
    )


def _search_top_k(
    queries: _Block, candidates: _Block, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query row, ID and score of each top-k match. Candidates must be sorted by ID."""
    rows = np.zeros(0, np.int64)
    ids = candidates.ids[:0]
    scores = candidates.vectors[:0, 0]
    kth_best = np.zeros(len(queries.ids), scores.dtype)
    has_k_matches = np.zeros(len(queries.ids), bool)
    start, size = 0, 8 * k
    while start < len(candidates.ids):
        tile = candidates.part(start, size)
        start = start + size
        size = min(2 * size, _CANDIDATE_TILE)
        new_rows, columns = _prune_by_upper_bound(
            queries, tile, np.where(has_k_matches, kth_best, -np.inf)
        )
        new_scores = _exact_scores(queries, new_rows, tile, columns)
        is_better = ~has_k_matches[new_rows] | (new_scores > kth_best[new_rows])

        rows = np.concatenate([rows, new_rows[is_better]])
        ids = np.concatenate([ids, tile.ids[columns[is_better]]])
        scores = np.concatenate([scores, new_scores[is_better]])
        order = np.lexsort((~ids, scores, -rows))[::-1]
        ranks = ranges(0, np.bincount(rows))
        top_k = order[ranks < k]
        kth = order[ranks == k - 1]
        has_k_matches[rows[kth]], kth_best[rows[kth]] = True, scores[kth]
        rows = rows[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return rows, ids, scores


def _prune_by_upper_bound(
    queries: _Block, tile: _Block, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose upper bounds all reach `min_scores`.

    Each finer level only evaluates candidates that still belong to an unpruned pair.
    """
    thresholds = min_scores[:, None] - _TOLERANCE * np.outer(queries.norms, tile.norms)
    pair_mask = queries.ids[:, None] != tile.ids
    columns = np.arange(len(tile.ids))
    for query_stats, tile_stats in zip(queries.levels, tile.levels):
        pair_mask &= query_stats @ tile_stats[columns].T >= thresholds
        is_active = pair_mask.any(axis=0)
        if not is_active.all():
            pair_mask = pair_mask[:, is_active]
            thresholds = thresholds[:, is_active]
            columns = columns[is_active]
    rows, positions = np.nonzero(pair_mask)
    return rows, columns[positions]


def _exact_scores(queries: _Block, rows: np.ndarray, tile: _Block, columns: np.ndarray):
    scores = np.empty(len(rows), tile.vectors.dtype)
    chunk_size = max(1, _SCORED_COMPONENTS // tile.vectors.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = queries.vectors[rows[chunk]], tile.vectors[columns[chunk]]
        scores[chunk] = np.einsum("ij,ij->i", *pairs)
    if scores.dtype == np.int64:
        for pair in np.flatnonzero(
            queries.norms[rows] * tile.norms[columns] >= 2.0**62
        ):
            exact_score = (
                queries.vectors[rows[pair]].astype(object) @ tile.vectors[columns[pair]]
            )
            scores[pair] = max(-(2**63), min(exact_score, 2**63 - 1))
    return scores
