"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. An entry's virtual finish time is its
source's cumulative size divided by the source's target size. Entries are sorted by finish time and
truncated at the budget, so every prefix of the mix matches the target proportions to within one
document per source. Running totals are computed over range partitions, which spreads a skewed
source across many tasks and scales to as many sources as there are documents.

Edge cases: a null source is treated as a regular source and sorts last. Null or non-positive sizes
count as 0, and those documents are never selected, nor are documents from a source without a
positive weight. Documents are never truncated. Rows with null or duplicate ids, and fully duplicate
rows, count as separate documents. Ties are broken by a hash of seed, id and size, so results are
deterministic regardless of partitioning. Empty input produces an empty mix. Other columns are
preserved in the `row` struct.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.llm.frames import CountedFrame, content_hash, materialize_and_count
from starsift.sources.scratch import materialize, stage


@dataclass(frozen=True)
class SourceMix:
    """Documents with row ids, per-source sizes and targets, and the schedule of selected entries."""

    documents: DataFrame
    sources: CountedFrame
    schedule: CountedFrame

    def sequence(self) -> DataFrame:
        """Return the input rows in mix order, repeated once per selection."""
        selected_df = self.documents.select("row_no", "row").join(
            self.schedule.lookup, "row_no"
        )
        return selected_df.orderBy("position").select("row.*")

    def usage(self) -> DataFrame:
        """Return usage statistics for each input `row`.

        Includes `size`, `source_size`, `target`, `copies` and `taken` (total size of all copies).
        """
        copy_counts_df = self.schedule.rows.groupBy("row_no").agg(
            count("*").alias("copies")
        )
        return (
            self.documents.join(copy_counts_df, "row_no", "left")
            .join(self.sources.lookup, "queue")
            .fillna(0, "copies")
            .selectExpr(
                "row",
                "size",
                "source_size",
                "target",
                "copies",
                "copies * size AS taken",
            )
        )


def cyclic_weights(docs_df: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources_df = (
        docs_df.select("source")
        .distinct()
        .withColumn("unnamed", col("source").isNull())
    )
    ranked_df = _with_running_total(
        materialize(sources_df, "sources"), [], ["unnamed", "source"], lit(1)
    )
    weights = lit([float(weight) for weight in weight_cycle])
    weight_index = ((col("total") - 1) % len(weight_cycle)).cast("int")
    return ranked_df.select("source", weights[weight_index].alias("weight"))


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column,
    budget: int | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Mix documents by `source`, using a table with `source` and `weight` columns.

    `budget` is split across the sources and defaults to the sum of `size`. Each target is capped at
    `max_passes` times its source's size; any shortfall is redistributed to the others by weight.
    """
    indexed_df = docs_df.select(
        struct("*").alias("row"),
        _source_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        monotonically_increasing_id().alias("row_no"),
    )
    staged_df, totals = stage(indexed_df, "sized-documents", size=F.sum("size"))
    budget = (totals["size"] or 0) if budget is None else budget
    sources = _compute_target_sizes(staged_df, weights_df, budget, max_passes)

    entries_df = (
        staged_df.where("size > 0")
        .withColumn("pass_no", explode(F.sequence(lit(1), lit(max_passes))))
        .withColumn("draw", xxhash64(lit(seed), "pass_no", "row.doc_id", "size"))
        .drop("row")
    )
    finish_times_df = (
        _with_running_total(
            entries_df, ["queue"], ["pass_no", "draw", "row_no"], col("size")
        )
        .join(sources.lookup.where("target > 0"), "queue")
        .selectExpr("row_no", "size", "queue", "total / target AS finish")
    )
    cumulative_df = _with_running_total(
        finish_times_df, [], ["finish", "queue"], col("size")
    )
    schedule_df = cumulative_df.where(col("total") <= budget).selectExpr(
        "row_no", "total - size AS position"
    )
    return SourceMix(staged_df, sources, materialize_and_count(schedule_df, "schedule"))


def _source_key() -> Column:
    """Return a fixed-width join key for `source` that is non-null even for a null source."""
    return coalesce(content_hash(col("source").cast("string")), lit(b"")).alias("queue")


def _compute_target_sizes(
    docs_df: DataFrame, weights_df: DataFrame, budget: int, max_passes: int
) -> CountedFrame:
    """Compute each source's target size by water-filling.

    The size per unit of weight increases until the sources with spare capacity fill the budget.
    """
    source_weights_df = (
        weights_df.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes_df = docs_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize_and_count(
        source_sizes_df.join(source_weights_df, "queue", "left").fillna(0, "weight"),
        "source-sizes",
    )
    capacity = col("source_size") * max_passes
    weight = col("weight").cast("double")

    level = 0.0
    while True:
        is_exhausted = capacity <= weight * level
        exhausted_capacity, active_weight = sources.rows.agg(
            F.sum(when(is_exhausted, capacity)), F.sum(when(~is_exhausted, weight))
        ).first()
        next_level = (
            (budget - (exhausted_capacity or 0)) / active_weight
            if active_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = least(capacity.cast("double"), weight * level).alias("target")
    return CountedFrame(
        sources.rows.select("queue", "source_size", target), sources.count
    )


def _with_running_total(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value: Column
) -> DataFrame:
    """Add `total`, the inclusive running sum of `value` within each `group_cols` group.

    Range boundaries are sampled, so the partitioned data is materialized before it is read twice.
    The window over an entire group only processes one row per range partition.
    """
    partitioned_df = df.withColumn("value", value).repartitionByRange(
        *group_cols, *order_cols
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("range_no", spark_partition_id()), "ranges"
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "range_no")
        .agg(F.sum("value").alias("value"))
        .select(
            *group_cols,
            "range_no",
            coalesce(F.sum("value").over(preceding_window), lit(0)).alias("carry")
        )
    )
    partition_window = Window.partitionBy(*group_cols, "range_no").orderBy(*order_cols)
    total = col("carry") + F.sum("value").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, [*group_cols, "range_no"]).select(
        *df.columns, total.alias("total")
    )
