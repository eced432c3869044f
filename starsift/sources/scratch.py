"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor. Results are read lazily from it, so the library never
clears it; the cluster's retention rule for that folder does.
"""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starsift.sources.storage import Folder, resolve_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Staged(NamedTuple):
    """A materialized DataFrame and the aggregate metrics collected while writing it."""

    rows: DataFrame
    totals: dict[str, Any]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named scratch folder."""
    root = get_checkpoint_root(spark).rstrip("/")
    return resolve_folder(spark, f"{root}/starsift/{label}-{uuid.uuid4().hex}")


def write_with_metrics(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    keep: Column | str = "true",
    **totals: Column,
) -> dict[str, Any]:
    """Write rows matching `keep` to Parquet, computing `totals` over all rows in the same pass."""
    observation = Observation()
    if totals:
        df = df.observe(
            observation, *(agg_expr.alias(name) for name, agg_expr in totals.items())
        )
    # Skip the _SUCCESS marker, since returning from this call already signals success.
    writer = df.where(keep).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(location, partitionBy=list(partition_by))
    return observation.get if totals else {}


def stage(
    df: DataFrame, label: str, keep: Column | str = "true", **totals: Column
) -> Staged:
    """Materialize a DataFrame for reuse and to give the planner accurate size statistics."""
    spark = df.sparkSession
    location = create_scratch_folder(spark, label).location
    metrics = write_with_metrics(df, location, keep=keep, **totals)
    return Staged(spark.read.schema(df.schema).parquet(location), metrics)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame without collecting metrics and return the staged rows."""
    return stage(df, label).rows


@cache
def _get_local_root() -> str:
    """Return a fallback checkpoint folder for local mode, without modifying the session."""
    return f"file://{tempfile.mkdtemp(prefix='starsift-')}"
