"""Detection of loads that no model has been trained on yet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, isnull, lit, struct

from starsift.operators.markers import parse_markers


def match_loads_to_models(
    markers: DataFrame, models: DataFrame, model_terms: DataFrame
) -> DataFrame:
    """Match each timestamped marker to the next usable model saved, and flag `awaits_training`.

    A model without terms is not usable. An empty load never awaits training, but a load with an
    unknown record count is treated as new data.
    """
    loads = parse_markers(markers).where(isnotnull("processed_at")).drop("files")
    usable_models = models.join(
        model_terms.select("model_id").distinct(), "model_id", "left_semi"
    ).select(
        col("saved_at").alias("processed_at"),
        struct("saved_at", "model_id").alias("model"),
    )
    has_data = coalesce(col("total_records") > 0, lit(True))
    return _with_next_model(loads, usable_models).select(
        "marker_id",
        "processed_at",
        col("model.model_id").alias("first_model_id"),
        (isnull("model") & has_data).alias("awaits_training"),
    )


def _with_next_model(loads: DataFrame, models: DataFrame) -> DataFrame:
    """Forward as-of join loads to models, searching within each day and then across later days."""
    timeline = (
        loads.select("processed_at")
        .unionByName(models, allowMissingColumns=True)
        .groupBy("processed_at")
        .agg(F.min("model").alias("model"))
        .withColumn("day", col("processed_at").cast("date"))
    )
    intraday_window = Window.partitionBy("day").orderBy(desc("processed_at"))
    # This unpartitioned window processes only one row per day, regardless of the marker count.
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_models = timeline.groupBy("day").agg(
        F.min(F.min("model")).over(later_days_window).alias("later_model")
    )
    next_models = timeline.join(later_models, "day").select(
        "processed_at",
        coalesce(F.min("model").over(intraday_window), "later_model").alias("model"),
    )
    return loads.join(next_models, "processed_at")
