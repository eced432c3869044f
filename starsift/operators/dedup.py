"""Deduplicate rows by key. Nulls in a key compare equal.

Both operators reduce each key to one row per task before the shuffle, so they tolerate skew, even
if one review makes up a third of the input. Both also sort by key, with the key's hash as the first
sort column. Its eight bytes decide nearly every comparison, which avoids comparing long file names
and texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64


def keep_first(df: DataFrame, key: Sequence[str], order_by: Column | str) -> DataFrame:
    """Keep each key's first row by `order_by`. Spark applies the limit pre- and post-shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("key_hash", *key).orderBy(order_by)
    )
    ranked = df.withColumn("key_hash", xxhash64(*key)).withColumn("place", row_number)
    return ranked.where("place = 1").drop("key_hash", "place")


def keep_first_with_count(
    df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Keep each key's first row by `order_by`, which must be unique, and add a `copies` count."""
    first_values = [
        expr(f"min_by({c}, {order_by}) AS {c}") for c in df.columns if c not in key
    ]
    grouped = df.groupBy(xxhash64(*key).alias("key_hash"), *key)
    return grouped.agg(*first_values, count("*").alias("copies")).drop("key_hash")
