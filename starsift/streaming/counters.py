"""Tables of running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.schemas import Schema
from starsift.sources.tables import KeyedTable, Transaction


class CounterTable(KeyedTable):
    """Aggregates non-key columns per key: `F.sum` by default, or `F.max` for cumulative values."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        combine: Callable[[str], Column] = F.sum,
    ):
        super().__init__(spark, location, schema, key)
        self._totals = [combine(name).alias(name) for name in schema if name not in key]

    def add(self, df: DataFrame, transaction: Transaction | None = None) -> int:
        """Merge rows into the totals and return the input row count. Idempotent per transaction."""
        return self.update(
            df,
            lambda combined_df: combined_df.groupBy(self.key).agg(*self._totals),
            transaction,
        )
