"""Word lookup tables that are sent to every task when small and joined otherwise."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when, zeroifnull

MAX_LOCAL_ROWS = 500_000
MAX_LOCAL_BYTES = 64 << 20


class Dictionary:
    """A lookup table, such as a lexicon or a vocabulary, with a size check for broadcasting."""

    def __init__(self, frame: DataFrame):
        self.frame = frame

    @cached_property
    def local(self) -> pa.Table | None:
        """All rows as an Arrow table, or None if it is too large to send to every task."""
        column_sizes = [
            zeroifnull(octet_length(name)) if dtype == "string" else lit(8)
            for name, dtype in self.frame.dtypes
        ]
        # The row limit bounds the window. If the total size is too large, values are nulled out
        # before they are collected.
        within_byte_limit = (
            F.sum(sum(column_sizes)).over(Window.partitionBy()) <= MAX_LOCAL_BYTES
        )
        columns = [
            when(within_byte_limit, col(name)).alias(name)
            for name in self.frame.columns
        ]
        table = (
            self.frame.limit(MAX_LOCAL_ROWS + 1)
            .select(*columns, within_byte_limit)
            .toArrow()
        )
        is_small = table.num_rows <= MAX_LOCAL_ROWS and all(table[-1][:1].to_pylist())
        return table.select(self.frame.columns) if is_small else None

    @property
    def is_empty(self) -> bool:
        return self.local is not None and self.local.num_rows == 0

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it passed the size check."""
        return self.frame if self.local is None else self.frame.hint("broadcast")


class InMemoryLookupTable(Dictionary):
    """A lookup table backed by an Arrow table, converted to a DataFrame only when joined."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        self._spark = spark
        self._table = table

    @cached_property
    def frame(self) -> DataFrame:
        return self._spark.createDataFrame(self._table)

    @cached_property
    def local(self) -> pa.Table | None:
        is_small = (
            self._table.num_rows <= MAX_LOCAL_ROWS
            and self._table.nbytes <= MAX_LOCAL_BYTES
        )
        return self._table if is_small else None
