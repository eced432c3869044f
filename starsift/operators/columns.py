"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without re-evaluating it.

    Predicate pushdown inlines a column's expression into every pushed filter. The optimizer can't
    push a filter below the generator that produces the column.
    """
    return df.withColumn(name, explode(array(value)))
