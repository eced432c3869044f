"""Column helpers for small arrays of names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, when


def matching_condition_names(conditions: Mapping[str, Column | str]) -> Column:
    """Return the names whose condition (a Column or SQL string) is true, in mapping order."""
    names = [
        (
            expr(f"if({cond}, '{name}', NULL)")
            if isinstance(cond, str)
            else when(cond, name)
        )
        for name, cond in conditions.items()
    ]
    return array_compact(array(names))


def null_if_absent(name: str, value: str | None = None) -> Column:
    """Return null if `name` is in `absent_columns`, else `value` (by default, the column)."""
    return expr(f"if(array_contains(absent_columns, '{name}'), NULL, {value or name})")
