"""CSV field lookup by header name and null marker handling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, replace

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched exactly, untrimmed.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def find_column_indices(header: str, column_aliases: Iterable[Sequence[str]]) -> Column:
    """Return each column's header index or null, trying its aliases in order of preference.

    Duplicate header names resolve to the first occurrence.
    """

    def build_index_sql(aliases: Sequence[str]) -> str:
        positions = [
            f"nullif(array_position({header}, '{alias}'), 0)" for alias in aliases
        ]
        return f"int(coalesce({', '.join(positions)})) - 1"

    return expr(f"array({', '.join(map(build_index_sql, column_aliases))})")


def column_name(header_name: Column) -> Column:
    """Normalize a processed file's header name to a snake_case column name."""
    return replace(lower(header_name), lit(" "), lit("_"))


def field_at_index_sql(index: str, missing: Sequence[str]) -> str:
    """Build SQL that reads `fields` at `index`, converting the markers in `missing` to null."""
    null_markers = ", ".join(f"'{marker}'" for marker in missing)
    return f"if(get(fields, {index}) IN ({null_markers}), NULL, get(fields, {index}))"


def field_values(names: Iterable[str], missing: Sequence[str]) -> list[Column]:
    """Extract named columns from `fields` using the indices in `places`."""
    return [
        expr(f"{field_at_index_sql(f'places[{i}]', missing)} AS {name}")
        for i, name in enumerate(names)
    ]
