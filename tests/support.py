"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from starsift.queries import sql
from starsift.schemas import Schema, create_local_df
from starsift.sources.snapshot import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class Stop(BaseException):
    """Simulates a process crash; no exception handler in the library catches it."""


@contextmanager
def stopping_after(*methods: Callable, in_stream: bool = False) -> Iterator[None]:
    """Patch each method to crash the job after it completes, and assert that the block fails.

    Set `in_stream` for streaming queries. They must fail with a regular `Exception`, because
    the JVM would hang on any other `BaseException`.
    """

    def inject_crash(method: Callable) -> Callable:
        def call_then_crash(*args, **kwargs):
            method(*args, **kwargs)
            raise (RuntimeError if in_stream else Stop)("stopped on purpose")

        return call_then_crash

    with ExitStack() as patches:
        for method in methods:
            target = f"{method.__module__}.{method.__qualname__}"
            patches.enter_context(mock.patch(target, inject_crash(method)))
        with pytest.raises((Stop, StreamingQueryException), match="stopped on purpose"):
            yield


def frame(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_df(
        spark, schema, [[row.get(name) for name in schema] for row in rows]
    )


def write_rows(path: Path, schema: Schema, rows: Iterable[Mapping]) -> None:
    """Write rows given as dictionaries to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_snapshot(snapshot_dir: Path, **tables: Iterable[Mapping]) -> Path:
    """Write a snapshot with the given tables, leaving all other tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(snapshot_dir / f"{name}.parquet", schema, tables.get(name, ()))
    return snapshot_dir


def run_reference_sql(query_name: str, snapshot_dir: Path) -> pa.Table:
    """Run the query's reference SQL against a snapshot in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.register(
                table_name, pq.read_table(snapshot_dir / f"{table_name}.parquet")
            )
        return connection.sql(sql.render_sql(query_name)).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns (all by default) as sorted tuples, or as scalars if one is given."""
    rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    left, right = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    left_rows, right_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (left, right)
    )
    for left_row, right_row in zip(left_rows, right_rows):
        assert all(map(_equal, left_row, right_row)), f"\n{left_row}\n{right_row}"
    assert len(left_rows) == len(right_rows)


def _sort_key(row: Sequence) -> list:
    # Compare doubles last so that rounding error can't reorder rows with different keys.
    exact = [
        "" if value is None or isinstance(value, float) else value for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    return [
        [(isinstance(value, str), value) for value in exact],
        [v is None for v in row],
        doubles,
    ]


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
