"""Test that queries with a SQL equivalent match it on the sample tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries, sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.exact_copies,
        queries.near_copies,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, data, query):
    data_dir = data / "sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.register(
                table_name, pq.read_table(data_dir / f"{table_name}.parquet")
            )
        expected = connection.sql(sql.get_query_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, str(data_dir)), expected)
