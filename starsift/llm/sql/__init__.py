"""Independent DuckDB SQL reference implementations of some queries, over the same tables."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL text for the named query."""
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
