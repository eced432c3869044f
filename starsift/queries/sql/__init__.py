"""Independent reference implementations of the queries in DuckDB SQL over the snapshot tables.

`<query>.sql` implements the query of that name. In a template, `$name` expands to another query as
a subquery, or to a shared fragment in `parts/`; `$name(argument)` also substitutes the argument for
the fragment's `$value`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_PLACEHOLDER = re.compile(r"\$([a-z_]+)(?:\((\w+)\))?")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    file_names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_sql(name: str, argument: str | None = None) -> str:
    """Return the SQL for a query or fragment, with all placeholders expanded recursively."""
    file = _SQL_DIR / f"{name}.sql"
    template = (file if file.is_file() else _SQL_DIR / "parts" / file.name).read_text(
        "utf-8"
    )
    template = template.replace("$value", argument or "")
    return _PLACEHOLDER.sub(lambda match: f"({render_sql(*match.groups())})", template)
