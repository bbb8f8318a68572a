"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify job results.

The queries use brute force where the jobs use grids, slices and tiles. ``$name`` expands to the query in
``name.sql`` as a subquery. A query that reads a non-input table declares it on its first line.
"""

import re
from importlib.resources import files


def build_query(name: str) -> str:
    """Load a query and recursively inline its subqueries. Input tables must be registered as views of the same name."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{build_query(match.group(1))})", template
    )
