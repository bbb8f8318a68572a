"""Helpers for building and aliasing SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def derive(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, each of which may reference earlier ones.

    Names starting with two underscores are intermediate columns and are dropped from the result. An existing
    column with the same name is replaced, but references within this call still resolve to the original column.
    """
    aliases = {
        name: f"__new_{name}" if name in frame.columns else name for name in expressions
    }
    result_df = frame.selectExpr(
        "*", *(f"{expr} AS `{aliases[name]}`" for name, expr in expressions.items())
    )
    if not any(name.startswith("__") for name in aliases.values()):
        return result_df
    output_columns = dict.fromkeys(
        [*frame.columns, *(name for name in expressions if not name.startswith("__"))]
    )
    return result_df.selectExpr(
        *(f"`{aliases.get(name, name)}` AS `{name}`" for name in output_columns)
    )


def with_pushdown_barrier(frame: DataFrame, *names: str) -> DataFrame:
    """Prevent filters on these columns from being pushed below the projection that computes them.

    Predicate pushdown inlines every intermediate column, which expands a twenty-step expression to megabytes.
    Filters on generator output are not pushed down, so the columns are passed through a single-row generator.
    """
    aliases = {name: f"__fenced_{name}" for name in names}
    df = frame.selectExpr(
        "*",
        f"inline(array(struct({comma_join(names)}))) AS ({comma_join(aliases.values())})",
    )
    return df.selectExpr(
        *(f"`{aliases.get(name, name)}` AS `{name}`" for name in frame.columns)
    )


def double(value: float) -> str:
    """Format a number as a SQL double; a bare ``0.1`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def number_or_column(value: float | str) -> str:
    """Cast a number or column to a SQL double. Passing a column lets one plan evaluate several parameter values."""
    return f"double({value})" if isinstance(value, str) else double(value)


def comma_join(names: Iterable[str]) -> str:
    """Join column names or expressions with commas."""
    return ", ".join(names)
