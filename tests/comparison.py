"""Helpers for comparing results against reference SQL or each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackframe.plans.sql import build_query

# Projected coordinates near a million metres have rounding errors of a few nanometres, which area calculations amplify.
ABSOLUTE_TOLERANCE = 1e-5
DEGREE_TOLERANCE = 1e-9
RELATIVE_TOLERANCE = 1e-11


def run_sql(query_name: str, input_dir: str | Path) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(build_query(query_name)).to_arrow_table()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with naive UTC timestamps, sorted by its non-nested columns with floats last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sortable = [name for name, dtype in types.items() if not pa.types.is_nested(dtype)]
    sort_keys = sorted(sortable, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_keys]
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"size({name})", actual.value_lengths(), expected.value_lengths()
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_struct(actual.type):
        for field in actual.type:
            _assert_same_values(
                f"{name}.{field.name}",
                actual.field(field.name),
                expected.field(field.name),
            )
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type}, not {expected.type}"
        actual_np, expected_np = (
            values.drop_null().to_numpy(zero_copy_only=False)
            for values in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            tolerance = (
                DEGREE_TOLERANCE if name in ("lat", "lon") else ABSOLUTE_TOLERANCE
            )
            np.testing.assert_allclose(
                actual_np,
                expected_np,
                rtol=RELATIVE_TOLERANCE,
                atol=tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_np, expected_np, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, comparing floating-point values within a tolerance."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for name in actual_table.column_names:
        _assert_same_values(
            name,
            actual_table[name].combine_chunks(),
            expected_table[name].combine_chunks(),
        )
