"""Global row numbering without shuffling the table into a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame

from trackframe.functions.expressions import comma_join
from trackframe.sources.scratch import checkpoint


def number_rows(df: DataFrame, order: str, output_col: str) -> DataFrame:
    """Add a zero-based row number as ``output_col``, sorted by the ``order`` column, whose values must be unique."""
    partitioned = checkpoint(
        df.repartitionByRange(order).selectExpr("*", "spark_partition_id() AS _range")
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset_expr = f"array({comma_join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned.selectExpr(
        *df.columns,
        f"{offset_expr} + row_number() OVER (PARTITION BY _range ORDER BY {order}) - 1 AS {output_col}",
    )
