"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trackframe.functions.expressions import comma_join, aliased_exprs
from trackframe.llm.kernels import texts
from trackframe.sources.scratch import materialize_in_buckets

# Spark's default limit on buckets per table.
_MAX_BUCKETS = 100_000


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def n_buckets(df: DataFrame) -> int:
    """Return the bucket count that matches the session's shuffle partitions, capped at Spark's limit."""
    return min(shuffle_partitions(df), _MAX_BUCKETS)


def with_kernel_columns(
    df: DataFrame,
    source: Column,
    kernel: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to blocks of a string or binary column.

    Only ``source`` is sent to Python. The results pass through a generator to block predicate pushdown, which would
    otherwise make a filter on them evaluate the kernel a second time.
    """
    output_schema = StructType.fromDDL(schema)
    kernel_udf = arrow_udf(
        texts.make_blockwise_udf(kernel, to_arrow_type(output_schema)), output_schema
    )
    result_col = unique_column_name(df, "computed")
    computed = df.withColumn(result_col, kernel_udf(source)).drop(*output_schema.names)
    return computed.select("*", inline(array(result_col))).drop(result_col)


def packed_ids(*ids: int) -> Column:
    """Pack token ids into a binary literal."""
    return lit(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


def id_count(token_ids: Column | str) -> Column:
    """Return the number of ids in a packed sequence."""
    return (length(token_ids) / 4).cast("long")


def id_array(token_ids: Column | str) -> Column:
    """Unpack a sequence of ids into an ``array<int>``. Null becomes an empty array."""
    return arrow_udf(texts.as_id_lists, "array<int>")(token_ids)


def rank_in_blocks(
    df: DataFrame,
    group_col: str,
    block_col: str,
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add column ``name``, a zero-based row number within each group, ordered by ``block_col`` and then ``order``.

    Blocks are sorted separately, so no task has to sort a whole group. Scans ``df`` twice.
    """
    # A struct key makes the join null-safe and lets the window reuse the join's partitioning.
    key_col = unique_column_name(df, "key")
    offset_col = unique_column_name(df, "before")
    block_sizes = df.groupBy(group_col, block_col).agg(count("*").alias(offset_col))
    n_preceding = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(block_col)
    ) - col(offset_col)
    block_offsets = block_sizes.select(
        struct(group_col, block_col).alias(key_col), n_preceding.alias(offset_col)
    )
    local_rank = row_number().over(Window.partitionBy(key_col).orderBy(*order))
    joined = df.withColumn(key_col, struct(group_col, block_col)).join(
        block_offsets, key_col
    )
    return joined.withColumn(name, col(offset_col) + local_rank - 1).drop(
        key_col, offset_col
    )


class MaterializedBlocks:
    """Wide rows bucketed by block, so that small metadata can be joined to them without shuffling the rows.

    The rows are written by the tasks that produce them. ``rows`` has two extra columns, named by the ``row`` and
    ``block`` attributes: a unique row id, and that id divided by ``block_rows``, which must be a power of two. Row ids
    are contiguous within a block.
    """

    def __init__(self, df: DataFrame, block_rows: int) -> None:
        self.row = unique_column_name(df, "row")
        self.block = unique_column_name(df, "block")
        self._n_buckets = n_buckets(df)
        self._block_rows = block_rows
        indexed = df.withColumn(self.row, monotonically_increasing_id())
        self.rows = materialize_in_buckets(
            self._with_block(indexed), self.block, self._n_buckets
        )

    def beside(self, metadata: DataFrame) -> GroupedData:
        """Group ``metadata`` by block, co-partitioned with the materialized rows."""
        return metadata.repartition(self._n_buckets, self.block).groupBy(self.block)

    def apply(
        self, metadata: DataFrame, kernel: Callable[..., pa.Table], schema: StructType
    ) -> DataFrame:
        """Cogroup the rows with ``metadata``, which may be derived from them, and apply ``kernel`` to each block."""
        aliased = self.rows.toDF(*self.rows.columns)
        return (
            aliased.groupBy(self.block)
            .cogroup(self.beside(metadata))
            .applyInArrow(kernel, schema)
        )

    def annotated(self, metadata: DataFrame, **agg_exprs: str) -> DataFrame:
        """Aggregate ``metadata`` by row id and add the results to the rows. Every row must appear in ``metadata``."""
        partitioned = self._with_block(metadata).repartition(
            self._n_buckets, self.block
        )
        by_row = partitioned.groupBy(self.block, self.row).agg(
            *aliased_exprs(**agg_exprs)
        )
        array_col = unique_column_name(self.rows, "all")
        sorted_aggs = expr(
            f"sort_array(collect_list(struct({self.row}, {comma_join(agg_exprs)})))"
        )
        joined = self.rows.join(
            by_row.groupBy(self.block)
            .agg(sorted_aggs.alias(array_col))
            .hint("shuffle_hash"),
            self.block,
        )
        row_aggs = expr(f"{array_col}[int({self.row} % {self._block_rows})]")
        return joined.withColumns({field: row_aggs[field] for field in agg_exprs}).drop(
            array_col
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.block, expr(f"{self.row} div {self._block_rows}"))
