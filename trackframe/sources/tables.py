"""Read and write Parquet tables: schema-validated inputs and stage outputs for downstream jobs."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackframe.functions.expressions import derive
from trackframe.sources.files import FileSystemClient
from trackframe.sources.schemas import INPUT_SCHEMAS, Columns

PROJECTED_COLUMNS = ("x", "y", "hull", "ring")

WRITE_OPTIONS = {
    # Readers rely on the _SUCCESS marker, which some clusters turn off.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Timestamps and coordinates have high cardinality, so Parquet would build dictionaries only to discard them.
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("ts", "fix_ts", "shifted_ts", "lat", "lon", "x", "y")
    },
}

# Fix tables hold most of a study's data, and Parquet's defaults barely compress their timestamps and coordinates.
FIX_WRITE_OPTIONS = WRITE_OPTIONS | {
    "compression": "zstd",
    # The v2 writer delta-encodes timestamps.
    "parquet.writer.version": "v2",
    # Read parallelism within a file is limited by its number of row groups.
    "parquet.block.size": str(16 * 2**20),
}

# The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"

_writer_counts: Counter[str] = Counter()
_writers_lock = Lock()

# Pairs of (stored type, expected type) that are cast on read, because other tools write different numeric widths.
ALLOWED_CASTS = {
    ("smallint", "int"),
    ("bigint", "int"),
    ("int", "bigint"),
    ("float", "double"),
}


class InputError(ValueError):
    """Raised when an input is missing or does not match the required schema."""


def require_columns(df: DataFrame, schema: Columns, name: str) -> DataFrame:
    """Validate that the DataFrame has the required columns and types, and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, but must be {expected_type}"
        for column, expected_type in schema.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise InputError(f"{name}: {'; '.join(errors)}")
    return df


def input_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, input_dir: str, name: str, part_files: Sequence[str] = ()
) -> DataFrame:
    """Read a table listed in ``INPUT_SCHEMAS``, or only the given part files, and validate its schema.

    Timestamps without a time zone are interpreted as UTC.
    """
    path = input_path(input_dir, name)
    try:
        reader = spark.read.option("basePath", path) if part_files else spark.read
        df = reader.parquet(
            *[f"{path}/{part_file}" for part_file in part_files] or [path]
        )
    except AnalysisException as error:
        raise InputError(f"{name}: no Parquet table at {path}") from error
    casts = {}
    for column, dtype in df.dtypes:
        if dtype == "timestamp_ntz":
            casts[column] = f"cast(string(`{column}`) || 'Z' AS timestamp_ltz)"
        elif (dtype, INPUT_SCHEMAS[name].get(column)) in ALLOWED_CASTS:
            casts[column] = f"cast(`{column}` AS {INPUT_SCHEMAS[name][column]})"
    return require_columns(
        derive(df, **casts) if casts else df, INPUT_SCHEMAS[name], name
    )


def with_crs(df: DataFrame, epsg: int) -> DataFrame:
    """Add the CRS to the metadata of the projected coordinate columns. Parquet preserves this metadata."""
    for name in df.columns:
        if name in PROJECTED_COLUMNS:
            df = df.withMetadata(name, {"crs": f"EPSG:{epsg}"})
    return df


def read_stage(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_stage(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table, preserving its schema even when empty, and return a DataFrame that reads it back.

    Any existing table at the path stays readable until the write completes.
    """
    spark = df.sparkSession
    options = FIX_WRITE_OPTIONS if {"lat", "lon"} <= set(df.columns) else WRITE_OPTIONS
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    with FileSystemClient(spark).replacing(path) as target, _timestamps_in_micros(
        spark
    ):
        df.write.options(**options).parquet(
            target, partitionBy=list(partition_by) or None
        )
    return read_stage(spark, path, df.schema)


@contextmanager
def _timestamps_in_micros(spark: SparkSession) -> Iterator[None]:
    """Default the session to ``TIMESTAMP_MICROS`` while any thread is writing, as Spark has no per-write option."""
    session_id = spark._jsparkSession.sessionUUID()
    with _writers_lock:
        if (
            owns_setting := session_id in _writer_counts
            or spark.conf.get(TIMESTAMP_TYPE_KEY, None) is None
        ):
            spark.conf.set(TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")
            _writer_counts[session_id] += 1
    try:
        yield
    finally:
        with _writers_lock:
            if owns_setting:
                _writer_counts[session_id] -= 1
                if not _writer_counts[session_id]:
                    del _writer_counts[session_id]
                    spark.conf.unset(TIMESTAMP_TYPE_KEY)
