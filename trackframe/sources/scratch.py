"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on executors, so losing one never loses a result. An application makes one folder of its own there,
which is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from trackframe.sources.files import FileSystemClient
from trackframe.sources.tables import write_stage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_roots: dict[tuple[str, str | None], str] = {}
_roots_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch root under the checkpoint directory, which is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _roots_lock:
        if (cache_key := (sc.applicationId, configured_dir)) not in _roots:
            shared_dir = configured_dir or sc.getCheckpointDir()
            if not shared_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            root = (
                f"{shared_dir or tempfile.gettempdir()}/trackframe-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = FileSystemClient(spark).locate(root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(root)
            _roots[cache_key] = root
        return _roots[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to a scratch table, kept by default until the application exits.

    Downstream plans can prune its columns and use its actual size to decide whether to broadcast it.
    """
    return write_stage(frame, _new_table_path(frame.sparkSession))


def materialize_in_buckets(frame: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` to avoid a shuffle when joined to a co-partitioned DataFrame.

    Spark supports bucketing only for catalog tables, so the table is registered until its DataFrame is resolved.
    """
    spark = frame.sparkSession
    table_name = f"trackframe_{uuid.uuid4().hex}"
    safe_names = [f"c{i}" for i in range(len(frame.columns))]
    writer = frame.toDF(*safe_names).write.bucketBy(
        n_buckets, safe_names[frame.columns.index(key)]
    )
    writer.saveAsTable(
        table_name, "parquet", path=_new_table_path(spark), compression="zstd"
    )
    try:
        return spark.table(table_name).toDF(*frame.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    if (scope := _scope.get()) is not None:
        fs, hadoop_path = FileSystemClient(spark).locate(path)
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in the block. Required for long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage. Cheaper than :func:`materialize`, but keeps the size estimate."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()
