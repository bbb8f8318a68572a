"""Test helpers for creating and collecting small DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackframe import tuning
from trackframe.plans.catalog import JOBS
from trackframe.plans.study import Study
from trackframe.sources.schemas import TRACKS_SCHEMA, to_ddl

START = datetime(2021, 6, 1, tzinfo=UTC)

# Force small inputs through the large-scale code paths: disable broadcast joins and treat nearly every key as hot.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    tuning.HOT_KEY_ROWS.key: 60,
    tuning.SLICE_SECONDS.key: 5 * 3600,
    tuning.TASK_BYTES.key: 1,
    tuning.COMPILE_FROM_BYTES.key: 1,
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def day(offset: int) -> date:
    return START.date() + timedelta(offset)


def ring(*vertices: tuple[float | None, float | None]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in vertices]


def square(west: float, south: float, side: float) -> list[dict]:
    return ring(
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def tracks(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, to_ddl(TRACKS_SCHEMA), rows)


def create_tracks_df(
    spark: SparkSession, rows: Iterable[tuple], **defaults
) -> DataFrame:
    """Create a tracks DataFrame from (individual, hours since ``START``, ``x``, ``y``, optional sun phase) tuples."""
    fixes = (
        dict(zip(("ind", "ts", "x", "y", "sunpos"), (ind, hour(offset), *rest)))
        for ind, offset, *rest in rows
    )
    return tracks(spark, [defaults | fix for fix in fixes])


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    rows = [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_rounded(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows like :func:`collect_tuples`, rounding doubles to four decimal places."""
    rows = collect_tuples(df, *columns)
    return [
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def run(study: Study, job: str) -> DataFrame:
    """Run a job with the study's directories and settings."""
    return JOBS[job](
        study.spark,
        study.input_dir,
        output_dir=study.output_dir,
        settings=study.settings,
    )


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Concurrently run the ``job`` of each selected test using this fixture, as one small job leaves most cores idle."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda name: run_job(name).toArrow(), job) for job in jobs
        }


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)
