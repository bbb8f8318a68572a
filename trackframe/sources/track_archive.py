"""An archive of cleaned tracks, partitioned by month so that date range queries avoid a full scan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackframe.functions.calendar import month_start, utc_date
from trackframe.functions.expressions import derive
from trackframe.operators.selections import slice_tracks
from trackframe.sources.schemas import TRACKS_SCHEMA, to_ddl
from trackframe.sources.tables import read_stage, write_stage

ARCHIVE_LAYOUT = {"partition_by": ("month",), "sort_by": ("ind", "ts")}


def repartition_by_month(tracks: DataFrame) -> DataFrame:
    """Add a UTC ``month`` column and rebalance by it, splitting skewed months across multiple partitions."""
    return derive(tracks, month=month_start(utc_date("ts"))).hint("rebalance", "month")


def write_archive(tracks: DataFrame, path: str) -> None:
    """Write tracks partitioned by month, with each file sorted by individual and timestamp."""
    write_stage(repartition_by_month(tracks), path, **ARCHIVE_LAYOUT)


def read_archive(
    spark: SparkSession,
    path: str,
    individuals: Sequence[str] | None = None,
    cohorts: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read fixes for the given individuals or cohorts from ``start`` to ``end`` inclusive, pruning other months."""
    tracks = read_stage(spark, path, to_ddl(TRACKS_SCHEMA | {"month": "date"}))
    if start is not None:
        tracks = tracks.filter(f"month >= DATE '{start.replace(day=1)}'")
    if end is not None:
        tracks = tracks.filter(f"month <= DATE '{end}'")
    return slice_tracks(tracks, individuals, cohorts, start, end).drop("month")
