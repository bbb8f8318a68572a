"""Structured Streaming ingestion of fix files into the live tracks table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from trackframe.functions.calendar import DAY_US, month_start, utc_date
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.operators.joins import balanced_join
from trackframe.operators.loading import featurize, load_tracks, dedup_sort_key
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.keyed_table import NO_VERSION, KeyedTable
from trackframe.sources.schemas import FIX_SCHEMA, TRACKS_SCHEMA, Columns, to_ddl
from trackframe.sources.scratch import scratch_scope

# Maximum number of ranges in a timestamp filter. The closest dates are merged to stay within the limit.
MAX_TIME_RANGES = 8

FIX_MONTH = month_start(utc_date("ts"))


@dataclass(frozen=True)
class Vicinity:
    """The sorted UTC ``dates`` of a set of fixes, used to limit a batch's reads to those dates plus or minus one day."""

    dates: list[date]

    @classmethod
    def of(cls, fixes: DataFrame) -> "Vicinity":
        """Build from the distinct dates of ``fixes``, collecting one row per date to the driver."""
        dates = fixes.filter("ts IS NOT NULL").selectExpr(utc_date("ts")).distinct()
        return cls(sorted(day for (day,) in dates.collect()))

    @property
    def months(self) -> set[date]:
        return {
            (day + timedelta(offset)).replace(day=1)
            for day in self.dates
            for offset in (-1, 1)
        }

    @property
    def years(self) -> set[int]:
        return {month.year for month in self.months}

    def read(
        self, tracks: KeyedTable, version: int | None = None, with_version: bool = False
    ) -> DataFrame:
        """Read the stored fixes within one day of the dates. Other months are pruned and most other days filtered out."""
        epoch_days = [(day - date(1970, 1, 1)).days for day in self.dates]
        widest_gaps = sorted(pairwise(epoch_days), key=lambda gap: gap[0] - gap[1])[
            : MAX_TIME_RANGES - 1
        ]
        bounds = [
            *epoch_days[:1],
            *(day for gap in sorted(widest_gaps) if gap[1] - gap[0] > 3 for day in gap),
            *epoch_days[-1:],
        ]
        range_filters = (
            f"ts >= timestamp_micros({(first - 1) * DAY_US}) AND ts < timestamp_micros({(last + 2) * DAY_US})"
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        )
        return tracks.read(
            version, periods=self.months, with_version=with_version
        ).filter(" OR ".join(range_filters) or "false")


@dataclass(frozen=True)
class TrackChanges:
    """Changes to the live ``tracks`` table since ``seen``, the last version that a view processed."""

    tracks: KeyedTable
    seen: int

    @property
    def version(self) -> int:
        return self.tracks.version

    @property
    def is_first(self) -> bool:
        return self.seen == NO_VERSION

    @cached_property
    def changed(self) -> DataFrame:
        """The inserted or updated fixes. Fixes are never deleted."""
        return self.tracks.changes(after=self.seen).drop("_deleted")

    @cached_property
    def nearby(self) -> Vicinity:
        """The date ranges around the changed fixes."""
        return Vicinity.of(self.changed)

    def periods(self, **period_expr: str) -> DataFrame:
        """Return the distinct (individual, period) pairs with a changed fix, given a named day or night expression on ``ts``."""
        return self.changed.select("ind", *aliased_exprs(**period_expr)).distinct()

    def fixes_in_periods(self, **period_expr: str) -> DataFrame:
        """Return all current fixes in the affected :meth:`periods`."""
        if self.is_first:
            return self.changed
        fixes_with_period = derive(self.nearby.read(self.tracks), **period_expr)
        affected_fixes = balanced_join(
            fixes_with_period,
            self.periods(**period_expr),
            ["ind", *period_expr],
            "left_semi",
            spread_by=["ts"],
        )
        return affected_fixes.drop(*period_expr)


class MaterializedView(ABC):
    """Base class for persisted tables derived from the live tracks."""

    name: ClassVar[str]
    columns: ClassVar[Columns]
    key: ClassVar[tuple[str, ...]]
    period: ClassVar[str | None] = None

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = KeyedTable(
            spark, f"{base_dir}/{self.name}", self.columns, self.key, self.period
        )
        self.settings = settings

    @abstractmethod
    def update(self, changes: TrackChanges) -> None:
        """Refresh the table and commit the result as ``changes.version``."""


class FixFeed:
    """Streams fix files from ``input_dir`` into a featurized ``tracks`` table and its views in ``base_dir``."""

    def __init__(
        self,
        input_dir: str,
        base_dir: str,
        individuals: DataFrame,
        views: Sequence[MaterializedView] = (),
        settings: Settings = DEFAULTS,
    ) -> None:
        self.inbox = input_dir
        self.folder = base_dir
        self.individuals = individuals
        self.views = views
        self.settings = settings
        self.spark = individuals.sparkSession
        self.tracks = KeyedTable(
            self.spark, f"{base_dir}/tracks", TRACKS_SCHEMA, ["ind", "ts"], FIX_MONTH
        )

    def start(
        self,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process the available Parquet files and stop, or keep running given a ``trigger_interval`` such as ``5 minutes``."""
        reader = self.spark.readStream.schema(to_ddl(FIX_SCHEMA)).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = reader.parquet(self.inbox).writeStream.foreachBatch(self.absorb)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch and refresh the views. Idempotent: tables that already committed it are skipped."""
        if self.tracks.version < batch_id:
            self.tracks.upsert(
                batch_id,
                self._winners(batch_df),
                partial(featurize, projection=self.settings.projection),
            )
        self.update_views()

    def update_views(self) -> None:
        """Refresh each view to the current tracks version from any earlier one, so views can be added at any time."""
        for view in self.views:
            if view.table.version < self.tracks.version:
                with scratch_scope():
                    view.update(TrackChanges(self.tracks, seen=view.table.version))

    def _winners(self, batch_df: DataFrame) -> DataFrame:
        """Return the fixes to upsert: those that are new or take precedence over the stored fix with the same key."""
        incoming_fixes = load_tracks(batch_df, self.individuals, self.settings)
        if self.tracks.version == NO_VERSION:
            return incoming_fixes
        existing_fixes = Vicinity.of(batch_df).read(self.tracks)
        is_superseded = expr(
            f"new.ind = old.ind AND new.ts = old.ts AND {dedup_sort_key('old.')} <= {dedup_sort_key('new.')}"
        )
        return incoming_fixes.alias("new").join(
            existing_fixes.alias("old"), is_superseded, "left_anti"
        )
