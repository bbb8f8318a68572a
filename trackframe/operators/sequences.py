"""Lag/lead, row numbering and run merging along each track, without sorting a long track in one task.

A short track is a single window partition. A long track is split into time slices: days, or shorter intervals if a
day has too many rows. A first window pass within each slice does nearly all the work. Only the few boundary rows
are then moved to one partition, where a second pass resolves results that span slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trackframe.functions.calendar import SECOND_US, floor_micros, micros_between
from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.operators.joins import balanced_join, collect_hot_groups
from trackframe.tuning import HOT_KEY_ROWS, SLICE_SECONDS, estimated_bytes

TRACK_WINDOW = "(PARTITION BY ind ORDER BY ts)"
SLICE_WINDOW = "(PARTITION BY _slice, ind ORDER BY ts)"

# A generous row size estimate. A table of at most HOT_KEY_ROWS * ROW_BYTES bytes has no track worth splitting.
ROW_BYTES = 100

# Takes a DataFrame, a window clause and a final-pass flag, and adds columns computed over that window.
# When applied to its own output, it must fill in the values that are still missing.
WindowStep = Callable[[DataFrame, str, bool], DataFrame]


@dataclass(frozen=True)
class SplitTracks:
    """Rows with ``ind`` and ``ts``, split into short tracks that fit in one task and the few long ones that do not."""

    short: DataFrame
    long: DataFrame | None = None
    long_ids: DataFrame | None = None
    busy_slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "SplitTracks":
        """Split ``df`` by track size. Unless it is small, runs a job to count rows per individual and time slice."""
        if estimated_bytes(df) <= HOT_KEY_ROWS.of(df) * ROW_BYTES:
            return cls(df.repartition("ind"))
        hot_groups = collect_hot_groups(
            _with_slice(df).groupingSets([["ind"], ["ind", "_slice"]], "ind", "_slice"),
            HOT_KEY_ROWS.of(df),
            _part_us=f"{micros_between('min(ts)', 'max(ts)')} div ceil(count(*) / {HOT_KEY_ROWS.of(df)}) + 1",
        )
        if hot_groups is None:
            return cls(df.repartition("ind"))
        long_ids = broadcast(hot_groups.filter("_slice IS NULL").select("ind"))
        hot_slices = hot_groups.filter("_slice IS NOT NULL")
        # Without an explicit partition count, AQE would give each part half of the cores, regardless of size.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        short = df.join(long_ids, "ind", "left_anti").repartition(n_partitions, "ind")
        return cls(
            short,
            df.join(long_ids, "ind", "left_semi"),
            long_ids,
            None if hot_slices.isEmpty() else broadcast(hot_slices),
        )

    def transform(
        self, func: Callable[..., DataFrame], *args, **kwargs
    ) -> "SplitTracks":
        """Apply an order-independent transformation to both the short and the long tracks."""
        long = None if self.long is None else func(self.long, *args, **kwargs)
        return replace(self, short=func(self.short, *args, **kwargs), long=long)

    def left_join(self, lookup: DataFrame) -> "SplitTracks":
        """Left-join a lookup table with one row per individual, without shuffling the tracks."""
        short = self.short.join(lookup, "ind", "left")
        if self.long is None:
            return replace(self, short=short)
        long_lookup = broadcast(lookup.join(self.long_ids, "ind", "left_semi"))
        return replace(
            self, short=short, long=self.long.join(long_lookup, "ind", "left")
        )

    def united(self) -> DataFrame:
        """Return the union of the short and long tracks."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def long_in_slices(self) -> DataFrame:
        """Return the long tracks with ``_slice``, a partition key that increases with time."""
        sliced = _with_slice(self.long)
        if self.busy_slices is None:
            return sliced
        subslice_expr = "_slice + nvl((unix_micros(ts) - _slice) div _part_us, 0)"
        return derive(
            sliced.join(self.busy_slices, ["ind", "_slice"], "left"),
            _slice=subslice_expr,
        ).drop("_part_us")

    def window(self, step: WindowStep, settled: str) -> DataFrame:
        """Apply a window step to whole tracks. The ``settled`` predicate marks rows no other slice affects or needs."""
        short_result = step(self.short, TRACK_WINDOW, True)
        if self.long is None:
            return short_result
        first_pass = step(
            _repartition_by_slice(self.long_in_slices()), SLICE_WINDOW, False
        )
        boundaries_grouped = derive(first_pass, _slice=f"if({settled}, _slice, NULL)")
        return short_result.unionByName(
            step(boundaries_grouped, SLICE_WINDOW, True).drop("_slice")
        )


def _with_slice(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add ``_slice``: the start of the row's time slice in microseconds."""
    return derive(
        df,
        _slice=floor_micros(
            f"unix_micros({time_col})", SLICE_SECONDS.of(df) * SECOND_US
        ),
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice explicitly, as Spark would otherwise reuse an existing partitioning by ``ind``."""
    return df.repartition("_slice", "ind")


def add_or_fill_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add each column, or fill only its nulls if it already exists."""
    existing_cols = set(df.columns)
    return derive(
        df,
        **{
            name: f"nvl({name}, {expr})" if name in existing_cols else expr
            for name, expr in expressions.items()
        },
    )


def with_neighbours(
    df: DataFrame, columns: Sequence[str], offsets: Mapping[str, int]
) -> DataFrame:
    """Add lag/lead values of ``columns`` within each track, as one struct per entry in ``offsets``.

    ``{"prev": -1}`` adds the preceding row as ``prev``, null at the start of a track. ``(ind, ts)`` must be unique.
    """
    max_offset = max(abs(offset) for offset in offsets.values())

    def add_neighbours(
        tracks: DataFrame, window: str, _is_final_pass: bool
    ) -> DataFrame:
        row_struct = f"struct({comma_join(columns)})"
        return add_or_fill_columns(
            tracks,
            **{
                name: f"lead({row_struct}, {offset}) OVER {window}"
                for name, offset in offsets.items()
            },
        )

    is_interior = f"lag(ts, {max_offset}) OVER {SLICE_WINDOW} IS NOT NULL AND lead(ts, {max_offset}) OVER {SLICE_WINDOW} IS NOT NULL"
    return SplitTracks.of(df).window(add_neighbours, settled=is_interior)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based row number per individual in time order."""
    return number_split_tracks(df).united()


def number_split_tracks(df: DataFrame) -> SplitTracks:
    """Like :func:`with_position`, but keep the split so that short tracks can be grouped without another shuffle."""
    tracks = SplitTracks.of(df)
    short = derive(tracks.short, position=f"row_number() OVER {TRACK_WINDOW} - 1L")
    if tracks.long is None:
        return replace(tracks, short=short)
    sliced = tracks.long_in_slices()
    slice_counts = sliced.groupBy("_slice", "ind").count()
    slice_offsets = slice_counts.selectExpr(
        "_slice",
        "ind",
        "sum(count) OVER (PARTITION BY ind ORDER BY _slice) - count AS _start",
    )
    with_offsets = _repartition_by_slice(sliced).join(slice_offsets, ["_slice", "ind"])
    long = with_offsets.selectExpr(
        *df.columns, f"_start + row_number() OVER {SLICE_WINDOW} - 1 AS position"
    )
    return replace(tracks, short=short, long=long)


def merge_spans(spans: DataFrame, by: Sequence[str], max_gap_us: int) -> DataFrame:
    """Merge adjacent spans of a track that are at most ``max_gap_us`` apart.

    A span has its first fix's ``position``, ``n_fixes``, ``first_ts`` and ``last_ts``. ``by`` must include ``ind``.
    """
    keys = ["_slice", *by]
    window = f"(PARTITION BY {comma_join(keys)} ORDER BY position)"
    is_adjacent = f"lag(position + n_fixes) OVER {window} = position"
    is_within_gap = (
        f"{micros_between(f'lag(last_ts) OVER {window}', 'first_ts')} <= {max_gap_us}"
    )
    span_aggs = aliased_exprs(
        position="min(position)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n_fixes="sum(n_fixes)",
    )

    def merge_adjacent(df: DataFrame) -> DataFrame:
        flagged = derive(df, _starts=f"if({is_adjacent} AND {is_within_gap}, 0, 1)")
        return (
            derive(flagged, _run=f"sum(_starts) OVER {window}")
            .groupBy(*keys, "_run")
            .agg(*span_aggs)
            .drop("_run")
        )

    is_interior = f"lag(position) OVER {window} IS NOT NULL AND lead(position) OVER {window} IS NOT NULL"
    first_pass = merge_adjacent(_repartition_by_slice(_with_slice(spans, "first_ts")))
    return merge_adjacent(
        derive(first_pass, _slice=f"if({is_interior}, _slice, NULL)")
    ).drop("_slice")


def filter_by_individuals(df: DataFrame, individuals: DataFrame) -> DataFrame:
    """Keep the fixes whose ``ind`` appears in ``individuals``."""
    return balanced_join(
        df, individuals.select("ind").distinct(), ["ind"], "left_semi", spread_by=["ts"]
    )
