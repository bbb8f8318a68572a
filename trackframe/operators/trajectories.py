"""Convert tracks to polylines for mapping."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trackframe.functions.expressions import derive, double, comma_join, aliased_exprs
from trackframe.functions.geometry import length, path_length
from trackframe.kernels.lines import simplify_path_indices
from trackframe.operators.joins import balanced_join
from trackframe.operators.selections import filter_located
from trackframe.operators.sequences import number_split_tracks
from trackframe.sources.scratch import materialize
from trackframe.tuning import HOT_KEY_ROWS

STEPS_PER_CHUNK = 10_000

# A segment contains an individual's fixes strictly between two retained endpoints, ``a`` and ``b``.
SEGMENT_KEY_COLUMNS = ("ind", "a", "b")


def chunk_tracks(
    tracks: DataFrame, steps: int = STEPS_PER_CHUNK, columns: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Split each track into time-ordered arrays of 2 to ``steps + 1`` ``fixes``; adjacent chunks overlap by one fix."""
    chunk_no_expr = f"explode(sequence(int(greatest(position - 1, 0) div {steps}), int(position div {steps})))"
    agg_exprs = aliased_exprs(
        fixes=f"sort_array(collect_list(struct(ts, {comma_join(columns)})))"
    )

    def build_chunks(numbered: DataFrame) -> DataFrame:
        return (
            derive(numbered, piece_no=chunk_no_expr)
            .groupBy("ind", "piece_no")
            .agg(*agg_exprs)
            .filter("size(fixes) > 1")
        )

    return (
        number_split_tracks(filter_located(tracks).select("ind", "ts", *columns))
        .transform(build_chunks)
        .united()
    )


def trajectories(tracks: DataFrame, piece_steps: int = STEPS_PER_CHUNK) -> DataFrame:
    """Build each individual's trajectory in chunks of bounded size. Tracks with a single fix produce no rows."""
    return chunk_tracks(tracks, piece_steps).selectExpr(
        "ind",
        "piece_no",
        "bigint(size(fixes)) AS n_points",
        "fixes[0].ts AS start_ts",
        "element_at(fixes, -1).ts AS end_ts",
        f"{path_length('fixes')} AS length_m",
        "transform(fixes, fix -> struct(fix.x AS x, fix.y AS y)) AS path",
    )


def simplify_trajectories(tracks: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    """Return the fixes retained by Douglas-Peucker simplification of each full track, regardless of its length.

    A segment too large for one task is split at its farthest fix, found by aggregation. This matches the algorithm's
    own recursion step, so simplifying the smaller segments in separate tasks gives the same result.
    """
    fixes = filter_located(tracks).selectExpr("ind", "struct(ts, x, y) AS fix")
    endpoints = materialize(
        fixes.groupBy("ind").agg(*aliased_exprs(a="min(fix)", b="max(fix)"))
    )
    interior_fixes = balanced_join(
        fixes, endpoints, ["ind"], spread_by=["fix.ts"]
    ).filter("fix.ts > a.ts AND fix.ts < b.ts")
    retained_dfs = [endpoints.selectExpr("ind", "inline(array_distinct(array(a, b)))")]
    small_segment_dfs = []
    exceeds_tolerance = f"worst.gap < {double(-tolerance_m)}"
    while not (
        oversized_segments := materialize(_find_oversized_segments(interior_fixes))
    ).isEmpty():
        joined = balanced_join(
            interior_fixes,
            oversized_segments,
            SEGMENT_KEY_COLUMNS,
            "left",
            spread_by=["fix.ts"],
        )
        small_segment_dfs.append(
            joined.filter("worst IS NULL").select(*SEGMENT_KEY_COLUMNS, "fix")
        )
        retained_dfs.append(
            oversized_segments.filter(exceeds_tolerance).select("ind", "worst.fix.*")
        )
        split_exprs = (
            "if(fix < worst.fix, a, worst.fix) AS a",
            "if(fix < worst.fix, worst.fix, b) AS b",
        )
        interior_fixes = materialize(
            joined.filter(f"{exceeds_tolerance} AND fix != worst.fix").selectExpr(
                "ind", *split_exprs, "fix"
            )
        )

    simplify_udf = arrow_udf(
        lambda paths: simplify_path_indices(paths, tolerance_m), "array<int>"
    )
    simplified = (
        reduce(DataFrame.unionByName, small_segment_dfs, interior_fixes)
        .groupBy(*SEGMENT_KEY_COLUMNS)
        .agg(
            *aliased_exprs(
                fixes="concat(array(a), sort_array(collect_list(fix)), array(b))"
            )
        )
        .withColumn("needed", simplify_udf("fixes"))
        .selectExpr(
            "ind",
            "inline(transform(slice(needed, 2, size(needed) - 2), i -> fixes[i]))",
        )
    )
    return reduce(DataFrame.union, retained_dfs, simplified)


def _find_oversized_segments(interior_fixes: DataFrame) -> DataFrame:
    """Find segments too large for one task. ``worst`` is the fix farthest from the chord, the earliest if tied."""
    with_distances = derive(
        interior_fixes,
        __ex="b.x - a.x",
        __ey="b.y - a.y",
        __px="fix.x - a.x",
        __py="fix.y - a.y",
        __along="least(greatest((__px * __ex + __py * __ey) / greatest(__ex * __ex + __ey * __ey, 1e-100), 0), 1)",
        gap=f"-{length('__px - __along * __ex', '__py - __along * __ey')}",
    )
    segments = with_distances.groupBy(*SEGMENT_KEY_COLUMNS).agg(
        *aliased_exprs(n="count(*)", worst="min(struct(gap, fix))")
    )
    return segments.filter(f"n > {HOT_KEY_ROWS.of(interior_fixes)}").drop("n")
