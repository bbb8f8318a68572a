"""Habitat selection: each bird's use of a habitat relative to its availability in the bird's home range."""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from trackframe.functions import geometry
from trackframe.functions.expressions import derive, double, comma_join, aliased_exprs
from trackframe.kernels.cover import (
    covered_areas,
    split_into_bands,
    merge_unions,
    union_sides,
)
from trackframe.operators.areas import HABITAT_NAME
from trackframe.operators.home_ranges import LIFE_YEAR_KEYS, flag_central_fixes
from trackframe.operators.hulls import aggregate_hulls
from trackframe.operators.joins import balanced_join
from trackframe.operators.spatial import AreaIndex
from trackframe.settings import DEFAULTS
from trackframe.sources.scratch import materialize
from trackframe.tuning import repartition_groups_across_cores

TILE_M = 1024.0
TILE_KEYS = ("tile_x", "tile_y")

# Home ranges join to habitat tiles on a coarser grid with this many tiles per cell side, so that a very large range
# does not explode into many empty tiles.
TILES_PER_SQUARE = 16

RANGES_PER_TASK = 2000

# Each task unions this many polygons of a hot tile, or merges this many partial unions within one of its bands.
OUTLINES_PER_TASK = 256
UNIONS_PER_TASK = 16
MAX_BANDS = 64

MIN_RANGE_M2 = 1.0

# Smaller fractions of a home range are treated as rounding error.
MIN_SHARE = 1e-7

# Smaller deviations of a ratio from 1 are also rounding error, e.g. when a habitat covers entire ranges.
MIN_EFFECT = 1e-6

# Two-sided 95% critical values of Student's t for 1 to 30 degrees of freedom. Above 30, they approach Z_95.
T_95 = (
    12.706,
    4.303,
    3.182,
    2.776,
    2.571,
    2.447,
    2.365,
    2.306,
    2.262,
    2.228,
    2.201,
    2.179,
    2.160,
    2.145,
    2.131,
    2.120,
    2.110,
    2.101,
    2.093,
    2.086,
    2.080,
    2.074,
    2.069,
    2.064,
    2.060,
    2.056,
    2.052,
    2.048,
    2.045,
    2.042,
)
Z_95 = 1.959964


def habitat_selection(
    tracks: DataFrame,
    areas: DataFrame,
    age_cutoff: str = DEFAULTS.age_cutoff,
    tile_m: float = TILE_M,
) -> DataFrame:
    """Compute the fractions of each yearly home range's fixes and area that lie in each habitat, and their ratio.

    A habitat is the union of all valid areas with the same name, so overlaps count once. A ratio above 1 indicates
    preference; it is null when the range contains none of the habitat.
    """
    return use_and_availability(tracks, areas, age_cutoff, tile_m).drop("n_kept")


def habitat_preference(selection: DataFrame) -> DataFrame:
    """Estimate the population-level selection ratio for each habitat, with a 95% confidence interval.

    ``selection`` is the output of :func:`use_and_availability`. The ratio is the total number of fixes observed in the
    habitat divided by the total expected from its availability in each range (design III of Manly et al., 2002).
    Neither the fixes nor the years of a bird are independent, so the standard error is based on between-bird variation.
    Only ranges that contain some of the habitat are included. The ``verdict`` is ``preferred`` or ``avoided`` if the
    interval excludes 1, and ``unclear`` otherwise, including when there is only one bird.
    """
    upper_threshold = double(1 + MIN_EFFECT)
    lower_threshold = double(1 - MIN_EFFECT)
    per_individual = (
        selection.filter("available_share > 0")
        .groupBy("habitat", "ind")
        .agg(
            *aliased_exprs(
                used="sum(n_used)",
                expected="sum(n_kept * available_share)",
                excess="used - expected",
            )
        )
    )
    pooled = per_individual.groupBy("habitat").agg(
        *aliased_exprs(
            n_individuals="count(*)",
            n_preferring=f"count_if(used > {upper_threshold} * expected)",
        ),
        *aliased_exprs(n_used="sum(used)", n_expected="sum(expected)"),
        *aliased_exprs(
            moments="struct(var_samp(excess) AS xx, covar_samp(excess, expected) AS xe, var_samp(expected) AS ee)"
        ),
    )
    return derive(
        pooled,
        selection_ratio="n_used / n_expected",
        __scatter="moments.xx - 2 * (selection_ratio - 1) * moments.xe + pow(selection_ratio - 1, 2) * moments.ee",
        std_error="sqrt(n_individuals * abs(__scatter)) / n_expected",
        __margin=f"{_t_95('(n_individuals - 1)')} * std_error",
        ratio_low="if(__margin > selection_ratio, 0D, selection_ratio - __margin)",
        ratio_high="selection_ratio + __margin",
        verdict=f"if(ratio_low > {upper_threshold}, 'preferred', if(ratio_high < {lower_threshold}, 'avoided', 'unclear'))",
    ).drop("moments")


def _t_95(dof: str) -> str:
    """Build SQL for the critical t value at ``dof`` degrees of freedom, interpolating in ``1 / dof`` past ``T_95``."""
    interpolated = f"{double(Z_95)} + {double((T_95[-1] - Z_95) * len(T_95))} / {dof}"
    return f"if({dof} > {len(T_95)}, {interpolated}, get(array({comma_join(map(double, T_95))}), int({dof}) - 1))"


def use_and_availability(
    tracks: DataFrame,
    areas: DataFrame,
    age_cutoff: str = DEFAULTS.age_cutoff,
    tile_m: float = TILE_M,
) -> DataFrame:
    """Return the rows of :func:`habitat_selection` with ``n_kept``, the number of fixes in each home range."""
    range_habitat_keys = [*LIFE_YEAR_KEYS, "habitat"]
    polygons = (
        areas.filter(geometry.is_valid_ring("ring"))
        .selectExpr(f"{HABITAT_NAME} AS habitat", "ring")
        .distinct()
    )
    polygons = materialize(polygons)
    fixes = materialize(
        flag_central_fixes(tracks, age_cutoff=age_cutoff).filter("kept")
    )
    hulls = materialize(
        aggregate_hulls(
            fixes.drop("ts"),
            LIFE_YEAR_KEYS,
            {"hull": "true"},
            large_groups=True,
            n_kept="count(*)",
        )
    )
    home_ranges = derive(hulls, area_m2=geometry.area("hull")).filter(
        f"area_m2 >= {double(MIN_RANGE_M2)}"
    )
    use_counts = (
        AreaIndex(polygons, any_of=True)
        .match(fixes)
        .groupBy(range_habitat_keys)
        .agg(*aliased_exprs(n_used="count(DISTINCT ts)"))
    )
    habitat_names = polygons.agg(collect_set("habitat")).scalar()
    return (
        home_ranges.select(
            *LIFE_YEAR_KEYS, "n_kept", "area_m2", habitat_names.alias("names")
        )
        .transform(derive, habitat="explode(names)")
        .join(use_counts, range_habitat_keys, "left")
        .join(
            _compute_covered_area(
                home_ranges, build_habitat_unions(polygons, tile_m), tile_m
            ),
            range_habitat_keys,
            "left",
        )
        .fillna(0)
        .selectExpr(
            *range_habitat_keys,
            "n_kept",
            "n_used",
            "n_used / n_kept AS used_share",
            f"if(covered_m2 / area_m2 < {double(MIN_SHARE)}, 0D, least(covered_m2 / area_m2, 1)) AS available_share",
            "try_divide(used_share, available_share) AS selection_ratio",
        )
    )


def build_habitat_unions(polygons: DataFrame, tile_m: float = TILE_M) -> DataFrame:
    """Union each habitat's polygons and return the boundary ``sides`` per map tile and horizontal ``band``.

    The polygons of a hot tile are salted. Each salt bucket's union is split into bands, which are merged in a tree
    reduction, so no task receives all of the tile's polygons or the whole boundary of their union. ``polygons`` is
    read twice.
    """
    group_keys = [*TILE_KEYS, "habitat"]
    tiled = _explode_to_tiles(polygons, "ring", tile_m, TILE_KEYS).drop("box")
    bucket_counts = tiled.groupBy(group_keys).agg(
        *aliased_exprs(n_shares=f"ceil(count(*) / {OUTLINES_PER_TASK})")
    )
    hot_tiles = materialize(bucket_counts.filter("n_shares > 1"))
    salted = derive(
        balanced_join(tiled, hot_tiles, group_keys, "left", spread_by=["ring"]).fillna(
            1, ["n_shares"]
        ),
        share="pmod(xxhash64(ring), n_shares)",
        n_bands=f"least(n_shares, {MAX_BANDS})",
    )
    schema = f"{salted.drop('ring').schema.toNullable().toDDL()}, sides array<double>, band long"

    def union_by_group(
        df: DataFrame, keys: list[str], union_fn: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return materialize(
            repartition_groups_across_cores(df, keys, polygons)
            .groupBy(keys)
            .applyInArrow(union_fn, schema)
        )

    unions = [
        union_by_group(
            salted,
            [*group_keys, "share"],
            lambda rings: split_into_bands(union_sides(rings, tile_m), tile_m),
        )
    ]
    while not (partial_unions := unions[-1].filter("n_shares > 1")).isEmpty():
        partial_unions = derive(
            partial_unions,
            share=f"share div {UNIONS_PER_TASK}",
            n_shares=f"ceil(n_shares / {UNIONS_PER_TASK})",
        )
        unions.append(
            union_by_group(
                partial_unions,
                [*group_keys, "band", "share"],
                lambda sides: merge_unions(sides, tile_m),
            )
        )
    return (
        reduce(DataFrame.union, unions)
        .filter("n_shares = 1")
        .select(*group_keys, "band", "sides")
    )


def _compute_covered_area(
    home_ranges: DataFrame, unions: DataFrame, tile_m: float
) -> DataFrame:
    """Compute ``covered_m2``, the exact intersection area of each home range with each habitat's union."""
    band_keys = [*TILE_KEYS, "band"]
    coarse_keys = ["square_x", "square_y"]
    habitat_tiles = derive(
        unions.select(band_keys).distinct(),
        **{
            name: f"floor({tile_col} / {TILES_PER_SQUARE})"
            for name, tile_col in zip(coarse_keys, TILE_KEYS)
        },
    )
    range_cells = _explode_to_tiles(
        home_ranges.select(*LIFE_YEAR_KEYS, "hull"),
        "hull",
        tile_m * TILES_PER_SQUARE,
        coarse_keys,
    )
    west, south, east, north = (
        f"floor(box.{bound} / {double(tile_m)})"
        for bound in ("west", "south", "east", "north")
    )
    range_tiles = materialize(
        balanced_join(
            range_cells,
            materialize(habitat_tiles),
            coarse_keys,
            spread_by=LIFE_YEAR_KEYS,
        )
        .filter(
            f"tile_x BETWEEN {west} AND {east} AND tile_y BETWEEN {south} AND {north}"
        )
        .select(*band_keys, *LIFE_YEAR_KEYS, "hull")
    )
    bucket_counts = materialize(
        range_tiles.groupBy(band_keys).agg(
            *aliased_exprs(shares=f"ceil(count(*) / {RANGES_PER_TASK})")
        )
    )
    salted_ranges = derive(
        balanced_join(range_tiles, bucket_counts, band_keys, spread_by=LIFE_YEAR_KEYS),
        share="pmod(xxhash64(ind, life_year), shares)",
    )
    replicated_unions = derive(
        unions.join(bucket_counts, band_keys), share="explode(sequence(0L, shares - 1))"
    )
    return (
        salted_ranges.drop("shares")
        .groupBy(*band_keys, "share")
        .cogroup(replicated_unions.drop("shares").groupBy(*band_keys, "share"))
        .applyInArrow(
            lambda hulls, habitats: covered_areas(hulls, habitats, tile_m),
            "ind string, life_year int, habitat string, covered_m2 double",
        )
        .groupBy(*LIFE_YEAR_KEYS, "habitat")
        .agg(*aliased_exprs(covered_m2="sum(covered_m2)"))
    )


def _explode_to_tiles(
    shapes: DataFrame, ring: str, side: float, names: Sequence[str]
) -> DataFrame:
    """Add each shape's bounding ``box`` and emit one row per tile that the box intersects."""
    tiled = derive(shapes, box=geometry.bounds(ring))
    for name, bounds in zip(names, (("west", "east"), ("south", "north"))):
        first_tile, last_tile = (
            f"floor(box.{bound} / {double(side)})" for bound in bounds
        )
        tiled = derive(tiled, **{name: f"explode(sequence({first_tile}, {last_tile}))"})
    return tiled
