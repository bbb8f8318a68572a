"""Spatial joins. Each is an equi-join on grid cells followed by an exact predicate, never a nested loop join."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trackframe.functions import geometry
from trackframe.functions.calendar import utc_date
from trackframe.functions.expressions import (
    derive,
    double,
    with_pushdown_barrier,
    comma_join,
    aliased_exprs,
    number_or_column,
)
from trackframe.kernels.counted_boxes import (
    count_in_areas,
    dates_in_areas,
    group_tree_inputs,
)
from trackframe.operators.joins import balanced_join, find_hot_keys, salted_join
from trackframe.sources.scratch import materialize
from trackframe.tuning import (
    COMPILE_FROM_BYTES,
    estimated_bytes,
    fits_broadcast,
    fits_task,
    repartition_groups_across_cores,
    repartition_across_cores,
)

CELL_KEY_COLUMNS = ("_side", "_col", "_row")
_CELL_INDEX_COLUMNS = (*CELL_KEY_COLUMNS, "_edges", "_box", "_disc")

# Within a cell, individuals are hashed into one shard per AREAS_PER_SHARE areas, and areas are hashed into blocks.
AREAS_PER_SHARE = 128
AREAS_PER_BLOCK = 1024

# When salting hot cells, a row that is joined to all its neighbours counts as this many rows.
PAIRING_WEIGHT = 100

# Few boundary cells have more edges than this.
MAX_UNROLLED_EDGES = 10

# Cell sizes are powers of two, so that cell boundaries are exact in floating point.
MIN_AREA_CELL_M = 64
OVERLAP_CELL_M = 256
SITE_CELL_SIZES_M = (*(1024 * 4**level for level in range(8)), math.inf)


def _assign_grid_cells(points: DataFrame, cell_sizes: Sequence[str]) -> DataFrame:
    """Return one row per point and cell size, with the key of the grid cell containing the point."""
    exploded = derive(points, _side=f"explode(array({comma_join(cell_sizes)}))")
    return derive(exploded, _col="floor(x / _side)", _row="floor(y / _side)")


def _cell_range_sql(low: str, high: str) -> str:
    return f"explode(sequence(floor(({low}) / _side), floor(({high}) / _side)))"


def _explode_to_covering_cells(
    shapes: DataFrame, box: str, margin: str = "0"
) -> DataFrame:
    """Explode each row to all cells of size ``_side`` within ``margin`` of its bounding box."""
    grid_columns = derive(
        shapes, _col=_cell_range_sql(f"{box}.west - {margin}", f"{box}.east + {margin}")
    )
    return derive(
        grid_columns,
        _row=_cell_range_sql(f"{box}.south - {margin}", f"{box}.north + {margin}"),
    )


def join_within_radius(
    first: DataFrame,
    second: DataFrame,
    radius: float | str,
    on: Sequence[str] = (),
    cell_radii: int = 4,
) -> DataFrame:
    """Join points that match on the ``on`` keys and are at most ``radius`` metres apart.

    The result has the join keys, the remaining columns of each side as structs ``a`` and ``b``, and ``dist_m``.
    ``radius`` may name a column in ``on``. Rows of ``second`` are replicated to up to four cells, so pass the smaller
    DataFrame there. Cells are ``cell_radii`` times the radius wide; wider cells mean less replication but more
    comparisons.
    """
    radius_sql = number_or_column(radius)

    def pack_as_struct(points: DataFrame, alias: str) -> DataFrame:
        non_key_columns = comma_join(
            column for column in points.columns if column not in on
        )
        return points.selectExpr(
            *on,
            f"struct({non_key_columns}) AS {alias}",
            f"{cell_radii} * {radius_sql} AS _side",
        )

    build_side = derive(
        pack_as_struct(first, "a"), _col="floor(a.x / _side)", _row="floor(a.y / _side)"
    )
    probe_side = _explode_to_covering_cells(
        pack_as_struct(second, "b"),
        "struct(b.x AS west, b.y AS south, b.x AS east, b.y AS north)",
        f"{radius_sql} * 1.000001D",
    )
    if fits_broadcast(build_side):
        pairs = probe_side.join(broadcast(build_side), [*on, *CELL_KEY_COLUMNS])
    else:
        pairs = salted_join(
            build_side,
            probe_side,
            [*on, *CELL_KEY_COLUMNS],
            spread_by=["a"],
            weight=PAIRING_WEIGHT,
        )
    pair_distances = pairs.selectExpr(
        *on, "a", "b", f"{geometry.distance_between('a', 'b')} AS dist_m"
    )
    return pair_distances.filter(f"dist_m <= {radius_sql}")


class AreaIndex:
    """A materialized grid index of areas, reusable across point-in-polygon joins.

    Each area is indexed at a resolution that makes it a few cells wide, with finer cells for more vertices, so that
    neither large nor detailed areas multiply the cost. Interior cells need no containment test. Boundary cells store
    only the edges that a ray cast from the cell can cross, and a disc inside the area lets most points skip ray
    casting. Rings may be concave; invalid rings match nothing.

    Set ``any_of`` when it matters only whether a point is in any of the areas that share the same non-ring column
    values. An interior cell of one area then replaces that cell's entries for the rest of the group, so a point
    matches at least one containing area per group, but not necessarily all of them.
    """

    def __init__(
        self, areas: DataFrame, ring: str = "ring", any_of: bool = False
    ) -> None:
        self._cells = materialize(self._cut(areas, ring))
        if any_of:
            key = [*CELL_KEY_COLUMNS, *areas.drop(ring).columns]
            interior_cells = self._cells.filter("_edges IS NULL").select(key).distinct()
            boundary_cells = self._cells.join(interior_cells, key, "left_anti")
            self._cells = materialize(
                boundary_cells.unionByName(interior_cells, allowMissingColumns=True)
            )
        self._sides = sorted(
            cell_size
            for (cell_size,) in self._cells.select("_side").distinct().collect()
        )

    @staticmethod
    def _cut(areas: DataFrame, ring: str) -> DataFrame:
        shapes = derive(
            repartition_across_cores(areas).filter(geometry.is_valid_ring(ring)),
            _edges=geometry.edges(ring),
            _box=geometry.bounds(ring),
            __x="(_box.west + _box.east) / 2",
            __y="(_box.south + _box.north) / 2",
            __inside=geometry.holds("_edges", "__x", "__y"),
            __radius=f"if(__inside, {geometry.distance_to_edges('_edges', '__x', '__y')}, 0)",
            _disc="struct(__x AS x, __y AS y, __radius - 0.001D AS radius)",
            __wanted_side=f"greatest(_box.east - _box.west, _box.north - _box.south) / (2 * sqrt(size({ring})))",
            _side=f"{MIN_AREA_CELL_M} * pow(4, ceil(log(4, greatest(__wanted_side / {MIN_AREA_CELL_M}, 1))))",
        ).drop(ring)
        grid_rows = derive(
            shapes, _row=_cell_range_sql("_box.south", "_box.north")
        ).transform(
            derive,
            _edges="filter(_edges, e -> e.y2 >= _row * _side AND e.y1 <= (_row + 1D) * _side)",
        )
        cells = derive(
            grid_rows, _col=_cell_range_sql("_box.west", "_box.east")
        ).transform(
            derive,
            __eastward="filter(_edges, e -> greatest(e.x1, e.x2) >= _col * _side)",
            __on_border="exists(__eastward, e -> least(e.x1, e.x2) <= (_col + 1D) * _side)",
            _touched=f"__on_border OR {geometry.holds('__eastward', '(_col + 0.5D) * _side', '(_row + 0.5D) * _side')}",
            _edges="if(__on_border, __eastward, NULL)",
        )
        return (
            with_pushdown_barrier(cells, "_touched").filter("_touched").drop("_touched")
        )

    def match(
        self,
        points: DataFrame,
        on: Sequence[str] = (),
        spread_by: Sequence[str] = ("ind", "ts"),
    ) -> DataFrame:
        """Return one row per point and containing area (boundary inclusive), with the columns of both."""
        should_unroll = estimated_bytes(points) >= COMPILE_FROM_BYTES.of(points)
        return (
            balanced_join(
                self._placed(points),
                self._cells,
                [*CELL_KEY_COLUMNS, *on],
                spread_by=spread_by,
            )
            .filter(
                _point_in_area_sql("x", "y", MAX_UNROLLED_EDGES if should_unroll else 0)
            )
            .drop(*_CELL_INDEX_COLUMNS)
        )

    def tally(
        self, fixes: DataFrame, on: Sequence[str] = (), by: Sequence[str] = ("ind",)
    ) -> DataFrame:
        """Return partial fix counts per area and value of each ``by`` column. Sum ``n_fixes`` to get the totals.

        As with grouping sets, each row populates one ``by`` column and leaves the others null; use a struct for a
        composite key. The areas in a cell share a tree of bounding boxes with fix counts, so at a dense roost an area
        counts fully contained boxes in bulk and tests only the fixes near its boundary.
        """
        counts = self._in_trees(
            fixes, on, by, partial(count_in_areas, by=by), "0L AS count"
        )
        return counts.selectExpr("area.*", *by, "count AS n_fixes")

    def dates_present(
        self,
        fixes: DataFrame,
        enough: int,
        on: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return each UTC ``date`` with a fix inside an area, per area, ``ind`` and ``by`` columns.

        A null date is a sentinel for ``enough`` or more dates; see :func:`has_min_dates_sql`. Uses the same
        algorithm as :meth:`tally`.
        """
        fields = ["ind", *by, "date"]
        kernel = partial(dates_in_areas, by=fields[:-1], enough=enough)
        return self._in_trees(
            derive(fixes, date=utc_date("ts")), on, fields, kernel
        ).select("area.*", *fields)

    def _in_trees(
        self,
        fixes: DataFrame,
        on: Sequence[str],
        by: Sequence[str],
        kernel: Callable,
        *extra_output_exprs: str,
    ) -> DataFrame:
        """Run a kernel on bounded groups of points and areas, pairing each fix with each area in its cell once.

        The kernel returns ``area``, the ``by`` fields, and columns with the schema of ``extra_output_exprs``. Input
        is passed as one point or area per row, since a batch of whole groups would hold most of a partition.
        """
        cell_key, tree_key = [*CELL_KEY_COLUMNS, *on], [
            *CELL_KEY_COLUMNS,
            *on,
            "_share",
            "_block",
        ]
        area_columns = [
            name for name in self._cells.columns if name not in _CELL_INDEX_COLUMNS
        ]
        shard_layout = self._cells.groupBy(cell_key).agg(
            *aliased_exprs(
                _n_shares=f"ceil(count(*) / {AREAS_PER_SHARE})",
                _n_blocks=f"ceil(count(*) / {AREAS_PER_BLOCK})",
            )
        )
        gridded_fixes = self._placed(
            fixes.select(*dict.fromkeys([*on, *by, "ind", "ts", "x", "y"]))
        )
        points = balanced_join(
            gridded_fixes, shard_layout, cell_key, spread_by=["ind", "ts"]
        ).selectExpr(
            *cell_key,
            "pmod(xxhash64(ind), _n_shares) AS _share",
            "explode(sequence(0L, _n_blocks - 1)) AS _block",
            f"struct(x, y, {comma_join(by)}) AS point",
            "ind",
            "ts",
        )
        areas = balanced_join(
            self._cells, shard_layout, cell_key, spread_by=area_columns
        ).selectExpr(
            *cell_key,
            "explode(sequence(0L, _n_shares - 1)) AS _share",
            f"pmod(xxhash64({comma_join(area_columns)}), _n_blocks) AS _block",
            f"struct(struct({comma_join(area_columns)}) AS area, _edges AS edges) AS area",
        )
        if (
            hot_keys := (
                None
                if fits_task(fixes)
                else find_hot_keys(points, tree_key, _n_parts="_shares")
            )
        ) is not None:
            areas = derive(
                areas.join(hot_keys, tree_key, "left"),
                _part="explode(sequence(0L, nvl(_n_parts, 1) - 1))",
            )
            points, tree_key = _salt_groups(
                points.join(hot_keys, tree_key, "left"), tree_key
            ), [*tree_key, "_part"]
        combined = points.select(*tree_key, "point").unionByName(
            areas.select(*tree_key, "area"), allowMissingColumns=True
        )
        sorted_df = repartition_groups_across_cores(
            combined, tree_key, fixes
        ).sortWithinPartitions(tree_key)
        schema = sorted_df.selectExpr(
            "area.area AS area",
            *(f"point.{name} AS {name}" for name in by),
            *extra_output_exprs,
        ).schema
        return sorted_df.mapInArrow(
            lambda batches: kernel(group_tree_inputs(batches, tree_key)), schema
        )

    def _placed(self, points: DataFrame) -> DataFrame:
        return _assign_grid_cells(
            points.filter("x IS NOT NULL"),
            [double(size) for size in self._sides or [MIN_AREA_CELL_M]],
        )


def _salt_groups(fixes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Salt each group into ``_n_parts`` buckets. An individual's fixes stay together unless it is itself a hot key."""
    if (
        hot_keys := find_hot_keys(
            fixes.filter("_n_parts > 1"), [*group, "ind"], _n_own="_shares"
        )
    ) is None:
        return derive(fixes, _part="pmod(hash(ind), nvl(_n_parts, 1))")
    joined = fixes.join(hot_keys, [*group, "ind"], "left")
    return derive(
        joined,
        _part="pmod(hash(ind) + pmod(xxhash64(ts), nvl(_n_own, 1)), nvl(_n_parts, 1))",
    )


def has_min_dates_sql(enough: int, condition: str = "true") -> str:
    """Return a SQL aggregate that checks for at least ``enough`` distinct dates.

    It applies to the rows of :meth:`AreaIndex.dates_present` that satisfy ``condition``.
    """
    return f"(any(date IS NULL AND {condition}) OR size(collect_set(if({condition}, date, NULL))) >= {enough})"


def _point_in_area_sql(x: str, y: str, unrolled_edges: int = 0) -> str:
    """Return a SQL predicate for whether an area contains a point that lies in one of its cells."""
    in_box = f"{x} >= _box.west AND {x} <= _box.east AND {y} >= _box.south AND {y} <= _box.north"
    in_disc = f"{geometry.length(f'{x} - _disc.x', f'{y} - _disc.y')} < _disc.radius"
    return f"(_edges IS NULL OR {in_box} AND ({in_disc} OR {geometry.holds('_edges', x, y, unrolled_edges)}))"


def spatial_join(
    points: DataFrame, areas: DataFrame, ring: str = "ring", on: Sequence[str] = ()
) -> DataFrame:
    """Join each fix to every area that contains it and matches on the ``on`` keys."""
    return AreaIndex(areas, ring).match(points, on)


def find_overlapping_boxes(areas: DataFrame, key: str, ring: str) -> DataFrame:
    """Return unique area pairs whose bounding boxes intersect, as structs ``a`` (the lower ``key``) and ``b``."""

    def explode_to_cells(alias: str) -> DataFrame:
        struct_sql = (
            f"struct({comma_join(areas.columns)}, {geometry.bounds(ring)} AS box)"
        )
        return _explode_to_covering_cells(
            areas.selectExpr(
                f"{struct_sql} AS {alias}", f"{double(OVERLAP_CELL_M)} AS _side"
            ),
            f"{alias}.box",
        )

    west = "greatest(a.box.west, b.box.west)"
    south = "greatest(a.box.south, b.box.south)"
    # Two boxes can share many cells; deduplicate by keeping the cell with the south-west corner of their intersection.
    return (
        salted_join(
            explode_to_cells("a"),
            explode_to_cells("b"),
            CELL_KEY_COLUMNS,
            spread_by=[f"a.{key}"],
            weight=PAIRING_WEIGHT,
        )
        .filter(
            f"a.{key} < b.{key} AND floor({west} / _side) = _col AND floor({south} / _side) = _row"
        )
        .filter(
            f"{west} <= least(a.box.east, b.box.east) AND {south} <= least(a.box.north, b.box.north)"
        )
        .select("a", "b")
    )


def find_nearest_site(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site_id`` and its ``dist_m`` for each ``area_id`` with a valid ``ring``, at any distance.

    The first join finds a site near one vertex, using progressively coarser grids with one site per cell. This gives
    an upper bound on the distance, so the second join only measures sites within it. Ties go to the lowest id.
    """
    cell_sizes = [double(size) for size in SITE_CELL_SIZES_M]
    valid_areas = areas.filter(geometry.is_valid_ring("ring"))
    gridded_sites = _assign_grid_cells(sites.select("site_id", "x", "y"), cell_sizes)

    site_per_cell = (
        gridded_sites.selectExpr(
            "_side",
            "struct(x, y) AS site",
            "explode(sequence(_col - 1, _col + 1)) AS _col",
            "_row",
        )
        .selectExpr(
            "_side", "site", "_col", "explode(sequence(_row - 1, _row + 1)) AS _row"
        )
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(*aliased_exprs(site="min(site)"))
    )
    vertices = valid_areas.selectExpr(
        "area_id",
        f"{geometry.bounds('ring')} AS box",
        "ring[0].x AS x",
        "ring[0].y AS y",
    )
    upper_bounds = (
        balanced_join(
            _assign_grid_cells(vertices, cell_sizes),
            materialize(site_per_cell),
            CELL_KEY_COLUMNS,
            spread_by=["area_id"],
        )
        .groupBy("area_id", "box")
        .agg(*aliased_exprs(bound=f"min({geometry.distance_to('site')}) * 1.000001D"))
    )

    search_width = "greatest(box.east - box.west, box.north - box.south) + 2 * bound"
    search_cells = _explode_to_covering_cells(
        derive(
            upper_bounds,
            _side=f"filter(array({comma_join(cell_sizes)}), s -> 4 * s >= {search_width})[0]",
        ),
        "box",
        "bound",
    )
    candidates = balanced_join(
        search_cells,
        materialize(gridded_sites),
        CELL_KEY_COLUMNS,
        spread_by=["area_id"],
    )
    return (
        candidates.filter(f"{geometry.distance_to_box('box', 'x', 'y')} <= bound")
        .join(
            valid_areas.selectExpr("area_id", f"{geometry.edges('ring')} AS edges"),
            "area_id",
        )
        .groupBy("area_id")
        .agg(
            *aliased_exprs(
                best=f"min(struct({geometry.distance_to_ring('edges', 'x', 'y')} AS dist_m, site_id))"
            )
        )
        .select("area_id", "best.site_id", "best.dist_m")
    )
