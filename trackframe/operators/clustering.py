"""Exact distributed density clustering (DBSCAN; Ester et al., 1996) and convex hulls of clusters.

Points are partitioned into tiles that are clustered independently, each with a halo of points from adjacent tiles.
Clusters that share a halo cell are then merged using connected components. Dense cells are thinned to their
boundary points before the shuffle. This does not affect the labels, and a roost with a third of all points causes
neither task skew nor quadratic work.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trackframe.functions.calendar import utc_date
from trackframe.functions.expressions import (
    derive,
    double,
    comma_join,
    aliased_exprs,
    number_or_column,
)
from trackframe.functions.geometry import area
from trackframe.kernels.density_clusters import (
    CELL_SIDE,
    HALO,
    NEIGHBOUR_RADIUS_CELLS,
    TILE_CELLS,
    cluster_tiles,
    thin_batches,
)
from trackframe.operators.graphs import connected_components
from trackframe.operators.hulls import aggregate_hulls
from trackframe.operators.joins import balanced_join
from trackframe.operators.numbering import number_rows
from trackframe.settings import DEFAULTS
from trackframe.sources.scratch import materialize
from trackframe.tuning import fits_task

NOISE = -1


def dbscan(
    points: DataFrame,
    eps: float | str = DEFAULTS.cluster_dist_m,
    min_samples: int = DEFAULTS.cluster_min_days,
    by: Sequence[str] = (),
    order: Sequence[str] = ("ind", "shifted_ts"),
) -> DataFrame:
    """Add each point's cluster label ``c`` and ``core`` flag, clustering each ``by`` group separately.

    A core point has at least ``min_samples`` points within ``eps`` metres, including itself; ``eps`` may name a column
    in ``by``. Clusters are numbered from 0 in the ``order`` of their first core points, which must be unique. A
    non-core point gets the lowest label among its core neighbours, or ``NOISE``. ``points`` is read twice.
    """
    gridded = derive(
        points,
        _eps=number_or_column(eps),
        _col=f"floor(x / (_eps * {double(CELL_SIDE)}))",
        _row=f"floor(y / (_eps * {double(CELL_SIDE)}))",
    )
    tile_clusters = materialize(
        _cluster_by_tile(gridded.filter("x IS NOT NULL"), by, order, min_samples)
    )
    cell_labels = materialize(_label_cells(tile_clusters, by))
    return derive(
        balanced_join(
            gridded, cell_labels, [*by, "_col", "_row"], "left", spread_by=order
        ),
        __borders="filter(_loose, p -> p.x = x AND p.y = y).c",
        __core="_loose IS NOT NULL AND size(__borders) = 0",
        c=f"if(__core, _core_c, nvl(array_min(__borders), {NOISE}))",
        core="__core",
    ).drop("_eps", "_col", "_row", "_core_c", "_loose")


def dbscan_by(
    points: DataFrame,
    eps: float | str = DEFAULTS.cluster_dist_m,
    min_samples: int = DEFAULTS.cluster_min_days,
    by: Sequence[str] = ("ind",),
    time_column: str = "shifted_ts",
) -> DataFrame:
    """Cluster each individual's points separately, numbering the clusters chronologically."""
    return dbscan(points, eps, min_samples, by, order=[time_column])


def _cluster_by_tile(
    gridded: DataFrame, by: Sequence[str], order: Sequence[str], min_samples: int
) -> DataFrame:
    """Return one row per cell with core points and one per non-core point, with its tile-local cluster ID."""
    selected = gridded.selectExpr(*by, *order, "x", "y", "_eps", "_col", "_row")
    tiled = selected.mapInArrow(
        partial(
            thin_batches, keys=list(by), order=list(order), min_samples=min_samples
        ),
        selected.schema,
    )
    for axis in ("col", "row"):
        first_tile, last_tile = (
            f"floor((_{axis} + {offset}) / {TILE_CELLS})" for offset in (-HALO, HALO)
        )
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS _tile_{axis}"
        )
    tile_keys = [*by, "_tile_col", "_tile_row"]
    schema = (
        StructType(list(tiled.schema))
        .add("core", "boolean")
        .add("_anchor_col", "long")
        .add("_anchor_row", "long")
    )
    clustered = (
        tiled.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(
            partial(
                cluster_tiles,
                tile_keys=tile_keys,
                order=list(order),
                min_samples=min_samples,
            ),
            schema,
        )
    )
    # The inset is the distance from the tile edge in cells: 0 and up inside the tile, -1 and down outside it.
    with_inset = derive(
        clustered,
        __col=f"_col - _tile_col * {TILE_CELLS}",
        __row=f"_row - _tile_row * {TILE_CELLS}",
        inset=f"least(__col, __row, {TILE_CELLS - 1} - __col, {TILE_CELLS - 1} - __row)",
    )
    return with_inset.filter(
        f"inset >= if(core, {-NEIGHBOUR_RADIUS_CELLS}, 0)"
    ).selectExpr(
        *by,
        *("_col", "_row", "x", "y", "core", "inset"),
        f"struct({comma_join(order)}) AS first_point",
        f"if(_anchor_col IS NULL, NULL, {_cell_name(by, '_anchor_col', '_anchor_row')}) AS node",
    )


def _cell_name(by: Sequence[str], col: str, row: str) -> str:
    return (
        f"to_json(array({comma_join(f'string({part})' for part in (*by, col, row))}))"
    )


def _label_cells(tile_clusters: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge and number clusters across tiles, returning each cell's core label and non-core point labels."""
    edges = tile_clusters.filter(
        f"core AND inset < {NEIGHBOUR_RADIUS_CELLS}"
    ).selectExpr(f"{_cell_name(by, '_col', '_row')} AS src", "node AS dst")
    members = derive(
        tile_clusters.filter("inset >= 0").join(
            connected_components(edges), "node", "left"
        ),
        cluster="nvl(component, node)",
    )
    numbered = (
        _number_in_one_window(members, by)
        if by and fits_task(tile_clusters)
        else _number_clusters(members, by)
    )
    label_exprs = aliased_exprs(
        _core_c="max(if(core, c, NULL))",
        _loose="collect_list(if(core, NULL, struct(x, y, c)))",
    )
    return numbered.groupBy(*by, "_col", "_row").agg(*label_exprs)


def _number_clusters(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cluster label ``c`` (null for noise). Only one row per cluster is sorted."""
    members = materialize(members)
    clusters = (
        members.filter("core")
        .groupBy(*by, "cluster")
        .agg(*aliased_exprs(begins="min(first_point)"))
    )
    if by:
        labels = derive(
            clusters,
            c=f"row_number() OVER (PARTITION BY {comma_join(by)} ORDER BY begins) - 1",
        )
    else:
        labels = number_rows(clusters, "begins", "c")
    return balanced_join(
        members,
        labels.select("cluster", "c"),
        ["cluster"],
        "left",
        spread_by=["_col", "_row"],
    )


def _number_in_one_window(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number clusters like :func:`_number_clusters` with a single shuffle, for groups known to be small."""
    with_start = derive(
        members,
        begins=f"min(if(core, first_point, NULL)) OVER (PARTITION BY {comma_join(by)}, cluster)",
    )
    rank_expr = (
        f"dense_rank() OVER (PARTITION BY {comma_join(by)} ORDER BY begins NULLS LAST)"
    )
    return derive(with_start, c=f"if(cluster IS NULL, NULL, {rank_expr} - 1)")


def _members(
    labelled: DataFrame, time_column: str, columns: Sequence[str]
) -> DataFrame:
    return labelled.filter(f"c != {NOISE}").selectExpr(
        *dict.fromkeys(columns), "c", "core", f"{utc_date(time_column)} AS day"
    )


def _sizes(by: Sequence[str]) -> dict[str, str]:
    count_exprs = {
        "npoints": "count(*)",
        "ndays": "bigint(size(collect_set(day)))",
        "ncore": "count_if(core)",
    }
    return (
        count_exprs
        if "ind" in by
        else count_exprs | {"n_individuals": "count(DISTINCT ind)"}
    )


def summarise_clusters(
    labelled: DataFrame,
    min_days: int = DEFAULTS.cluster_min_days,
    min_core_points: int = DEFAULTS.cluster_min_core_points,
    by: Sequence[str] = ("ind",),
    time_column: str = "shifted_ts",
) -> DataFrame:
    """Count points, dates and core points per cluster, keeping those that meet ``min_days`` and ``min_core_points``."""
    clusters = (
        _members(labelled, time_column, [*by, "ind"])
        .groupBy(*by, "c")
        .agg(*aliased_exprs(**_sizes(by)))
    )
    return clusters.filter(f"ndays >= {min_days} AND ncore >= {min_core_points}")


def cluster_areas(
    labelled: DataFrame,
    min_days: int = DEFAULTS.cluster_min_days,
    min_core_points: int = DEFAULTS.cluster_min_core_points,
    by: Sequence[str] = ("ind",),
    time_column: str = "shifted_ts",
) -> DataFrame:
    """Return the clusters that :func:`summarise_clusters` keeps, with the convex ``hull`` of their core points."""
    clusters = aggregate_hulls(
        _members(labelled, time_column, [*by, "ind", "x", "y"]),
        [*by, "c"],
        {"hull": "core"},
        **_sizes(by),
    )
    valid_clusters = clusters.filter(
        f"ndays >= {min_days} AND ncore >= {min_core_points}"
    )
    return valid_clusters.selectExpr(
        "* EXCEPT (ncore, hull)", f"{area('hull')} AS area_m2", "hull"
    )
