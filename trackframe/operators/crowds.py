"""Fixed-radius neighbour counts that avoid an all-pairs comparison in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.kernels.neighbours import search_neighbours
from trackframe.operators.joins import find_hot_keys
from trackframe.tuning import fits_task

TILE_RADII = 16


def count_neighbours(
    points: DataFrame, radius: float, by: Sequence[str], label_col: str = "ind"
) -> DataFrame:
    """Count each located point's neighbours within ``radius`` as ``n_near``, adding ``nearest`` and ``nearest_m``.

    Points are compared only within the same ``by`` group, where the string column ``label_col`` must be unique. Each
    map tile is searched together with a buffer of ``radius`` around it. Hot tiles are salted, and each pair of salt
    buckets is searched as a separate group.
    """
    tile_size = double(TILE_RADII * radius)
    margin = double(radius * 1.000001)
    tile_keys = [*by, "tile_x", "tile_y"]
    tiled = points.filter("x IS NOT NULL").selectExpr(
        *by, f"{label_col} AS label", "x", "y"
    )
    for axis in "xy":
        tile_range = f"sequence(floor(({axis} - {margin}) / {tile_size}), floor(({axis} + {margin}) / {tile_size}))"
        tiled = tiled.selectExpr("*", f"explode({tile_range}) AS tile_{axis}")

    hot_tiles = (
        None
        if fits_task(points)
        else find_hot_keys(tiled, tile_keys, n_shares="_shares")
    )
    with_bucket_counts = (
        derive(tiled, n_shares="1L")
        if hot_tiles is None
        else tiled.join(hot_tiles, tile_keys, "left").fillna(1, ["n_shares"])
    )
    salted = derive(
        with_bucket_counts,
        own="pmod(xxhash64(label), n_shares)",
        other="explode(sequence(0L, n_shares - 1))",
    )
    with_roles = salted.selectExpr(
        "*",
        "stack(2, true, own, other, false, other, own) AS (resides, resident_share, probe_share)",
    )
    in_own_tile = f"floor(x / {tile_size}) = tile_x AND floor(y / {tile_size}) = tile_y"
    point_lists = aliased_exprs(
        residents="sort_array(collect_list(if(resides, struct(label, x, y), NULL)))",
        probes=f"collect_list(if(NOT resides AND {in_own_tile}, struct(label, x, y), NULL))",
    )
    search_udf = arrow_udf(
        lambda candidates, probes: search_neighbours(candidates, probes, radius),
        "array<struct<label: string, n: bigint, nearest: string, nearest_m: double>>",
    )
    return (
        with_roles.groupBy(*tile_keys, "resident_share", "probe_share")
        .agg(*point_lists)
        .filter("size(residents) > 0 AND size(probes) > 0")
        .select(*by, inline(search_udf("residents", "probes")))
        .groupBy(*by, "label")
        .agg(
            *aliased_exprs(
                n_near="sum(n) - 1",
                best="min(if(nearest IS NULL, NULL, struct(nearest_m, nearest)))",
            )
        )
        .selectExpr(
            *by, f"label AS {label_col}", "n_near", "best.nearest", "best.nearest_m"
        )
    )
