"""Convex hull aggregation and minimum-area bounding rectangles."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trackframe.functions.expressions import derive
from trackframe.functions.geometry import RING_TYPE
from trackframe.kernels.hulls import (
    convex_hulls,
    smallest_rectangles,
    unflag_inner_points,
)
from trackframe.operators.quantiles import Quantile, aggregate_groups


def aggregate_hulls(
    points: DataFrame,
    by: Sequence[str],
    hull_conditions: Mapping[str, str],
    /,
    *,
    large_groups: bool = False,
    **aggregates: str | Quantile,
) -> DataFrame:
    """Group points and compute ``aggregates``, plus the convex hull of the rows matching each of ``hull_conditions``.

    A hull runs counter-clockwise from its smallest ``(x, y)`` and has no duplicate or collinear vertices. For groups
    too large for one task, each partition prunes its interior points first and shuffles only boundary points. Only
    those groups pass through Python before the shuffle. Set ``large_groups`` to prune every group when all have
    hundreds of points; otherwise thousands of unpruned groups would reach the Python worker at once.
    """
    flag_cols = {name: f"_outlines_{name}" for name in hull_conditions}
    flagged = derive(
        points,
        **{
            flag_cols[name]: f"x IS NOT NULL AND ({condition}) IS TRUE"
            for name, condition in hull_conditions.items()
        },
    )
    unflag_interior = partial(
        unflag_inner_points, keys=list(by), flags=list(flag_cols.values())
    )
    hull_udf = arrow_udf(convex_hulls, RING_TYPE)
    point_lists = {
        name: f"collect_list(if({flag_col}, struct(x, y), NULL))"
        for name, flag_col in flag_cols.items()
    }

    def prune_interior_points(df: DataFrame) -> DataFrame:
        return df.mapInArrow(unflag_interior, df.schema)

    groups = aggregate_groups(
        flagged,
        by,
        aggregates | point_lists,
        prune_interior_points,
        thin_all=large_groups,
    )
    return groups.withColumns({name: hull_udf(name) for name in hull_conditions})


def min_area_rectangle(hull: str) -> Column:
    """Return the minimum-area rotated bounding rectangle of a hull, as ``struct<length_m, width_m, corners>``."""
    return arrow_udf(
        smallest_rectangles, f"length_m double, width_m double, corners {RING_TYPE}"
    )(hull)
