"""Planar geometry for points and rings.

A ring is an implicitly closed ``array<struct<x, y>>``: one vertex represents a point and two a line segment.
Predicates operate on a ring's :func:`edges`, which callers compute once and reuse.
"""

from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double

RING_TYPE = "array<struct<x:double,y:double>>"

# Rings below this area, in square metres, are degenerate and have no meaningful centroid.
MIN_AREA_M2 = 1e-6


def length(dx: str, dy: str) -> str:
    """Return the Euclidean length of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance_to(point: str) -> str:
    """Return the distance in metres from the row's ``x``, ``y`` columns to a point struct."""
    return length(f"x - {point}.x", f"y - {point}.y")


def distance_between(first: str, second: str) -> str:
    """Return the distance in metres between two structs with ``x`` and ``y`` fields."""
    return length(f"{first}.x - {second}.x", f"{first}.y - {second}.y")


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def is_valid_ring(ring: str) -> str:
    """Check that a ring has at least one vertex and only finite coordinates."""
    return f"coalesce(size({ring}) > 0 AND forall({ring}, v -> {is_finite('v.x')} AND {is_finite('v.y')}), false)"


def bounds(ring: str) -> str:
    """Return a ring's bounding box as ``struct<west, south, east, north>``."""
    return f"""struct(array_min({ring}.x) AS west, array_min({ring}.y) AS south,
                      array_max({ring}.x) AS east, array_max({ring}.y) AS north)"""


def distance_to_box(box: str, x: str, y: str) -> str:
    """Return the distance in metres from a point to the nearest point of a bounding box."""
    return length(
        f"greatest({box}.west - {x}, {x} - {box}.east, 0)",
        f"greatest({box}.south - {y}, {y} - {box}.north, 0)",
    )


def total(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (so_far, item) -> so_far + item)"


def _map_edges(ring: str, expr: str) -> str:
    """Map ``expr`` over a ring's edges, with ``p`` bound to the start vertex and ``q`` to the end vertex."""
    return f"zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)), (p, q) -> {expr})"


def _cross_product(origin: str, first: str, second: str) -> str:
    """Return twice the signed area of a triangle, positive for counter-clockwise vertices."""
    return f"""(({first}.x - {origin}.x) * ({second}.y - {origin}.y)
                - ({first}.y - {origin}.y) * ({second}.x - {origin}.x))"""


def edges(ring: str) -> str:
    """Return a ring's edges as ``array<struct<x1, y1, x2, y2>>``, each oriented so that ``y1 <= y2``."""
    return _map_edges(
        ring,
        """if(p.y <= q.y, struct(p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2),
                          struct(q.x AS x1, q.y AS y1, p.x AS x2, p.y AS y2))""",
    )


def holds(ring_edges: str, x: str, y: str, unrolled: int = 0) -> str:
    """Check whether a point lies on or inside a ring's :func:`edges`, using the even-odd point-in-polygon test.

    Casts a ray to the east and counts edge crossings. An edge through the point yields null, which propagates
    through the count. The cross product is exactly 0 at both endpoints of an edge, so vertices always match.

    Spark interprets higher-order array functions, so the first ``unrolled`` edges are inlined to use codegen.
    """

    def crosses(e: str) -> str:
        cross = (
            f"({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1)"
        )
        is_west = f"get(array(false, NULL, true), int(sign({cross})) + 1)"
        return f"""CASE WHEN {y} < {e}.y1 OR {y} > {e}.y2 OR {x} > {e}.x1 AND {x} > {e}.x2 THEN 0
                        ELSE int({x} < {e}.x1 AND {x} < {e}.x2 OR {is_west}) & int({y} < {e}.y2) END"""

    remaining_edges = (
        f"slice({ring_edges}, {unrolled + 1}, size({ring_edges}))"
        if unrolled
        else ring_edges
    )
    parity = (
        f"aggregate({remaining_edges}, 0, (crossed, e) -> crossed ^ {crosses('e')})"
    )
    for index in reversed(range(unrolled)):
        parity = f"{crosses(f'get({ring_edges}, {index})')} ^ if(size({ring_edges}) > {index + 1}, {parity}, 0)"
    return f"coalesce(({parity}) = 1, true)"


def distance_to_edges(ring_edges: str, x: str, y: str) -> str:
    """Return the distance in metres from a point to the nearest of a ring's :func:`edges`."""
    ex = "(e.x2 - e.x1)"
    ey = "(e.y2 - e.y1)"
    px = f"({x} - e.x1)"
    py = f"({y} - e.y1)"
    edge_distance = f"""CASE
        WHEN {ex} * {px} + {ey} * {py} <= 0 THEN {length(px, py)}
        WHEN {ex} * {px} + {ey} * {py} >= {ex} * {ex} + {ey} * {ey} THEN {length(f"{x} - e.x2", f"{y} - e.y2")}
        ELSE abs({ex} * {py} - {ey} * {px}) / {length(ex, ey)} END"""
    return f"array_min(transform({ring_edges}, e -> {edge_distance}))"


def distance_to_ring(ring_edges: str, x: str, y: str) -> str:
    """Return the distance in metres from a point to a ring's :func:`edges`, or 0 if the ring contains the point."""
    return f"if({holds(ring_edges, x, y)}, 0D, {distance_to_edges(ring_edges, x, y)})"


def signed_area(ring: str) -> str:
    """Compute the signed shoelace area, relative to the first vertex to preserve precision with large coordinates."""
    return f"({total(_map_edges(ring, _cross_product(f'{ring}[0]', 'p', 'q')))} / 2)"


def area(ring: str) -> str:
    """Return the area of a ring, regardless of winding order."""
    return f"abs({signed_area(ring)})"


def path_length(path: str) -> str:
    """Return the length of an open polyline with at least one vertex."""
    starts, ends = (
        f"slice({path}, {start_index}, size({path}) - 1)" for start_index in (1, 2)
    )
    return total(f"zip_with({starts}, {ends}, (p, q) -> {distance_between('p', 'q')})")


def intersection(ring: str, clip_ring: str) -> str:
    """Clip a ring to a convex, counter-clockwise ring (Sutherland and Hodgman, 1974)."""
    side_p = _cross_product("cut.a", "cut.b", "p")
    side_q = _cross_product("cut.a", "cut.b", "q")
    fraction = f"({side_p} / ({side_p} - {side_q}))"
    crossing = f"struct(p.x + (q.x - p.x) * {fraction} AS x, p.y + (q.y - p.y) * {fraction} AS y)"
    vertices = f"concat(if({side_p} >= 0, array(p), array()), if({side_p} * {side_q} < 0, array({crossing}), array()))"
    clip_edges = _map_edges(clip_ring, "struct(p AS a, q AS b)")
    return f"aggregate({clip_edges}, {ring}, (rest, cut) -> flatten({_map_edges('rest', vertices)}))"


def with_centroid(areas: DataFrame, ring: str = "hull") -> DataFrame:
    """Add ``area_m2`` and the centroid ``x``, ``y``; all are null for an invalid ring.

    Degenerate rings, such as points and line segments, fall back to the centre of the bounding box.
    """

    def build_centroid_expr(axis: str) -> str:
        origin = f"__ring[0].{axis}"
        moments = _map_edges(
            "__ring",
            f"((p.{axis} - {origin}) + (q.{axis} - {origin})) * {_cross_product('__ring[0]', 'p', 'q')}",
        )
        midpoint = f"(array_min(__ring.{axis}) + array_max(__ring.{axis})) / 2"
        return f"if(__flat, {midpoint}, {origin} + {total(moments)} / (6 * __area))"

    return derive(
        areas,
        __ring=f"if({is_valid_ring(ring)}, {ring}, NULL)",
        __area=signed_area("__ring"),
        __flat=f"abs(__area) < {double(MIN_AREA_M2)}",
        area_m2="if(__flat, 0D, abs(__area))",
        x=build_centroid_expr("x"),
        y=build_centroid_expr("y"),
    )
