"""Brute-force reference implementations of the geometric algorithms."""

import math
from itertools import combinations

import numpy as np

Point = tuple[float, float]


def turn(a: Point, b: Point, c: Point) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def segment_distance(point: Point, start: Point, end: Point) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (
        dx * dx + dy * dy or 1
    )
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def sides(polygon: list[Point]) -> list[tuple[Point, Point]]:
    return list(zip(polygon, polygon[1:] + polygon[:1], strict=True))


def hull(points: list[Point]) -> list[Point]:
    """Compute the convex hull by following edges for which every other point is to the left or collinear."""
    unique_points = sorted(set(points))
    vertices = unique_points[:1]
    while len(unique_points) > 1:
        current = vertices[-1]
        candidates = [
            end
            for end in unique_points
            if end != current and all(turn(current, end, p) >= 0 for p in unique_points)
        ]
        end = max(candidates, key=lambda end: math.dist(vertices[-1], end))
        if end == vertices[0]:
            break
        vertices.append(end)
    return vertices


def min_rectangle_diagonal(points: list[Point]) -> float:
    boxes = []
    for start, end in sides(hull(points)):
        angle = math.atan2(end[1] - start[1], end[0] - start[0])
        rotation = [
            [math.cos(angle), -math.sin(angle)],
            [math.sin(angle), math.cos(angle)],
        ]
        boxes.append(np.ptp(np.subtract(points, start) @ rotation, axis=0))
    min_area = min(a * b for a, b in boxes)
    return min(
        math.hypot(a, b) for a, b in boxes if a * b <= min_area * (1 + 1e-9) + 1e-6
    )


def intersection_area(polygon_a: list[Point], polygon_b: list[Point]) -> float:
    """Compute the intersection area of two convex polygons from their edge intersections and contained vertices."""
    vertices = [
        point
        for polygon, other in ((polygon_a, polygon_b), (polygon_b, polygon_a))
        for point in polygon
        if all(turn(*edge, point) >= 0 for edge in sides(other))
    ]
    for a, b in sides(polygon_a):
        for c, d in sides(polygon_b):
            if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
                fraction = turn(c, d, a) / (turn(c, d, a) - turn(c, d, b))
                vertices.append(
                    (a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))
                )
    if not vertices:
        return 0.0
    centre = np.mean(vertices, axis=0)
    vertices.sort(
        key=lambda point: math.atan2(point[1] - centre[1], point[0] - centre[0])
    )
    return sum(turn(centre, *edge) for edge in sides(vertices)) / 2


def dbscan(
    points: np.ndarray, eps: float, min_samples: int
) -> tuple[list[int], list[bool]]:
    """Return cluster labels and core-point flags. Clusters are numbered in input order."""
    neighbours = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= eps**2
    is_core = neighbours.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            members = neighbours[seed]
            while (
                (expanded := neighbours[members & is_core].any(axis=0)) != members
            ).any():
                members = expanded
            labels[members & (labels < 0)] = labels.max() + 1
    return labels.tolist(), is_core.tolist()


def simplify_path(points: list[Point], tolerance: float) -> list[int]:
    kept_indices = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        first, last = segments.pop()
        distances = [
            segment_distance(points[i], points[first], points[last])
            for i in range(first + 1, last)
        ]
        if distances and max(distances) > tolerance:
            farthest = first + 1 + int(np.argmax(distances))
            kept_indices.add(farthest)
            segments += [(first, farthest), (farthest, last)]
    return sorted(kept_indices)


def page_rank(n_nodes: int, weights: dict[tuple[int, int], int]) -> np.ndarray:
    transitions = np.zeros((n_nodes, n_nodes))
    for edge, weight in weights.items():
        transitions[edge] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions.T, np.full(n_nodes, 0.15 / n_nodes)
    )


def diameter(points: list[Point]) -> float:
    return max((math.dist(*pair) for pair in combinations(points, 2)), default=0.0)
