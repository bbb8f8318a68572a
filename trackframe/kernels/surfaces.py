"""Kernel density estimation per map tile. Distances are in standard deviations of the kernel."""

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import pack_lists, unpack_points

TILE_SIDE = 16.0
PIXEL_SIZE = 0.25

# Only 0.004% of a kernel's mass lies outside this radius.
KERNEL_RADIUS = 4.5

# Density is binned into log-spaced levels. Densities below 1/1000 of one kernel's peak hold at most 1% of the mass.
LEVEL_STEP = 0.125
MIN_DENSITY = 1e-3


def density_levels(tiles: pa.Array) -> pa.Array:
    """Compute the ``area`` and ``mass`` per density ``level``, given points relative to each tile's corner."""
    starts, sizes, x, y = unpack_points(tiles)
    pixel_centres = np.arange(PIXEL_SIZE / 2, TILE_SIDE, PIXEL_SIZE)
    levels, areas, masses = [], [], []
    for start, end in zip(starts, starts + sizes, strict=True):
        kernel_x, kernel_y = (
            np.exp(-0.5 * (coords[start:end, None] - pixel_centres) ** 2)
            for coords in (x, y)
        )
        density = kernel_x.T @ kernel_y
        density = density[density > MIN_DENSITY]
        level = (np.log(density / MIN_DENSITY) / LEVEL_STEP).astype(np.int64)
        counts = np.bincount(level)
        levels.append(np.flatnonzero(counts))
        areas.append(counts[counts > 0] * PIXEL_SIZE**2)
        masses.append(
            np.bincount(level, density)[counts > 0] * PIXEL_SIZE**2 / (2 * np.pi)
        )
    columns = [np.concatenate(parts) for parts in (levels, areas, masses)]
    return pack_lists(
        np.array([len(part) for part in levels]),
        pa.StructArray.from_arrays(columns, ["level", "area", "mass"]),
    )
