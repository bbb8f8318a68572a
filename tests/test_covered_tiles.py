"""A home range is compared with habitat edges only in tiles that its boundary crosses."""

from unittest import mock

import pyarrow as pa
import pytest

from tests.rows import ring, square
from trackframe.kernels import cover

RING_ARROW_TYPE = pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))


def test_skips_edge_checks_for_hulls_containing_or_disjoint_from_tile():
    habitat_rings = pa.array(
        [square(110, 110, 40), square(130, 130, 40)], RING_ARROW_TYPE
    )
    union_edges = cover.union_sides(
        pa.table(
            {
                "tile_x": [1, 1],
                "tile_y": [1, 1],
                "habitat": ["w", "w"],
                "ring": habitat_rings,
            }
        ),
        100,
    )
    hulls = {
        "holds": square(0, 0, 300),
        "misses": ring((0, 0), (190, 0), (0, 190)),
        "cuts": square(0, 0, 140),
    }
    home_ranges = pa.table(
        {"ind": list(hulls), "hull": pa.array(hulls.values(), RING_ARROW_TYPE)}
        | dict.fromkeys(["life_year", "tile_x", "tile_y"], [1] * 3)
    )
    with mock.patch.object(
        cover, "_side_by_side", side_effect=cover._side_by_side
    ) as pairing_spy:
        covered = cover.covered_areas(home_ranges, union_edges, 100).to_pydict()
    assert dict(zip(covered["ind"], covered["covered_m2"])) == pytest.approx(
        {"holds": 2800, "cuts": 900}
    )
    assert len(pairing_spy.call_args.args[0]) == 2
