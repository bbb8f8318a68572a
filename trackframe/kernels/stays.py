"""Kalman filter kernels that estimate a position, modelled as a random walk, from the other fixes of a stay.

Evidence is the filter state in information form: a precision and the precision-weighted ``x`` and ``y``. Adding a
homogeneous coordinate makes each filter step a 4x4 matrix, so a block of fixes reduces to a single transfer matrix
and long tracks can be filtered block by block.
"""

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import expand_ranges, pack_lists

UNINFORMATIVE_PRIOR = (0.0, 0.0, 0.0, 1.0)


def block_effects(blocks: pa.Array) -> pa.Array:
    """Return the transfer matrix of each block of fixes, which maps its incoming state to its outgoing state."""
    sizes = blocks.value_lengths().to_numpy()
    return _to_list_array(
        _prefix_products(_step_matrices(blocks), sizes)[np.cumsum(sizes) - 1]
    )


def evidence_at_blocks(tracks: pa.Array) -> pa.Array:
    """Return the incoming state of every block, given each track's list of consecutive :func:`block_effects`."""
    sizes = tracks.value_lengths().to_numpy()
    matrices = tracks.flatten().flatten().to_numpy().reshape(-1, 4, 4)
    return pack_lists(
        sizes,
        _to_list_array(
            _incoming_states(
                matrices.copy(), sizes, np.tile(UNINFORMATIVE_PRIOR, (len(sizes), 1))
            )
        ),
    )


def evidence_at_fixes(blocks: pa.Array, entering: pa.Array) -> pa.Array:
    """Return the incoming state of every fix, given each block's incoming state in ``entering``."""
    sizes = blocks.value_lengths().to_numpy()
    return pack_lists(
        sizes,
        _to_list_array(
            _incoming_states(
                _step_matrices(blocks),
                sizes,
                entering.flatten().to_numpy().reshape(-1, 4),
            )
        ),
    )


def _step_matrices(blocks: pa.Array) -> np.ndarray:
    """Build the filter step matrix of each fix.

    A step applies the measurement ``x``, ``y`` with precision ``weight``, then adds ``drift`` as process noise. A null
    ``drift`` ends the stay and resets the state to the uninformative prior.
    """
    weight, x, y, drift = (
        column.to_numpy(zero_copy_only=False) for column in blocks.flatten().flatten()
    )
    steps = np.tile(np.eye(4), (len(weight), 1, 1))
    steps[:, :3, 3] = np.column_stack([weight, weight * x, weight * y])
    steps[:, 3] += drift[:, None] * steps[:, 0]
    steps[np.isnan(drift)] = np.diag(UNINFORMATIVE_PRIOR)
    return steps


def _prefix_products(matrices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each segment's prefix products in place, up to a scale factor, by recursive doubling."""
    positions = expand_ranges(np.zeros_like(sizes), sizes)[1]
    stride = 1
    # A product that includes a reset does not depend on earlier matrices, so it is already final.
    while len(
        active := np.flatnonzero(
            (positions >= stride) & (matrices[:, 0, 0] + matrices[:, 3, 0] > 0)
        )
    ):
        products = matrices[active] @ matrices[active - stride]
        matrices[active] = products / products[:, 3:, 3:]
        stride *= 2
    return matrices


def _incoming_states(
    matrices: np.ndarray, sizes: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    outgoing = np.einsum(
        "nij,nj->ni",
        _prefix_products(matrices, sizes),
        np.repeat(initial_states, sizes, axis=0),
    )
    incoming = np.roll(outgoing / outgoing[:, 3:], 1, axis=0)
    incoming[np.cumsum(sizes) - sizes] = initial_states
    return incoming


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pack_lists(np.full(len(rows), rows[0].size), pa.array(rows.ravel()))
