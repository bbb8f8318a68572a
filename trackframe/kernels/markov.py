"""Forward-backward smoothing for a two-state hidden Markov model with Gaussian emissions."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import pack_lists


class TwoStateModel(NamedTuple):
    """Model parameters. ``transitions[i][j]`` is the transition probability from state i to state j."""

    means: list[float]
    deviations: list[float]
    initial: list[float]
    transitions: list[list[float]]


def _prefix_products(matrices: np.ndarray, max_length: int) -> np.ndarray:
    """Compute prefix products of a 2 x 2 x n stack of matrices by recursive doubling, up to a scale factor.

    Each product includes at least the preceding ``max_length - 1`` matrices.
    """
    products, span = matrices.copy(), 1
    while span < max_length:
        products[:, :, span:] = np.einsum(
            "ijt,jkt->ikt", products[:, :, :-span], products[:, :, span:]
        )
        products /= products.sum(axis=(0, 1))
        span *= 2
    return products


def pairwise_posteriors(
    values: np.ndarray, restarts: np.ndarray, model: TwoStateModel
) -> np.ndarray:
    """Return the posterior probability ``[i, j, t]`` of state i at step t - 1 and j at step t, given the full sequence.

    Sequences are concatenated. At a restart the transition ignores the previous state, which keeps them independent.
    """
    means, stddevs, initial, transitions = (np.array(param) for param in model)
    log_lik = -0.5 * ((values - means[:, None]) / stddevs[:, None]) ** 2 - np.log(
        stddevs[:, None]
    )
    steps = np.where(
        restarts, initial[None, :, None], transitions[:, :, None]
    ) * np.exp(log_lik - log_lik.max(axis=0))
    max_length = np.diff(np.flatnonzero(np.append(restarts, True))).max()
    forward = _prefix_products(steps, max_length).sum(axis=0)
    backward = _prefix_products(steps.transpose(1, 0, 2)[:, :, ::-1], max_length).sum(
        axis=0
    )[:, ::-1]
    padding = np.ones((2, 1))
    joint = (
        np.hstack([padding, forward[:, :-1]])[:, None]
        * steps
        * np.hstack([backward[:, 1:], padding])[None]
    )
    return joint / joint.sum(axis=(0, 1))


def _flatten(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def expected_counts(
    batches: Iterable[pa.RecordBatch], model: TwoStateModel
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of ``values`` and ``restarts`` lists to one row of sufficient statistics per state."""
    for batch in batches:
        values = _flatten(batch["values"])
        restarts = _flatten(batch["restarts"])
        pair_probs = pairwise_posteriors(values, restarts, model)
        state_probs = pair_probs.sum(axis=0)
        transition_counts = pair_probs[:, :, ~restarts].sum(axis=2)
        yield pa.record_batch(
            {
                "state": [0, 1],
                "weight": state_probs.sum(axis=1),
                "total": state_probs @ values,
                "squares": state_probs @ values**2,
                "starts": state_probs[:, restarts].sum(axis=1),
                "to_first": transition_counts[:, 0],
                "to_second": transition_counts[:, 1],
            }
        )


def second_state_posteriors(
    values: pa.Array, restarts: pa.Array, model: TwoStateModel
) -> pa.Array:
    """Return the posterior probability of the second state at every step of each list of values."""
    posteriors = (
        pairwise_posteriors(_flatten(values), _flatten(restarts), model)
        .sum(axis=0)[1]
        .clip(0, 1)
    )
    return pack_lists(values.value_lengths().to_numpy(), pa.array(posteriors))
