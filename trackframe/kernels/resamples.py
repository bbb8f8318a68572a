"""Bootstrap resampling of values that are partitioned into blocks."""

import numpy as np
import pyarrow as pa


def resampled_sums(blocks: pa.StructArray, n_resamples: int) -> pa.Array:
    """Return, for each block, the partial sum that each resample of its group draws from the block's ``values``.

    A block is a slice at offset ``start`` of a group of ``total`` values. All blocks of a group share a ``seed``.
    """
    sums = []
    for block in blocks:
        values, start, total = (
            block["values"].values.to_numpy(),
            block["start"].as_py(),
            block["total"].as_py(),
        )
        seed = block["seed"].as_py() % 2**64
        n_below_start, n_below_end = (
            draws_below(pos, total, seed, n_resamples)
            for pos in (start, start + len(values))
        )
        resample_ids = np.repeat(np.arange(n_resamples), n_below_end - n_below_start)
        samples = np.random.default_rng([seed, start, start]).choice(
            values, len(resample_ids)
        )
        sums.append(np.bincount(resample_ids, samples, n_resamples))
    return pa.array(sums, pa.list_(pa.float64()))


def draws_below(position: int, total: int, seed: int, n_resamples: int) -> np.ndarray:
    """Count how many of each resample's ``total`` draws fall in the first ``position`` of ``total`` values.

    The draws of a range are split between its halves by a binomial sample seeded with the range's bounds, so blocks
    that are processed independently still reproduce the same multinomial sample.
    """
    low = 0
    high = total
    n_below = np.zeros(n_resamples, np.int64)
    n_in_range = np.full(n_resamples, total)
    while low < position < high:
        middle = (low + high) // 2
        n_left = np.random.default_rng([seed, low, high]).binomial(
            n_in_range, (middle - low) / (high - low)
        )
        if position < middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_below = n_below + n_left
            n_in_range = n_in_range - n_left
    return n_below + n_in_range if position == high else n_below
