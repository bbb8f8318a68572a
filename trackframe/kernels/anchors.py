"""Group each day's fixes by anchor. Each anchor depends on the previous one, so the scan is vectorised across days."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import (
    BUFFER_ROWS,
    buffer_batches,
    group_codes,
    run_starts,
)

# Each iteration scans about this many fixes, so the lookahead grows as fewer segments remain active.
_FIXES_PER_ITERATION = 4096
_MAX_LOOKAHEAD = 256


def mark_anchors(
    batches: Iterable[pa.RecordBatch], radius: float, rows: int = BUFFER_ROWS
) -> Iterator[pa.RecordBatch]:
    """Add each fix's ``anchor`` time. Input must be sorted by ``ind``, ``micros`` and include ``day``, ``x``, ``y``."""
    last_anchor: list[pa.Table] = []
    for chunk in buffer_batches(batches, rows):
        fixes = pa.concat_tables([*last_anchor, chunk])
        is_day_start = run_starts(group_codes(fixes, ["ind", "day"]))
        is_anchor = _anchors(
            fixes["x"].to_numpy(), fixes["y"].to_numpy(), is_day_start, radius
        )
        anchor_idx = np.flatnonzero(is_anchor)[np.cumsum(is_anchor) - 1]
        yield from fixes.append_column(
            "anchor", fixes["micros"].take(anchor_idx)
        ).slice(len(last_anchor)).to_batches()
        last_anchor = [fixes.take(anchor_idx[-1:])]


def _anchors(
    x: np.ndarray, y: np.ndarray, is_day_start: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of anchors: each day's first fix and every fix more than ``radius`` from the previous anchor.

    A step longer than twice the radius always starts a new anchor, which splits days into shorter segments.
    """
    is_anchor = is_day_start | np.append(
        True, np.hypot(np.diff(x), np.diff(y)) > 2.001 * radius
    )
    anchor_idx = np.flatnonzero(is_anchor)
    cursor = anchor_idx + 1
    last_idx = np.append(anchor_idx[1:], len(x)) - 1
    while len(active := np.flatnonzero(cursor <= last_idx)):
        anchor_idx = anchor_idx[active]
        cursor = cursor[active]
        last_idx = last_idx[active]
        lookahead = min(_FIXES_PER_ITERATION // len(cursor) + 1, _MAX_LOOKAHEAD)
        window = np.minimum(cursor[:, None] + np.arange(lookahead), last_idx[:, None])
        is_outside = (
            np.sqrt(
                (x[window] - x[anchor_idx, None]) ** 2
                + (y[window] - y[anchor_idx, None]) ** 2
            )
            > radius
        )
        has_new_anchor = is_outside.any(axis=1)
        anchor_idx = np.where(
            has_new_anchor, cursor + is_outside.argmax(axis=1), anchor_idx
        )
        cursor, is_anchor[anchor_idx] = (
            np.where(has_new_anchor, anchor_idx + 1, cursor + lookahead),
            True,
        )
    return is_anchor
