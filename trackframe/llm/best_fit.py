"""Best-fit decreasing bin packing for a whole corpus, planned from a histogram of piece lengths.

Windows with the same remaining capacity are interchangeable, as are pieces of the same length. The plan therefore
assigns them in runs, and its size depends only on the window capacity, not on the number of pieces.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """An assignment of equal-length pieces, starting at ``first_rank``, to consecutive windows.

    Each window receives ``per_window`` pieces, starting at token offset ``used``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_window: int
    per_window: int
    used: int


class OpenWindows:
    """A segment tree of windows by remaining capacity. Each node stores the maximum over the windows in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._windows[free_space].append(windows)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run of best-fit windows for ``length`` and return ``(free_space, windows)``, or None if none fit."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        windows = self._windows[free_space].pop()
        self._update(free_space)
        return free_space, windows

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[PlacementRun]:
    """Assign ``counts[length]`` pieces, longest first, to the best-fit open window, opening new windows as needed."""
    open_windows, n_windows = OpenWindows(capacity), 0
    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while n_remaining := count - rank:
            if best_fit := open_windows.take_tightest(length):
                free_space, windows = best_fit
            else:
                free_space = capacity
                windows = range(
                    n_windows, n_windows + max(n_remaining // (capacity // length), 1)
                )
                n_windows = windows.stop
            # A window remains the best fit until it has no space for another piece of this length.
            per_window = min(free_space // length, n_remaining)
            assigned = windows[: n_remaining // per_window]
            unassigned = windows[n_remaining // per_window :]
            yield PlacementRun(
                length,
                rank,
                len(assigned) * per_window,
                assigned.start,
                per_window,
                capacity - free_space,
            )
            open_windows.add(free_space - per_window * length, assigned)
            open_windows.add(free_space, unassigned)
            rank += len(assigned) * per_window
