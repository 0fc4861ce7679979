"""Best-fit decreasing bin packing, computed from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are windows with equal free space. The algorithm
therefore processes both in runs, so its time and memory depend only on the window capacity, not on
the number of chunks. The result is the same as placing the chunks one at a time.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """Chunks of one length with ranks in [``low``, ``high``), placed in consecutive windows.

    Each window holds ``per_window`` of these chunks, starting at ``first_offset``.
    """

    length: int
    low: int
    high: int
    first_window: int
    per_window: int
    first_offset: int


class WindowCapacityIndex:
    """Ranges of windows indexed by free space, using a segment tree (Ding et al., 2024).

    Leaf r holds r if some window has exactly that much free space, and 0 otherwise. Each internal
    node holds the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._waiting: defaultdict[int, deque[range]] = defaultdict(deque)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space of any window that fits ``length``, or None."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def add(self, free_space: int, windows: range) -> None:
        """Append windows to the queue for ``free_space``. Full windows are not tracked."""
        if free_space:
            self._waiting[free_space].append(windows)
            self._refresh(free_space)

    def take(self, free_space: int, max_windows: int) -> range:
        """Dequeue up to ``max_windows`` consecutive windows with ``free_space``, in FIFO order."""
        windows = self._waiting[free_space].popleft()
        if windows[max_windows:]:
            self._waiting[free_space].appendleft(windows[max_windows:])
        self._refresh(free_space)
        return windows[:max_windows]

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most[node] = free_space if self._waiting[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Place chunks longest first, each in the fullest window that fits it or else in a new one.

    ``counts`` maps each length from 1 to ``capacity`` to its number of chunks. Windows are numbered
    from 0 in the order they are opened.
    """
    open_windows = WindowCapacityIndex(capacity)
    n_windows = 0
    for length, count in sorted(counts.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            free_space = open_windows.tightest(length) or capacity
            # Adding a chunk makes a window an even tighter fit, so fill it until no more fit.
            per_window = min(free_space // length, remaining)
            if free_space < capacity:
                windows = open_windows.take(free_space, remaining // per_window)
            else:
                windows = range(n_windows, n_windows + remaining // per_window)
                n_windows = windows.stop
            high = placed + len(windows) * per_window
            yield PlacementRun(
                length, placed, high, windows.start, per_window, capacity - free_space
            )
            open_windows.add(free_space - per_window * length, windows)
            placed = high
