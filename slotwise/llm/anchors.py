"""Meeting points for equal windows: where to look for repeats without comparing everything.

Each window of a fixed length chooses the position of its smallest short run (by hash) as its
anchor. Equal windows choose the same place, so all windows that could be equal meet under the
hash of that run. Neighbouring windows mostly share an anchor; one row stands for all of them.
"""

from __future__ import annotations

import numpy as np


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1 : n])


def anchors(runs: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows by anchor.

    ``runs`` has the hash of the short run at every position, ``starts`` the positions at which a
    window lies within one text, ``width`` the runs in a window. Returns each anchor's position
    and its first and last window. The leftmost of equal runs counts.
    """
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    low = np.uint64(32)
    ranked = (runs >> low << low) | np.arange(len(runs), dtype=np.uint64)
    chosen = (sliding_least(ranked, width)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1))))
    last = np.concatenate((new[1:], [len(starts)])) - 1
    return chosen[new], starts[new], starts[last]
