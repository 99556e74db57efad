"""Walking sorted partitions group by group inside a Python task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

COLUMNS_AT_ONCE = 4096


def key_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Column arrays of each run of rows with equal ``keys``.

    The partition must be sorted by the keys. A run may span several frames; only one
    run and one frame are held at a time.
    """
    held: list[dict[str, np.ndarray]] = []
    held_key = None

    def joined() -> dict[str, np.ndarray]:
        return held[0] if len(held) == 1 else {c: np.concatenate([part[c] for part in held]) for c in held[0]}

    for frame in frames:
        if frame.empty:
            continue
        columns = {c: frame[c].to_numpy() for c in frame.columns}
        changed = np.zeros(len(frame) - 1, dtype=bool)
        for k in keys:
            changed |= columns[k][1:] != columns[k][:-1]
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), len(frame)]
        for start, end in zip(bounds[:-1], bounds[1:]):
            key = tuple(columns[k][start] for k in keys)
            if held and key != held_key:
                yield joined()
                held = []
            held_key = key
            held.append({c: v[start:end] for c, v in columns.items()})
    if held:
        yield joined()


def link_labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that each row of a boolean link matrix reaches through links."""
    labels = ids.copy()
    rows, cols = np.nonzero(linked)
    while True:
        lower = labels.copy()
        np.minimum.at(lower, rows, labels[cols])
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def overlaps(sets: list[np.ndarray], others: list[np.ndarray] | None = None) -> np.ndarray:
    """The number of common members of every two sets of hashes, or of each of ``sets``
    with each of ``others``."""
    every = sets + (others or [])
    members, column, counts = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(every)), [len(s) for s in every])
    common = np.zeros((len(sets), len(others or sets)), dtype=np.float64)
    shared = counts > 1
    if others:  # members of one side only can't be common
        shared &= np.bincount(column[row < len(sets)], minlength=len(members)) % counts > 0
    if not shared.any():
        return common
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        present = np.zeros((len(every), COLUMNS_AT_ONCE), dtype=np.float32)
        present[row[low:high], column[low:high] - start] = 1
        common += present[: len(sets)] @ present[len(sets) if others else 0 :].T
    return common
