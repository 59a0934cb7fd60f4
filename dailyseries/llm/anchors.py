"""Anchors: a thin choice of positions such that equal windows always hold the same anchor.

A window of ``length`` units (words or bytes) is anchored at its smallest hash of ``gram`` units. Two equal
windows have the same hashes inside and so the same anchor at the same place. To find out whether a window
occurs elsewhere, it is therefore enough to look at windows whose anchor hash occurs elsewhere.
"""

from __future__ import annotations

import numpy as np

from dailyseries.llm import blocks as B


def anchored(
    values: np.ndarray, first: np.ndarray, rolling: B.Rolling, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of every run of windows with the same anchor.

    ``values`` has one hash per unit, ``first`` the first unit of each text and the end of the last.
    """
    n, width = len(values), length - gram + 1
    none = np.zeros(0, dtype=np.int64)
    if n < length:
        return none.astype(np.uint64), none, none
    at = np.arange(n - gram + 1)
    grams = rolling.ranges(rolling.sums(values), at, at + gram)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # the first of equal ones
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    windows = n - length + 1
    least = np.minimum(least[:windows], least[width - step : width - step + windows])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # windows that run into the next text don't count
    crossing = np.zeros(n + 1, dtype=np.int64)
    ends = first[1:]
    np.add.at(crossing, np.maximum(ends - length + 1, first[:-1]), 1)
    np.subtract.at(crossing, ends, 1)
    anchor[np.cumsum(crossing[:windows]) > 0] = -1
    change = np.flatnonzero(np.diff(anchor)) + 1
    start = np.concatenate([[0], change])
    count = np.diff(np.concatenate([start, [windows]]))
    real = anchor[start] >= 0
    return grams[anchor[start[real]]], start[real], count[real]
