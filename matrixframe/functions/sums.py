"""Sums of products inside one task, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Products that are formed at once.
AT_ONCE = 1 << 21


def matches(k: np.ndarray, sorted_k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ``k``, where its run in ``sorted_k`` starts and how long it is."""
    start = np.searchsorted(sorted_k, k, "left")
    return start, np.searchsorted(sorted_k, k, "right") - start


def expand(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of every run, and the number of the run that it belongs to."""
    run = np.repeat(np.arange(len(count)), count)
    return np.arange(len(run)) + np.repeat(start - (np.cumsum(count) - count), count), run


def _row_stretches(row: np.ndarray, count: np.ndarray) -> Iterator[slice]:
    """Stretches of cells, sorted by row, that hold whole rows and about ``AT_ONCE`` products."""
    ends = np.flatnonzero(np.diff(row, append=-1)) + 1
    done = np.cumsum(count)[ends - 1]
    lo = at = 0
    while lo < len(row):
        before = done[at - 1] if at else 0
        at = max(at + 1, int(np.searchsorted(done, before + AT_ONCE, "right")))
        yield slice(lo, ends[at - 1])
        lo = ends[at - 1]


def summed_products(
    i: np.ndarray, ka: np.ndarray, va: np.ndarray, kb: np.ndarray, j: np.ndarray, vb: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells ``(i, j, v)`` other than 0 of the product of cells ``(i, ka, va)`` and ``(kb, j, vb)``. Cells that come twice add up."""
    order = np.argsort(kb, kind="stable")
    kb, vb = kb[order], vb[order]
    columns, j = np.unique(j[order], return_inverse=True)
    start, count = matches(ka, kb)
    used = np.flatnonzero(count)
    # Terms are added in the order of the inner index, so the same cells always give the same sums.
    used = used[np.lexsort((ka[used], i[used]))]
    i, va, start, count = i[used], va[used], start[used], count[used]
    rows, i = np.unique(i, return_inverse=True)
    width, found = len(columns), [(np.empty(0, np.int64), np.empty(0))]
    for part in _row_stretches(i, count):
        place, cell = expand(start[part], count[part])
        first = int(i[part][0]) * width
        code = (i[part] * width - first)[cell] + j[place]
        value = va[part][cell] * vb[place]
        area = (int(i[part][-1]) + 1) * width - first
        if area <= 4 * len(code):
            total = np.bincount(code, value, area)
            code = np.flatnonzero(total)
            total = total[code]
        else:
            code, cell = np.unique(code, return_inverse=True)
            total = np.bincount(cell, value)
            code, total = code[total != 0], total[total != 0]
        found.append((code + first, total))
    code, total = (np.concatenate(x) for x in zip(*found))
    return rows[code // width], columns[code % width], total
