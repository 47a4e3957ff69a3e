"""Path searches inside one task, with NumPy."""

from __future__ import annotations

import numpy as np

from matrixframe.functions.sums import AT_ONCE, expand, matches


def distances(
    i: np.ndarray, j: np.ndarray, part: int, parts: int, max_hops: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(source, target, hops)`` of the pairs of distinct vertices that edges ``i -> j`` join, for every ``parts``-th source from ``part``."""
    vertices, ends = np.unique(np.concatenate([i, j]), return_inverse=True)
    i, j = ends[: len(i)], ends[len(i) :]
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    start, count = matches(np.arange(len(vertices)), i)
    sources = np.unique(i)[part::parts]
    n = len(vertices)
    # The distance of pair `row * n + vertex`; 0 is not reached yet.
    hops = np.zeros(len(sources) * n, np.int32)
    own = np.arange(len(sources)) * n + sources
    hops[own] = -1
    newest, level = own, 0
    while len(newest) and (max_hops is None or level < max_hops):
        level += 1
        found = []
        steps = np.cumsum(count[newest % n])
        cuts = np.searchsorted(steps, np.arange(AT_ONCE, steps[-1], AT_ONCE))
        for pairs in np.split(newest, cuts):
            at = pairs % n
            edge, cell = expand(start[at], count[at])
            reached = (pairs - at)[cell] + j[edge]
            reached = reached[hops[reached] == 0]
            # Of equal pairs, the one whose number was written last stays.
            hops[reached] = np.arange(1, len(reached) + 1)
            reached = reached[hops[reached] == np.arange(1, len(reached) + 1)]
            hops[reached] = level
            found.append(reached)
        newest = np.concatenate(found)
    hops[own] = 0
    pairs = np.flatnonzero(hops)
    return vertices[sources[pairs // n]], vertices[pairs % n], hops[pairs]


def gaps(source: np.ndarray, target: np.ndarray, n: int, skip_opposite: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(source, lo, hi)``: runs of vertices in ``[0, n)`` that are neither the source nor among its targets.

    With ``skip_opposite``, ``n - 1 - source`` is left out as well.
    """
    sources = np.unique(source)
    fixed = [sources, np.full(len(sources), -1), np.full(len(sources), n)] + ([n - 1 - sources] if skip_opposite else [])
    source, target = np.concatenate([source, *[sources] * len(fixed)]), np.concatenate([target, *fixed])
    order = np.lexsort((target, source))
    source, target = source[order], target[order]
    free = np.flatnonzero((source[1:] == source[:-1]) & (np.diff(target) > 1))
    return source[free], target[free] + 1, target[free + 1] - 1


def components(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` vertices, the smallest one that undirected edges ``(i, j)`` join it to, itself included."""
    root = np.arange(n)
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        # Every root moves to the smallest root next to it, then each vertex to the end of its way.
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := root[root], root):
            root = further
