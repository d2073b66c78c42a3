"""BK-trees of 64-bit fingerprints as two arrays, so that a task can receive and search whole trees.

Every child hangs below its parent at an edge that carries their Hamming distance, and no two children
of a parent share a distance. ``values`` holds the fingerprints from the root on, level by level.
``edges`` holds, for every fingerprint but the first, 65 times its parent's place plus that distance;
it ascends, so the children within a range of distances lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EDGES = 65
#: Fingerprints searched at a time, which bounds the memory for open branches.
_QUERIES = 512


def grow(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree of distinct ``values`` (at least one), all new nodes of a level at once."""
    values = values.astype(np.uint64)
    order, edges = np.zeros(len(values), np.int64), np.zeros(len(values) - 1, np.int64)
    rest, under, size = np.arange(1, len(values)), np.zeros(len(values) - 1, np.int64), 1
    while len(rest):
        distance = np.bitwise_count(values[rest] ^ values[order[under]])
        found, first, child = np.unique(under * _EDGES + distance, return_index=True,
                                        return_inverse=True)
        order[size:size + len(found)] = rest[first]
        edges[size - 1:size - 1 + len(found)] = found
        deeper = np.ones(len(rest), bool)
        deeper[first] = False
        rest, under = rest[deeper], (size + child)[deeper]
        size += len(found)
    return values[order], edges


def search(values: np.ndarray, edges: np.ndarray, wanted: np.ndarray,
           radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``wanted`` and in the tree of all pairs at most ``radius`` bits apart, in parts.

    From a node at distance d only edges from d - ``radius`` to d + ``radius`` are followed: beyond
    them no fingerprint can be near enough.
    """
    for begin in range(0, len(wanted), _QUERIES):
        query = np.arange(begin, min(begin + _QUERIES, len(wanted)))
        node = np.zeros(len(query), np.int64)
        while len(query):
            distance = np.bitwise_count(wanted[query] ^ values[node]).astype(np.int64)
            near = distance <= radius
            if near.any():
                yield query[near], node[near]
            first = np.searchsorted(edges, node * _EDGES + np.maximum(distance - radius, 0))
            last = np.searchsorted(edges, node * _EDGES + np.minimum(distance + radius, 64), "right")
            n = last - first
            query = np.repeat(query, n)
            node = np.repeat(first + 1 - np.cumsum(n) + n, n) + np.arange(len(query))


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after linking ``a`` with ``b``: each node's smallest known fellow."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]
