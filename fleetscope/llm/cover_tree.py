"""A cover tree that finds the greatest inner products within given windows.

The vectors get one more component that makes all of them equally long, so that a
greater inner product with a query is the same as a smaller distance to it. Every
node covers its vectors by a ball around one of them, and level by level the balls
get smaller. A ball's radius bounds the inner products of all that it covers.
"""

from __future__ import annotations

import heapq

import numpy as np

#: How much smaller the balls of the next level are.
SHRINK = 0.75
#: Vectors that a ball may hold without being divided further.
LEAF = 32
#: Relative room for rounding in the bounds, far above the error of double precision.
ROOM = 1e-9


def net(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Some of the points as centres, and for every point the number of one within ``radius``.

    Centres lie further than ``radius`` from each other.
    """
    of = np.full(len(points), -1)
    squares = (points * points).sum(axis=1)
    centres: list[int] = []

    def apart(a, b):
        return squares[a][:, None] + squares[b] - 2 * points[a] @ points[b].T

    for first in range(0, len(points), 256):
        chunk = np.arange(first, min(first + 256, len(points)))
        if centres:
            far = apart(chunk, np.array(centres))
            nearest = far.argmin(axis=1)
            near = far[np.arange(len(chunk)), nearest] <= radius * radius
            of[chunk[near]] = nearest[near]
            chunk = chunk[~near]
        near = apart(chunk, chunk) <= radius * radius
        np.fill_diagonal(near, True)
        free = np.ones(len(chunk), bool)
        for i in range(len(chunk)):
            if free[i]:
                of[chunk[near[i] & free]] = len(centres)
                free &= ~near[i]
                centres.append(chunk[i])
    return np.array(centres, int), of


class CoverTree:
    """``vectors`` in the order of the tree; ``order`` has their former rows.

    A node holds the vectors from ``first`` to ``end`` itself, those that would be
    alone in a ball of the next level, and has the nodes from ``child`` to ``last``
    below it.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        squares = (vectors * vectors).sum(axis=1)
        longest = squares.max(initial=0.0)
        points = np.hstack([vectors, np.sqrt(np.maximum(longest - squares, 0))[:, None]])
        waiting = [(0, np.arange(len(points)), np.inf)] if len(points) else []
        centres, radii, held, below = [], [], [], []
        for centre, rows, level in waiting:  # grows on the way, so that children are consecutive
            radius = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1).max())
            centres.append(centre)
            radii.append(radius)
            child = len(waiting)
            if len(rows) > LEAF and radius > ROOM * np.sqrt(longest):
                level = min(level, radius) * SHRINK
                chosen, of = net(points[rows], level)
                alone = np.bincount(of)[of] == 1
                together = np.argsort(of, kind="stable")
                together = together[~alone[together]]
                edges = np.flatnonzero(np.diff(of[together])) + 1
                waiting += [(rows[chosen[of[part[0]]]], rows[part], level)
                            for part in np.split(together, edges) if len(part)]
                rows = rows[alone]
            held.append(rows)
            below.append((child, len(waiting)))
        self.order = np.concatenate([*held, np.zeros(0, int)]).astype(int)
        self.vectors = vectors[self.order]
        self.centres, self.radii = vectors[np.array(centres, int)], np.array(radii)
        ends = np.cumsum([0, *map(len, held)]).tolist()
        self.nodes = [(first, end, *own) for first, end, own in zip(ends, ends[1:], below)]

    def greatest(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
                 ids: np.ndarray, usable: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window the rows of its ``k`` greatest inner products, and these.

        A window takes products from ``low`` to ``high``; ties go to the smaller id.
        ``ids`` and ``usable`` (which vectors may be returned) are in tree order.
        """
        least, reach = np.array(low, float), np.sqrt(query @ query)
        found = [(np.zeros(0, int), np.zeros(0))] * len(least)
        open_nodes = [(-np.inf, 0)] if self.nodes else []
        while open_nodes:
            most, node = heapq.heappop(open_nodes)
            if not (-most >= least).any():
                break
            first, end, child, last = self.nodes[node]
            scores = self.vectors[first:end] @ query
            for w in range(len(least)):
                rows = np.flatnonzero(
                    (scores >= least[w]) & (scores <= high[w]) & usable[first:end])
                if len(rows):
                    rows, own = (np.concatenate(pair) for pair in zip(
                        found[w], (rows + first, scores[rows])))
                    if len(rows) > 4 * k:
                        enough = own >= np.partition(own, -k)[-k]
                        rows, own = rows[enough], own[enough]
                    best = np.lexsort((ids[rows], -own))[:k]
                    found[w] = rows[best], own[best]
                    if len(best) == k:
                        least[w] = own[best[-1]]
            if last > child:
                middle = self.centres[child:last] @ query
                spread = self.radii[child:last] * reach * (1 + ROOM) + ROOM * np.abs(middle)
                meets = ((middle + spread)[:, None] >= least) & ((middle - spread)[:, None] <= high)
                for i in np.flatnonzero(meets.any(axis=1)).tolist():
                    heapq.heappush(open_nodes, (-(middle[i] + spread[i]), child + i))
        return found
