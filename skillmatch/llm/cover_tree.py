"""A cover tree over vectors, for the highest inner products within a window of scores.

Every vector gets one more component that brings all of them to the same length, so that they
lie on a sphere and the inner product with a query depends only on the angle between them. A node
holds the vectors within an angle of its centre, its covering radius; that bounds the scores of
all its vectors from above and below. The centres of a node's children are chosen farthest
first, so they are spread out and every level has smaller radii than the one above.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

CHILDREN = 16
LEAF_ROWS = 256
# Leaves and queries are compared in pieces of about this many scores.
SCORES_AT_ONCE = 1 << 21


@dataclass
class Node:
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


@dataclass
class Queries:
    """What to look for: vectors, a label to want or to avoid, and scores from ``low`` to ``high``."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class CoverTree:
    """Vectors of whole numbers with their ids and labels."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        self.vectors, self.ids, self.labels = vectors, ids, labels
        squares = (vectors ** 2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=1)))
        extra = np.sqrt(np.maximum(self.length ** 2 - squares, 0))
        self.sphere = np.column_stack([vectors, extra]) / max(self.length, 1)
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, rows: np.ndarray) -> Node:
        root = Node(rows)
        waiting = [root]
        while waiting:
            node = waiting.pop()
            if len(node.rows) <= LEAF_ROWS:
                continue
            points = self.sphere[node.rows]
            nearest, owner = np.full(len(points), np.inf), np.zeros(len(points), int)
            centres: list[int] = []
            while len(centres) < CHILDREN:
                centre = int(nearest.argmax()) if centres else 0
                away = angles(points @ points[centre])
                away[centre] = 0
                closer = away < nearest
                nearest[closer], owner[closer] = away[closer], len(centres)
                centres.append(centre)
                if nearest.max() < 1e-7:
                    break
            if len(centres) > 1:
                node.centres = points[centres]
                node.radii = np.array([nearest[owner == k].max() for k in range(len(centres))])
                node.children = [Node(node.rows[owner == k]) for k in range(len(centres))]
                waiting.extend(node.children)
        return root

    def best(self, queries: Queries, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``count`` rows of each query by score, then id: query numbers, rows and scores.

        Nodes are visited by their highest possible score; one is left out for the queries whose window,
        or whose ``count`` best so far, its scores can't reach. Rows with the query's own id don't count.
        """
        self.found = tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.float64))
        # The last of the best so far, once there are enough.
        worst = queries.low.astype(float).copy()
        lengths = np.sqrt((queries.vectors ** 2).sum(1)) * self.length
        everyone = np.arange(len(queries.ids))
        heap = [(0.0, 0, self.root, everyone, np.full(len(everyone), np.inf))] if len(self.ids) and len(everyone) else []
        visited = 1
        while heap:
            _, _, node, active, upper = heapq.heappop(heap)
            active = active[upper >= worst[active]]
            if not len(active):
                continue
            if not node.children:
                self._compare(node.rows, queries, active, worst, count)
                continue
            # A query has no extra component; its length cancels out of the cosine.
            scores = queries.vectors[active] @ node.centres[:, :-1].T * self.length
            between = angles(scores / np.maximum(lengths[active], 1e-300)[:, None])
            # Rounding can move an angle by some 1e-8.
            radii = node.radii + 1e-6
            highest = lengths[active][:, None] * np.cos(np.maximum(between - radii, 0)) + 1e-3
            lowest = lengths[active][:, None] * np.cos(np.minimum(between + radii, np.pi)) - 1e-3
            reach = (highest >= worst[active][:, None]) & (lowest <= queries.high[active][:, None])
            for k, child in enumerate(node.children):
                inside = reach[:, k]
                if inside.any():
                    heapq.heappush(heap, (-float(highest[inside, k].max()), visited, child, active[inside], highest[inside, k]))
                    visited += 1
        return self.found

    def _compare(self, rows: np.ndarray, queries: Queries, active: np.ndarray, worst: np.ndarray, count: int) -> None:
        """Score rows exactly and keep the best so far."""
        step = max(1, SCORES_AT_ONCE // max(1, len(active)))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            scores = queries.vectors[active] @ self.vectors[part].T
            wanted = (scores >= worst[active][:, None]) & (scores <= queries.high[active][:, None])
            wanted &= (queries.labels[active][:, None] == self.labels[part]) == queries.same_label
            q, r = np.nonzero(wanted)
            other = queries.ids[active[q]] != self.ids[part[r]]
            q, r = q[other], r[other]
            if len(q):
                self._keep(active[q], part[r], scores[q, r], worst, count)

    def _keep(self, q: np.ndarray, r: np.ndarray, scores: np.ndarray, worst: np.ndarray, count: int) -> None:
        again = np.isin(self.found[0], q)
        untouched = tuple(x[~again] for x in self.found)
        q, r, scores = (np.concatenate([x[again], y]) for x, y in zip(self.found, (q, r, scores)))
        order = np.lexsort((self.ids[r], -scores, q))
        q, r, scores = q[order], r[order], scores[order]
        starts = np.flatnonzero(np.diff(q, prepend=-1))
        place = np.arange(len(q)) - np.repeat(starts, np.diff(np.append(starts, len(q))))
        full = place == count - 1
        worst[q[full]] = scores[full]
        kept = place < count
        self.found = tuple(np.concatenate([x, y[kept]]) for x, y in zip(untouched, (q, r, scores)))
