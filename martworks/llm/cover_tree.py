"""A cover tree that finds the largest inner products within a window of scores."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from itertools import count

import numpy as np

Allowed = Callable[[np.ndarray, np.ndarray], np.ndarray]
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

#: Each level's covering radius is this part of the one above.
SHRINK = 0.7
#: Nodes with at most so many points are leaves.
LEAF = 256
#: Queries that go through the tree together, and points that they are compared with at once.
TOGETHER, AT_ONCE = 64, 1024


class CoverTree:
    """Vectors in a tree whose nodes cover their points within a radius.

    Every vector gets one more component that makes all of them equally long.
    The largest inner product with a query then is the smallest distance, so
    a tree by distance groups vectors that score alike. A query has 0 there,
    which leaves all products as they are.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        longest = squares.max(initial=0)
        self._points = np.column_stack([vectors, np.sqrt(longest - squares)])
        #: Room for rounding: far more than it can be, far less than any covering radius that matters.
        self._slack = 1e-9 * np.sqrt(longest)
        #: For each inner node the centres, exact covering radii and numbers of its children; for each leaf its points.
        self.children: list[tuple[np.ndarray, np.ndarray, list[int]] | None] = []
        self.points: list[np.ndarray | None] = []
        if len(vectors):
            everything = np.arange(len(vectors))
            self._grow(everything, self._distances(everything, 0))

    def _distances(self, members: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(self._points[members] - self._points[centre], axis=1)

    def _split(self, members: np.ndarray, distances: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Members by the first centre that covers them at the next level, with their distances from it.

        The first member is the node's own centre. A new centre is further
        than the radius from all before it.
        """
        radius, groups = distances.max() * SHRINK, []
        while len(members):
            covered = distances <= radius
            groups.append((members[covered], distances[covered]))
            members = members[~covered]
            if len(members):
                distances = self._distances(members, members[0])
        return groups

    def _grow(self, members: np.ndarray, distances: np.ndarray) -> None:
        """Build the tree from the root, without recursion, since copies and outliers can make it deep.

        Points that only small groups cover stay together in one leaf around
        the node's own centre, so scattered points don't make many tiny nodes.
        """
        self.children.append(None)
        self.points.append(None)
        waiting = [(0, members, distances)]
        while waiting:
            node, members, distances = waiting.pop()
            groups = self._split(members, distances) if len(members) > LEAF and distances.max() else []
            large = [group for group in groups if len(group[0]) > LEAF // 4]
            if not large or len(groups) == 1:
                self.points[node] = members
                continue
            scattered = ~np.isin(members, np.concatenate([group[0] for group in large]))
            centres = [group[0][0] for group in large]
            if scattered.any():
                large.append((members[scattered], distances[scattered]))
                centres.append(members[0])
            numbers = list(range(len(self.children), len(self.children) + len(large)))
            self.children += [None] * len(large)
            self.points += [None] * len(large)
            self.children[node] = self.vectors[centres], np.array([d.max() for _, d in large]), numbers
            if scattered.any():
                self.points[numbers[-1]] = large.pop()[0]
            waiting += [(n, *group) for n, group in zip(numbers, large)]

    def best(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, ids: np.ndarray, allowed: Allowed) -> Found:
        """For each window of each query the ``k`` highest inner products from ``low`` to ``high``, ties by smaller id.

        ``low`` and ``high`` have a row for each query and a column for each
        of its windows. ``allowed`` says for some queries and points which
        pairs count. Returns the numbers of the queries and windows, the ids
        and the scores found.
        """
        if not self.children or not low.size:
            return tuple(np.empty(0, t) for t in (int, int, int, float))
        # Queries that are nearest to the same part of the tree go together.
        first = self.children[0]
        order = np.argsort((queries @ first[0].T).argmax(1), kind="stable") if first else np.arange(len(queries))
        parts = [order[i : i + TOGETHER] for i in range(0, len(order), TOGETHER)]
        found = [_Search(self, part, queries[part], low[part], high[part], k, ids, allowed).run() for part in parts]
        return tuple(np.concatenate(column) for column in zip(*found))


class _Search:
    """Best-first descent of a few queries.

    Nodes are visited by the highest score that they can hold, each only by
    the queries to which it is of use: it may reach one of their windows with
    a score that is not below the ``k`` best so far. All other nodes are left
    out with what is below them.
    """

    def __init__(self, tree: CoverTree, numbers: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, ids: np.ndarray, allowed: Allowed) -> None:
        self.tree, self.numbers, self.queries, self.high, self.k, self.ids, self.allowed = tree, numbers, queries, high, k, ids, allowed
        self.lengths = np.linalg.norm(queries, axis=1)
        self.floor = low.astype(float)
        #: What each window has found: query, id and score.
        self.found = [(np.empty(0, int), np.empty(0, int), np.empty(0)) for _ in range(low.shape[1])]

    def run(self) -> Found:
        turn = count()
        waiting = [(-np.inf, next(turn), 0, np.full(len(self.queries), np.inf))]
        while waiting:
            _, _, node, most = heapq.heappop(waiting)
            active = np.flatnonzero((most[:, None] >= self.floor).any(1))
            if self.tree.children[node] is None:
                self._compare(active, self.tree.points[node])
            elif len(active):
                centres, radii, numbers = self.tree.children[node]
                middle = centres @ self.queries[active].T
                reach = np.outer(radii + self.tree._slack, self.lengths[active])
                least, most_here = middle - reach, middle + reach
                useful = ((most_here[..., None] >= self.floor[active]) & (least[..., None] <= self.high[active])).any(2)
                for i in np.flatnonzero(useful.any(1)):
                    most = np.full(len(self.queries), -np.inf)
                    most[active[useful[i]]] = most_here[i][useful[i]]
                    heapq.heappush(waiting, (-most.max(), next(turn), numbers[i], most))
        windows = [np.full(len(query), i) for i, (query, _, _) in enumerate(self.found)]
        query, ids, scores = (np.concatenate(column) for column in zip(*self.found))
        return self.numbers[query], np.concatenate(windows), ids, scores

    def _compare(self, active: np.ndarray, points: np.ndarray) -> None:
        """Score points exactly; a few first, which raise the floors for the others."""
        start = 0
        while start < len(points) and len(active):
            some = points[start : start + (AT_ONCE if start else LEAF // 4)]
            start += len(some)
            scores = self.queries[active] @ self.tree.vectors[some].T
            counts = self.allowed(self.numbers[active], some)
            for i in range(self.high.shape[1]):
                inside = counts & (scores >= self.floor[active, i, None]) & (scores <= self.high[active, i, None])
                row, column = np.nonzero(inside)
                if len(row):
                    self._keep(i, active[row], self.ids[some[column]], scores[row, column])

    def _keep(self, window: int, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add scores to those of a window, keep the ``k`` best of each query and raise its floor to the last of them."""
        query, ids, scores = (np.concatenate(both) for both in zip(self.found[window], (query, ids, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last, kept = rank == self.k - 1, rank < self.k
        self.floor[query[last], window] = scores[last]
        self.found[window] = query[kept], ids[kept], scores[kept]
