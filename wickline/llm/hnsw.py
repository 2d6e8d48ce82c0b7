"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

#: Neighbours of a node in an upper layer; the lowest layer has twice as many.
LINKS = 12


def _similarity(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Dot products of each query with its own row of ids; -2 where there is none (-1)."""
    out = (vectors[np.maximum(ids, 0)] @ queries[:, :, None])[:, :, 0]
    out[ids < 0] = -2
    return out


def _diverse(ids: np.ndarray, sims: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """For each row, up to ``most`` candidates, nearest first, none closer to a chosen one than to the node itself.

    Rows are then filled up with the nearest others, so groups of near copies stay well linked.
    """
    order = np.argsort(-sims, axis=1, kind="stable")
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    near = vectors[np.maximum(ids, 0)]
    among = near @ near.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        closer = (chosen & (among[:, k] > sims[:, k, None])).any(axis=1)
        chosen[:, k] = (ids[:, k] >= 0) & ~closer & (chosen.sum(axis=1) < most)
    rank = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, rank, 1)


class Graph:
    """An index of unit vectors (float32).  Node numbers are row numbers."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, batch: int = 256, seed: int = 1):
        self.vectors = vectors
        n = len(vectors)
        height = np.random.default_rng(seed).geometric(1 - 1 / LINKS, n) - 1
        self.order = np.argsort(-height, kind="stable")  # the highest nodes enter first
        height = height[self.order]
        self.layers = [np.full((n, 2 * LINKS if k == 0 else LINKS), -1, np.int64) for k in range(int(height[:1].sum()) + 1)]
        at = 0
        while at < n:
            new = self.order[at:at + min(batch, max(16, at))]
            for k, links in enumerate(self.layers):
                mine = new[height[at:at + len(new)] >= k]
                if len(mine):
                    self._insert(links, k, mine, beam, at > 0)
            at += len(new)

    def _insert(self, links: np.ndarray, layer: int, new: np.ndarray, beam: int, searched: bool) -> None:
        """Link new nodes with the nearest nodes of a layer and with each other."""
        queries = self.vectors[new]
        inside = queries @ queries.T
        np.fill_diagonal(inside, -2)
        peers = np.argsort(-inside, axis=1)[:, :LINKS]
        ids, sims = new[peers], np.take_along_axis(inside, peers, 1)
        ids[sims <= -2] = -1
        if searched:
            found, near = self.search(queries, beam, layer)
            ids, sims = np.hstack([ids, found]), np.hstack([sims, near])
        most = links.shape[1]
        links[new] = -1
        chosen = _diverse(ids, sims, self.vectors, most)
        links[new, :chosen.shape[1]] = chosen
        # links back: each linked node chooses again among its own and its new neighbours
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, n = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, n)
        keep = place < 4 * most
        more = np.full((len(nodes), min(int(n.max(initial=0)), 4 * most)), -1, np.int64)
        more[np.repeat(np.arange(len(nodes)), n)[keep], place[keep]] = source[keep]
        more[(more[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        ids = np.hstack([links[nodes], more])
        best = _diverse(ids, _similarity(self.vectors[nodes], self.vectors, ids), self.vectors, most)
        links[nodes] = -1
        links[nodes, :best.shape[1]] = best

    def search(self, queries: np.ndarray, beam: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query and their similarities, best first; -1 where none."""
        entry = np.full((len(queries), 1), self.order[0])
        for k in range(len(self.layers) - 1, layer, -1):
            entry = self._walk(queries, self.layers[k], entry, 1)[0]
        return self._walk(queries, self.layers[layer], entry, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from ``entry``, always from the best node not yet left, until the beam holds no other."""
        n, rows = len(queries), np.arange(len(queries))
        ids = np.full((n, beam), -1, np.int64)
        ids[:, :1] = entry
        sims = _similarity(queries, self.vectors, ids)
        left = ids < 0
        seen = np.zeros((n, len(self.vectors)), dtype=bool)
        seen[rows, ids[:, 0]] = True
        while len(rows):
            pick = np.argmax(~left[rows], axis=1)  # beams are sorted: the first open place is the best
            here = ids[rows, pick]
            left[rows, pick] = True
            near = links[here].copy()
            near[seen[rows[:, None], np.maximum(near, 0)]] = -1
            at = np.nonzero(near >= 0)
            seen[rows[at[0]], near[at]] = True
            all_ids = np.hstack([ids[rows], near])
            all_sims = np.hstack([sims[rows], _similarity(queries[rows], self.vectors, near)])
            all_left = np.hstack([left[rows], near < 0])
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            ids[rows], sims[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
            left[rows] = np.take_along_axis(all_left, best, 1)
            rows = rows[~left[rows].all(axis=1)]
        return ids, sims
