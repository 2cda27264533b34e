"""A navigable small-world graph with layers, built and searched in numpy.

Vectors are kept in a random order. Each layer holds the first vectors of that
order, a sixteenth of those below it. A search compares the small top layer as a
whole and descends from its best vectors, so it also starts well where groups of
many near-copies only know one another. Searches run for many queries at a time: each keeps a beam of
the best vectors met so far and looks at the neighbours of those it has not
looked at yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

DEGREE = 12  # neighbours a vector chooses; as many again may choose it
FANOUT = 16
BUILD_BEAM = 32
BATCH = 512
STEP = 4  # beam entries looked at per step
STARTS = 8  # vectors from which a search goes on in the next layer


@dataclass
class SmallWorld:
    vectors: np.ndarray  # (n, dimensions), unit length, float32
    layers: list[np.ndarray]  # neighbour lists, top layer first; -1 for none

    @cached_property
    def unlisted(self) -> np.ndarray:
        """The few vectors that are in no neighbour list, so that no search can meet them."""
        return np.setdiff1d(np.arange(len(self.vectors), dtype=np.int32), self.layers[-1])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The (about) ``beam`` nearest vectors of each query, best first; -1 for none."""
        top = queries @ self.vectors[: len(self.layers[0])].T
        starts = min(STARTS, beam, top.shape[1])
        start = np.argpartition(-top, starts - 1, axis=1)[:, :starts].astype(np.int32)
        for layer in self.layers[1:-1]:
            start = _beam_search(self.vectors, layer, queries, start, STARTS)
        return _beam_search(self.vectors, self.layers[-1], queries, start, beam)

    def spread(self, query: np.ndarray, seeds: np.ndarray, least: float) -> np.ndarray:
        """``seeds`` and all vectors with similarity of ``least`` or more that are reached through such vectors."""
        lists, found = self.layers[-1], seeds
        edge = seeds
        while len(edge):
            near = np.setdiff1d(lists[edge], found)
            near = near[near >= 0]
            edge = near[self.vectors[near] @ query >= least]
            found = np.union1d(found, edge)
        return found


def build(vectors: np.ndarray) -> SmallWorld:
    """The graph of unit vectors, which should come in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > BATCH:
        sizes.append(sizes[-1] // FANOUT + 1)
    world = SmallWorld(vectors, [])
    for size in reversed(sizes):
        world.layers.append(np.full((size, 2 * DEGREE), -1, np.int32))
        for at in range(0, size, BATCH):
            _insert(world, at, min(size, at + BATCH))
    return world


def _insert(world: SmallWorld, first: int, end: int) -> None:
    """Connect the vectors ``first`` to ``end`` in the lowest layer to those before them and to one another."""
    lists, new = world.layers[-1], world.vectors[first:end]
    ids = np.arange(first, end, dtype=np.int32)
    among = new @ new.T
    np.fill_diagonal(among, -np.inf)
    k = min(BUILD_BEAM // 2, len(new) - 1)
    near = ids[np.argpartition(-among, k - 1, axis=1)[:, :k]] if k > 0 else np.empty((len(new), 0), np.int32)
    if first:
        near = np.concatenate([world.search(new, BUILD_BEAM), near], axis=1)
    if not near.shape[1]:
        return
    chosen = _diverse(world.vectors, new, near)
    lists[first:end, : chosen.shape[1]] = chosen
    # The chosen ones note who chose them, keeping the most similar.
    source, target = np.repeat(ids, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    held = np.unique(target)
    old = lists[held, DEGREE:]
    target = np.concatenate([target, np.repeat(held, DEGREE)[old.ravel() >= 0]])
    source = np.concatenate([source, old.ravel()[old.ravel() >= 0]])
    closeness = np.einsum("ij,ij->i", world.vectors[source], world.vectors[target])
    order = np.lexsort((-closeness, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    keep = rank < DEGREE
    lists[held, DEGREE:] = -1
    lists[target[keep], DEGREE + rank[keep]] = source[keep]


def _diverse(vectors: np.ndarray, new: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours: first those not closer to a chosen one than to the vector, then the nearest."""
    points = vectors[near]
    closeness = np.where(near >= 0, np.einsum("qkd,qd->qk", points, new), -np.inf)
    order = np.argsort(-closeness, axis=1)
    near, closeness = np.take_along_axis(near, order, 1), np.take_along_axis(closeness, order, 1)
    points = np.take_along_axis(points, order[:, :, None], 1)
    between = points @ points.transpose(0, 2, 1)
    picked = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        hidden = (picked & (between[:, k] > closeness[:, k, None])).any(1)
        picked[:, k] = ~hidden & (near[:, k] >= 0)
    order = np.argsort(~picked, axis=1, kind="stable")[:, :DEGREE]
    return np.take_along_axis(near, order, 1)


def _beam_search(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Follow neighbour lists from ``start`` until no beam entry is left to look at."""
    ids = np.full((len(queries), beam), -1, np.int32)
    ids[:, : start.shape[1]] = start[:, :beam]
    score = np.where(ids >= 0, np.einsum("qkd,qd->qk", vectors[ids], queries), -np.inf)
    open_, live = ids >= 0, np.arange(len(queries))
    while len(live):
        mine, best, todo = ids[live], score[live], open_[live]
        pick = np.argpartition(-np.where(todo, best, -np.inf), min(STEP, beam - 1), axis=1)[:, :STEP]
        valid = np.take_along_axis(todo, pick, 1)
        np.put_along_axis(todo, pick, False, 1)
        seen = np.where(valid[:, :, None], lists[np.take_along_axis(mine, pick, 1)], -1).reshape(len(live), -1)
        fresh = np.where(seen >= 0, np.einsum("qkd,qd->qk", vectors[seen], queries[live]), -np.inf).astype(best.dtype)
        all_ids, all_scores = np.concatenate([mine, seen], 1), np.concatenate([best, fresh], 1)
        all_open = np.concatenate([todo, seen >= 0], 1)
        # An id that is already there comes first among equals and stays; its repetitions go.
        order = np.argsort(all_ids, axis=1, kind="stable")
        by_id = np.take_along_axis(all_ids, order, 1)
        again = np.zeros(by_id.shape, bool)
        again[:, 1:] = by_id[:, 1:] == by_id[:, :-1]
        repeated = np.zeros(by_id.shape, bool)
        np.put_along_axis(repeated, order, again, 1)
        all_scores[repeated] = -np.inf
        top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        score[live] = np.take_along_axis(all_scores, top, 1)
        ids[live] = np.where(np.isfinite(score[live]), np.take_along_axis(all_ids, top, 1), -1)
        open_[live] = np.take_along_axis(all_open, top, 1) & (ids[live] >= 0)
        live = live[open_[live].any(1)]
    order = np.argsort(-score, axis=1)
    return np.take_along_axis(ids, order, 1)
