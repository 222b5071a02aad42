"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Vectors come in random order and the first ones also form the upper layers: layer
``l`` holds the first ``n / FAN ** l`` vectors.  Each layer is a graph of near
neighbours.  A search compares the smallest layer completely and then walks down,
keeping a beam of the best vectors found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN = 16         # size ratio of two layers
LINKS = 12       # neighbours chosen when a vector enters a layer
MOST_LINKS = 32  # neighbours a vector may gather
BEAM = 48


@dataclass
class Graph:
    vectors: np.ndarray       # float32, unit length
    layers: list[np.ndarray]  # neighbours of each vector, -1 where free; the smallest layer first


def _spread(near: np.ndarray, close: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Choose up to ``LINKS`` of the candidates, best first, that are closer to the vector than to those chosen before.

    This keeps links between groups of near copies.  Left-over places go to the nearest.
    """
    own = vectors[near]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        blocked = (chosen & (between[:, i] > close[:, i, None])).any(axis=1)
        chosen[:, i] = ~blocked & (near[:, i] >= 0) & (chosen.sum(axis=1) < LINKS)
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(near, rank, axis=1)


def _connect(links: np.ndarray, rows: np.ndarray, chosen: np.ndarray, vectors: np.ndarray) -> None:
    """Set the links of ``rows`` and the links back; a full neighbour keeps its nearest and the oldest ones."""
    links[rows, :chosen.shape[1]] = chosen
    source = np.repeat(rows, chosen.shape[1])
    target = chosen.ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    begin = np.searchsorted(target, 0)
    source, target = source[begin:], target[begin:]
    nodes, first = np.unique(target, return_index=True)
    for node, new in zip(nodes.tolist(), np.split(source, first[1:])):
        old = links[node][links[node] >= 0]
        every = np.unique(np.concatenate([old, new]))
        if len(every) > MOST_LINKS:
            oldest = every[:MOST_LINKS // 4]
            rest = every[MOST_LINKS // 4:]
            near = np.argsort(-(vectors[rest] @ vectors[node]), kind="stable")[:MOST_LINKS - len(oldest)]
            every = np.concatenate([oldest, rest[near]])
        links[node, :len(every)] = every
        links[node, len(every):] = -1


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` vectors of a layer for each query, by similarity; -1 fills free places."""
    count = len(queries)
    near = np.full((count, beam), -1, np.int64)
    width = min(beam, start.shape[1])
    near[:, :width] = start[:, :width]
    close = np.where(near >= 0, np.einsum("qd,qbd->qb", queries, vectors[near]), -2.0).astype(np.float32)
    seen = near < 0
    active = np.arange(count)
    while len(active):
        open_ = np.where(seen[active], -3.0, close[active])
        best = open_.argmax(axis=1)
        going = open_[np.arange(len(active)), best] > -2
        active, best = active[going], best[going]
        if not len(active):
            break
        seen[active, best] = True
        found = links[near[active, best]]
        known = (found[:, :, None] == near[active][:, None, :]).any(axis=2) | (found < 0)
        match = np.where(known, -2.0, np.einsum("qd,qmd->qm", queries[active], vectors[found])).astype(np.float32)
        all_close = np.concatenate([close[active], match], axis=1)
        top = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
        take = lambda a, b: np.take_along_axis(np.concatenate([a, b], axis=1), top, axis=1)
        near[active] = take(near[active], np.where(known, -1, found))
        seen[active] = take(seen[active], known)
        close[active] = np.take_along_axis(all_close, top, axis=1)
    return near, close


def search(graph: Graph, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """(indexes, similarities) of the best ``beam`` vectors found for each query, the best first."""
    top = len(graph.layers[0])
    near = np.argsort(-(queries @ graph.vectors[:top].T), axis=1)[:, :8]
    for i, links in enumerate(graph.layers):
        near, close = _walk(graph.vectors[:len(links)], links, queries, near, beam if i == len(graph.layers) - 1 else 8)
    return near, close


def build(vectors: np.ndarray) -> Graph:
    """Build all layers, the smallest first; vectors enter in batches and link to what is there and to each other."""
    n = len(vectors)
    sizes = [n]
    while sizes[0] > 256:
        sizes.insert(0, sizes[0] // FAN)
    graph = Graph(vectors, [])
    for size in sizes:
        links = np.full((size, MOST_LINKS), -1, np.int64)
        done = 0
        while done < size:
            stop = min(size, max(128, min(2 * done, done + 1024)))
            rows = np.arange(done, stop)
            own = vectors[rows]
            inside = own @ own.T
            np.fill_diagonal(inside, -2)
            width = min(BEAM // 2, stop - done)
            near = np.argsort(-inside, axis=1)[:, :width]
            close = np.take_along_axis(inside, near, axis=1)
            near = np.where(close > -2, near + done, -1)
            if done:
                start = (search(graph, own, 8)[0] if graph.layers else np.tile(np.arange(min(8, done)), (len(rows), 1)))
                start = np.where(start < done, start, -1)
                start[:, -1] = np.where((start >= 0).any(axis=1), start[:, -1], 0)
                before, match = _walk(vectors[:done], links[:done], own, start, BEAM // 2)
                near, close = np.concatenate([near, before], axis=1), np.concatenate([close, match], axis=1)
                order = np.argsort(-close, axis=1, kind="stable")
                near, close = np.take_along_axis(near, order, axis=1), np.take_along_axis(close, order, axis=1)
            _connect(links, rows, _spread(near, close, vectors), vectors)
            done = stop
        graph.layers.append(links)
    return graph
