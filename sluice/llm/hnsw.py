"""Hierarchical navigable small-world graphs over unit vectors.

Nodes are numbered by level, highest first, so every layer holds the nodes
``0 .. n - 1`` for its own ``n``. Construction and search handle many vectors at
once: every step moves the beams of all queries that are still under way.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

LINKS = 16
BUILD_BEAM = 48
_BATCH = 512
_LEVEL_SHRINK = 16


class Graph(NamedTuple):
    """Unit vectors, and the neighbours of every layer's nodes, bottom layer first; -1 is none."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def to_bytes(self) -> bytes:
        """The neighbours alone; whoever reads them back has the vectors."""
        out = io.BytesIO()
        np.savez(out, *self.layers)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes, vectors: np.ndarray) -> Graph:
        with np.load(io.BytesIO(data)) as arrays:
            return Graph(vectors.astype(np.float32), [arrays[name] for name in arrays.files])


def _cosines(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Products of each query with its own row of vectors."""
    return (nodes @ queries[:, :, None])[:, :, 0]


def _beam(graph: Graph, layer: int, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` nodes that a walk from ``entry`` meets, and their cosines, best first."""
    count = len(queries)
    nodes = np.full((count, width), -1, dtype=np.int32)
    cosines = np.full((count, width), -2, dtype=np.float32)
    start = min(width, entry.shape[1])
    nodes[:, :start] = entry[:, :start]
    found = _cosines(queries, graph.vectors[nodes[:, :start]])
    cosines[:, :start] = np.where(nodes[:, :start] >= 0, found, -2)
    opened = nodes < 0
    going = np.arange(count)
    while len(going):
        best = np.where(opened[going], -3, cosines[going]).argmax(1)
        going, best = (x[~opened[going, best]] for x in (going, best))
        if not len(going):
            break
        opened[going, best] = True
        near = graph.layers[layer][nodes[going, best]]
        known = (near < 0) | (near[:, :, None] == nodes[going][:, None, :]).any(2)
        reached = np.where(known, -2, _cosines(queries[going], graph.vectors[near]))
        merged = np.concatenate((cosines[going], reached), axis=1)
        keep = np.argpartition(-merged, width - 1, axis=1)[:, :width]
        cosines[going] = np.take_along_axis(merged, keep, 1)
        nodes[going] = np.take_along_axis(np.concatenate((nodes[going], np.where(known, -1, near)), axis=1), keep, 1)
        opened[going] = np.take_along_axis(np.concatenate((opened[going], known), axis=1), keep, 1)
    order = np.argsort(-cosines, axis=1)
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


def _choose(vectors: np.ndarray, candidates: np.ndarray, cosines: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` neighbours per row, nearest first, each nearer to the row than to those chosen before.

    Left-out candidates fill the remaining places, so dense groups stay linked.
    """
    order = np.argsort(-cosines, axis=1, kind="stable")
    candidates, cosines = np.take_along_axis(candidates, order, 1), np.take_along_axis(cosines, order, 1)
    points = vectors[candidates]
    between = points @ points.transpose(0, 2, 1)
    usable = cosines > -2
    usable[:, 1:] &= ~(np.tril(candidates[:, :, None] == candidates[:, None, :], -1).any(2)[:, 1:])
    chosen = np.zeros_like(usable)
    for place in range(candidates.shape[1]):
        closest = np.where(chosen, between[:, place], -2).max(1)
        chosen[:, place] = usable[:, place] & (cosines[:, place] > closest) & (chosen.sum(1) < links)
    rank = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :links]
    out = np.full((len(candidates), links), -1, dtype=np.int32)
    out[:, :rank.shape[1]] = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(candidates, rank, 1), -1)
    return out


def _insert(graph: Graph, layer: int, new: np.ndarray, entry: np.ndarray | None) -> None:
    """Link the nodes ``new`` into a layer that holds all nodes before them."""
    vectors, neighbours = graph.vectors, graph.layers[layer]
    own = vectors[new] @ vectors[new].T
    np.fill_diagonal(own, -2)
    take = min(BUILD_BEAM, len(new))
    inside = np.argpartition(-own, take - 1, axis=1)[:, :take]
    nodes, cosines = new[inside], np.take_along_axis(own, inside, 1)
    if entry is not None:
        found, near = _beam(graph, layer, vectors[new], entry, BUILD_BEAM)
        nodes, cosines = np.concatenate((nodes, found), axis=1), np.concatenate((cosines, near), axis=1)
    links = neighbours.shape[1]
    neighbours[new] = _choose(vectors, nodes, cosines, links)
    # Links back: the nodes linked to choose again among old and new neighbours.
    source, target = np.repeat(new, links), neighbours[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    cosine = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-cosine, target))
    source, target = source[order], target[order]
    heads, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    fits = place < links
    offers = np.full((len(heads), links), -1, dtype=np.int32)
    offers[np.repeat(np.arange(len(heads)), count)[fits], place[fits]] = source[fits]
    for at in range(0, len(heads), _BATCH):
        some = heads[at:at + _BATCH]
        options = np.concatenate((neighbours[some], offers[at:at + _BATCH]), axis=1)
        near = _cosines(vectors[some], vectors[options])
        neighbours[some] = _choose(vectors, options, np.where(options >= 0, near, -2), links)


def build(vectors: np.ndarray, seed: int = 0) -> tuple[Graph, np.ndarray]:
    """Build a graph over unit vectors; also returns the row that each node came from."""
    levels = np.floor(-np.log(np.random.default_rng(seed).uniform(1e-9, 1, len(vectors))) / np.log(_LEVEL_SHRINK)).astype(int)
    rows = np.argsort(-levels, kind="stable")
    sizes = [int((levels >= level).sum()) for level in range(levels.max(initial=0) + 1)]
    graph = Graph(vectors[rows].astype(np.float32), [np.full((n, LINKS * (2 - (i > 0))), -1, np.int32) for i, n in enumerate(sizes)])
    done = 0
    while done < len(rows):
        # Batches stay smaller than what is already linked, and within a level.
        end = min(done + max(64, min(_BATCH, done)), *(n for n in [*sizes, len(rows)] if n > done))
        new, entry = np.arange(done, end), None
        for layer in reversed(range(len(sizes))):
            joins = end <= sizes[layer]
            if done and joins:
                entry = np.zeros((len(new), 1), np.int32) if entry is None else entry
            elif done:
                entry = _beam(graph, layer, graph.vectors[new], np.zeros((len(new), 1), np.int32) if entry is None else entry, 4)[0]
            if joins:
                _insert(graph, layer, new, entry)
        done = end
    return graph, rows


def search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``width`` nodes that a beam of this width finds for each query, best first."""
    entry = np.zeros((len(queries), 1), np.int32)
    for layer in reversed(range(1, len(graph.layers))):
        entry = _beam(graph, layer, queries, entry, 8)[0]
    return _beam(graph, 0, queries, entry, min(width, len(graph.vectors)))
