"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Nodes are in order of their level: the first ones form the sparse top layer and
every layer holds a longer prefix. All queries of a batch take their steps
together, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
TOP_NODES = 32


def _best(ids: np.ndarray, scores: np.ndarray, width: int, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``width`` highest-scoring columns of each row."""
    if ids.shape[1] <= width:
        return ids, scores, *more
    top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
    return tuple(np.take_along_axis(x, top, 1) for x in (ids, scores, *more))


def _scores(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Cosine of each query with its ids; -2 where the id is -1."""
    out = np.full(ids.shape, -2, np.float32)
    row, column = np.nonzero(ids >= 0)
    for start in range(0, len(row), 65536):
        r, c = row[start:start + 65536], column[start:start + 65536]
        out[r, c] = np.einsum("nd,nd->n", vectors[ids[r, c]], queries[r])
    return out


def _without_repeats(ids: np.ndarray, known: int) -> np.ndarray:
    """Columns after the first ``known``, with -1 where an id stands earlier in its row."""
    order = np.argsort(ids, axis=1, kind="stable")
    in_order = np.take_along_axis(ids, order, 1)
    repeats = np.zeros(ids.shape, bool)
    np.put_along_axis(repeats, order[:, 1:], in_order[:, 1:] == in_order[:, :-1], 1)
    return np.where(repeats, -1, ids)[:, known:]


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of up to ``width`` near nodes per query, walking one layer from ``starts``."""
    ids = np.full((len(queries), width), -1)
    ids[:, :min(width, starts.shape[1])] = starts[:, :width]
    scores, opened, active = _scores(vectors, queries, ids), ids < 0, np.arange(len(queries))
    steps = max(2, width // 8)
    while len(active):
        waiting = np.where(opened[active], -2, scores[active])
        column = np.argpartition(-waiting, min(steps, width - 1), axis=1)[:, :steps]
        going = np.take_along_axis(waiting, column, 1) > -2
        more = going.any(1)
        active, column, going = active[more], column[more], going[more]
        if not len(active):
            break
        rows = active[:, None]
        opened[rows, column] = True
        near = np.where(going[:, :, None], links[ids[rows, column]], -1).reshape(len(active), -1)
        near = _without_repeats(np.concatenate([ids[active], near], 1), width)
        found = _scores(vectors, queries[active], near)
        ids[active], scores[active], opened[active] = _best(
            np.concatenate([ids[active], near], 1), np.concatenate([scores[active], found], 1), width,
            np.concatenate([opened[active], near < 0], 1))
    return ids, scores


def _chosen(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Links of each node: half its nearest, half that are nearer to it than to any link before.

    The nearest keep groups of copies together; the others lead out of them.
    """
    ids, scores = _best(ids, scores, 3 * LINKS)
    order = np.argsort(-scores, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    among = np.matmul(vectors[ids], vectors[ids].transpose(0, 2, 1))
    apart = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        apart[:, i] = (ids[:, i] >= 0) & ~((among[:, i, :i] > scores[:, i, None]) & apart[:, :i]).any(1)
    rank = np.where(apart, np.cumsum(apart, 1) * 2, np.cumsum(~apart, 1) * 2 + 1)
    rank = np.where(ids >= 0, rank, 10_000)
    return np.take_along_axis(ids, np.argsort(rank, axis=1, kind="stable"), 1)[:, :LINKS]


class Graph:
    """Index over the rows of ``vectors`` (unit length, single precision)."""

    def __init__(self, vectors: np.ndarray, width: int = 48):
        self.vectors, n = vectors, len(vectors)
        sizes = [n]
        while sizes[-1] // LINKS >= TOP_NODES:
            sizes.append(sizes[-1] // LINKS)
        self.layers = [np.full((size, LINKS), -1) for size in sizes]
        done = 0
        while done < n:
            # A batch is no larger than what stands, and does not cross a layer's end.
            end = min([min(done + max(done, TOP_NODES), done + 1024), *(s for s in sizes if s > done)])
            self._insert(done, end, width)
            done = end

    def _insert(self, done: int, end: int, width: int) -> None:
        new = self.vectors[done:end]
        within = new @ new.T
        np.fill_diagonal(within, -2)
        beside = np.broadcast_to(np.arange(done, end), within.shape)
        beside, within = _best(np.where(within > -2, beside, -1), within, width)
        starts = self._starts(len(new), done)
        for layer in reversed(range(len(self.layers))):
            links = self.layers[layer]
            ids, scores = beam_search(self.vectors, links, new, starts, width) if done else (starts[:, :0], within[:, :0])
            starts = ids
            if end > len(links):
                continue
            ids, scores = np.concatenate([ids, beside], 1), np.concatenate([scores, within], 1)
            if ids.shape[1] < LINKS:
                pad = ((0, 0), (0, LINKS - ids.shape[1]))
                ids, scores = np.pad(ids, pad, constant_values=-1), np.pad(scores, pad, constant_values=-2)
            links[done:end] = _chosen(self.vectors, ids, scores)
            self._link_back(links, done, end)

    def _link_back(self, links: np.ndarray, done: int, end: int) -> None:
        """Offer the new nodes to the nodes they chose."""
        source, column = np.nonzero(links[done:end] >= 0)
        source += done
        target = links[source, column]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        kept = place < 2 * LINKS
        offered = np.full((len(nodes), 2 * LINKS), -1)
        offered[np.repeat(np.arange(len(nodes)), counts)[kept], place[kept]] = source[kept]
        for start in range(0, len(nodes), 1024):
            part = nodes[start:start + 1024]
            ids = np.concatenate([links[part], offered[start:start + 1024]], 1)
            ids = _without_repeats(np.concatenate([part[:, None], ids], 1), 1)
            links[part] = _chosen(self.vectors, ids, _scores(self.vectors, self.vectors[part], ids))

    def _starts(self, queries: int, nodes: int) -> np.ndarray:
        return np.broadcast_to(np.arange(min(TOP_NODES, nodes)), (queries, min(TOP_NODES, nodes)))

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and cosines of about the ``width`` nearest nodes of each query."""
        ids = self._starts(len(queries), len(self.vectors))
        for layer in reversed(range(1, len(self.layers))):
            ids, _ = beam_search(self.vectors, self.layers[layer], queries, ids, 8)
        return beam_search(self.vectors, self.layers[0], queries, ids, width)
