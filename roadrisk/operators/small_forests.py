"""Random forests for many small tables at once: one model per group, trained where its rows are.

A group's rows are coded as whole numbers, so its trees grow level by level with a few array operations
for all nodes of many trees together. A fitted model is plain data that holds only the nodes it has: it
can be stored in table rows and applied to new rows with ``predict``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROWS_AT_ONCE = 1_000_000  # rows of all trees that grow together


@dataclass
class Tree:
    """Nodes numbered from 0, the root.

    Rows whose ``feature`` is at most ``cut`` go to node ``child``, others to the one after it;
    ``feature`` is -1 at a leaf. ``share`` is the part of a node's training rows that are labelled 1.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray


def _impurity(ones: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Gini impurity of each part, times its size."""
    return 2 * ones * (all_ - ones) / np.maximum(all_, 1e-12)


def grow_trees(x: np.ndarray, y: np.ndarray, weights: np.ndarray, draw: np.random.Generator,
               depth: int, tries: int) -> list[Tree]:
    """A tree for each row of ``weights``, which says how often it counts each row of ``x``.

    ``x`` holds whole numbers from 0. Every node compares all cuts of ``tries`` features drawn for it.
    """
    at, row = np.nonzero(weights)  # the node of the present level that each counted row is in
    w = weights[at, row].astype(float)
    ones = w * y[row]
    owner, first = np.arange(len(weights)), 0
    levels = []
    for level in range(depth + 1):
        count = len(owner)
        total, positive = np.bincount(at, w, count), np.bincount(at, ones, count)
        feature, cut = np.full(count, -1), np.zeros(count, np.int64)
        if level < depth:
            tried = np.argsort(draw.random((count, x.shape[1])), 1)[:, :tries]
            best = _impurity(positive, total) - 1e-9  # a cut must make the parts purer
            for f in range(x.shape[1]):
                nodes = np.flatnonzero((tried == f).any(1) & (best > 0))
                if not len(nodes):
                    continue
                place = np.full(count, -1)
                place[nodes] = np.arange(len(nodes))
                own = np.flatnonzero(place[at] >= 0)
                values = int(x[:, f].max()) + 1
                shape, key = (len(nodes), values), place[at[own]] * values + x[row[own], f]
                left = np.bincount(key, w[own], len(nodes) * values).reshape(shape).cumsum(1)
                left_ones = np.bincount(key, ones[own], len(nodes) * values).reshape(shape).cumsum(1)
                right, right_ones = left[:, -1:] - left, left_ones[:, -1:] - left_ones
                found = np.where((left > 0) & (right > 0),
                                 _impurity(left_ones, left) + _impurity(right_ones, right), np.inf)
                least = found.min(1)
                better = least < best[nodes]
                best[nodes[better]] = least[better]
                feature[nodes[better]] = f
                cut[nodes[better]] = found[better].argmin(1)
        parted = feature >= 0
        child = np.where(parted, 2 * np.cumsum(parted) - 2, 0)
        levels.append((owner, feature, cut, np.where(parted, first + count + child, 0),
                       positive / total))
        if not parted.any():
            break
        going = parted[at]
        at, row, w, ones = at[going], row[going], w[going], ones[going]
        at = child[at] + (x[row, feature[at]] > cut[at])
        owner, first = np.repeat(owner[parted], 2), first + count
    owner, feature, cut, child, share = map(np.concatenate, zip(*levels))
    # Number the nodes of each tree by themselves; siblings stay neighbours.
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(weights) + 1))
    place = np.empty(len(owner), np.int64)
    place[order] = np.arange(len(owner)) - starts[owner[order]]
    child = np.where(feature >= 0, place[child], 0)
    return [Tree(*(part[order[a:b]] for part in (feature, cut, child, share)))
            for a, b in zip(starts, starts[1:])]


def fit(x: np.ndarray, y: np.ndarray, num_trees: int, seed: int, depth: int = 10) -> list[Tree]:
    """A forest: each tree sees a sample of the rows, drawn with replacement."""
    draw = np.random.default_rng(seed)
    tries = max(int(np.sqrt(x.shape[1])), 1)
    at_once = max(ROWS_AT_ONCE // len(x), 1)
    trees = []
    while len(trees) < num_trees:
        weights = np.stack([np.bincount(draw.integers(0, len(x), len(x)), minlength=len(x))
                            for _ in range(min(at_once, num_trees - len(trees)))])
        trees += grow_trees(x, y, weights, draw, depth, tries)
    return trees


def predict(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """0 or 1 for each row: whether the trees' mean share of ones is over a half."""
    total = np.zeros(len(x))
    for tree in trees:
        node = np.zeros(len(x), np.int64)
        while (going := np.flatnonzero(tree.feature[node] >= 0)).size:
            at = node[going]
            node[going] = tree.child[at] + (x[going, tree.feature[at]] > tree.cut[at])
        total += tree.share[node]
    return (total > len(trees) / 2).astype(np.int64)
