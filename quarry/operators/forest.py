"""Saved tree ensembles as plain arrays, for predictions and explanations of whole batches inside tasks.

A prediction is explained by Shapley values. A feature that is left out follows both branches of its splits, each weighted by
its share of the training rows. All leaves of a tree are worked out at once, for every way in which a row can meet their splits.
"""

from __future__ import annotations

from math import factorial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession


class Tree(NamedTuple):
    """Nodes by number, 0 being the root. ``feature`` is -1 at leaves; ``lefts`` holds the categories that go left, or None."""

    feature: np.ndarray
    threshold: np.ndarray
    lefts: list[np.ndarray | None]
    children: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def turns(self, x: np.ndarray) -> np.ndarray:
        """For each node and row of ``x``: 0 where the row goes left at the node, 1 where it goes right."""
        right = np.zeros((len(self.feature), len(x)), np.int8)
        for node in np.flatnonzero(self.feature >= 0):
            column, left = x[:, self.feature[node]], self.lefts[node]
            right[node] = ~np.isin(column, left) if left is not None else ~(column <= self.threshold[node])
        return right

    def predict(self, x: np.ndarray) -> np.ndarray:
        turns, at, row = self.turns(x), np.zeros(len(x), np.int64), np.arange(len(x))
        while (self.feature[at] >= 0).any():
            at = np.where(self.feature[at] >= 0, self.children[at, turns[at, row]], at)
        return self.value[at]

    def paths(self) -> list[tuple[int, dict[int, list[tuple[int, int]]]]]:
        """Each leaf with the (node, turn) pairs that lead to it, by feature."""
        found, open_ = [], [(0, [])]
        while open_:
            node, steps = open_.pop()
            if self.feature[node] < 0:
                by_feature = {}
                for step in steps:
                    by_feature.setdefault(int(self.feature[step[0]]), []).append(step)
                found.append((node, by_feature))
            else:
                open_ += [(int(self.children[node, turn]), [*steps, (node, turn)]) for turn in (0, 1)]
        return found

    def share(self, steps: list[tuple[int, int]]) -> float:
        """Share of the training rows that take all these turns, as far as each node saw them."""
        return float(np.prod([self.rows[self.children[node, turn]] / self.rows[node] for node, turn in steps]))


def _leaf_effects(shares: np.ndarray) -> np.ndarray:
    """Effects of a leaf of value 1, for leaves whose m features have these ``shares`` (leaf, m).

    The result (leaf, pattern, feature) covers every pattern of features whose splits a row passes; feature k is bit k of it.
    """
    m = shares.shape[1]
    passed = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    effects = np.empty((len(shares), 1 << m, m))
    for k in range(m):
        # Coefficient s: sum over all sets of s other features that are known, the rest being left out.
        sets = np.zeros((len(shares), 1 << m, m))
        sets[..., 0] = 1
        for j in (j for j in range(m) if j != k):
            more = sets[..., :-1] * passed[:, j, None]
            sets *= shares[:, None, j, None]
            sets[..., 1:] += more
        weights = np.array([factorial(s) * factorial(m - s - 1) / factorial(m) for s in range(m)])
        effects[..., k] = (sets @ weights) * (passed[:, k] - shares[:, None, k])
    return effects


class Forest(NamedTuple):
    """Trees whose weighted predictions add up."""

    trees: list[Tree]
    weights: list[float]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sum(w * t.predict(x) for t, w in zip(self.trees, self.weights))

    def base_value(self) -> float:
        """The prediction with all features left out."""
        return sum(w * t.value[leaf] * np.prod([t.share(steps) for steps in path.values()])
                   for t, w in zip(self.trees, self.weights) for leaf, path in t.paths())

    def explain(self, x: np.ndarray) -> np.ndarray:
        """What each feature (column) adds to the prediction of each row of ``x``."""
        out = np.zeros(x.shape)
        for tree, weight in zip(self.trees, self.weights):
            turns, groups = tree.turns(x), {}
            for leaf, path in tree.paths():
                groups.setdefault(len(path), []).append((leaf, path))
            for size, leaves in groups.items():
                if not size:
                    continue
                effects = _leaf_effects(np.array([[tree.share(steps) for steps in path.values()] for _, path in leaves]))
                for (leaf, path), effect in zip(leaves, effects):
                    pattern = np.zeros(len(x), np.int64)
                    for k, steps in enumerate(path.values()):
                        pattern |= np.logical_and.reduce([turns[node] == turn for node, turn in steps]).astype(np.int64) << k
                    out[:, list(path)] += (weight * tree.value[leaf]) * effect[pattern]
        return out


def _tree(nodes: list) -> Tree:
    nodes = sorted(nodes, key=lambda n: n.id)
    split = [n.split if n.leftChild >= 0 else None for n in nodes]
    return Tree(
        feature=np.array([s.featureIndex if s else -1 for s in split]),
        threshold=np.array([s.leftCategoriesOrThreshold[0] if s and s.numCategories < 0 else np.nan for s in split]),
        lefts=[np.array(s.leftCategoriesOrThreshold) if s and s.numCategories >= 0 else None for s in split],
        children=np.array([[n.leftChild, n.rightChild] for n in nodes]),
        value=np.array([n.prediction for n in nodes]),
        rows=np.array([n.impurityStats[0] for n in nodes]))


def read_forest(spark: SparkSession, path: str, averaged: bool = True) -> Forest:
    """A saved random forest or, not ``averaged``, boosted trees. Only the model's nodes are read, whose number its depth bounds."""
    nodes: DataFrame = spark.read.parquet(f"{path}/data")
    trees = {}
    for row in nodes.collect():
        trees.setdefault(row.treeID, []).append(row.nodeData)
    weights = [1.0] * len(trees)
    if not averaged:
        weights = [w for _, w in sorted((r[0], r[2]) for r in spark.read.parquet(f"{path}/treesMetadata").collect())]
    total = len(trees) if averaged else 1
    return Forest([_tree(trees[k]) for k in sorted(trees)], [w / total for w in weights])
