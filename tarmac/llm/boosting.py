"""Gradient-boosted trees over a table of counted feature patterns.

Features with few values each have a bounded number of combinations, so all
candidates of a corpus shrink to one row per combination with its counts.
The trees are fitted on that table, and a fitted model is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Tree:
    """``feature`` <= ``cut`` leads to ``low``, anything else to ``high``; a leaf has a ``value``."""

    value: float = 0.0
    feature: str | None = None
    cut: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, x: dict[str, np.ndarray]) -> np.ndarray:
        if self.feature is None:
            return np.full(len(next(iter(x.values()))), self.value)
        return np.where(x[self.feature] <= self.cut, self.low.predict(x), self.high.predict(x))

    def column(self) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(F.col(self.feature) <= self.cut, self.low.column()).otherwise(self.high.column())


def _grow(x: dict[str, np.ndarray], g: np.ndarray, h: np.ndarray, rows: np.ndarray, depth: int) -> Tree:
    """The tree that most reduces the loss, from its first and second derivatives per row."""
    worth = lambda m: g[m].sum() ** 2 / (h[m].sum() + 1)
    best = (1e-6, None, 0)
    if depth:
        for name, values in x.items():
            for cut in np.unique(values[rows])[:-1]:
                low = rows & (values <= cut)
                best = max(best, (worth(low) + worth(rows & ~low) - worth(rows), name, int(cut)), key=lambda b: b[0])
    _, name, cut = best
    if name is None:
        return Tree(float(-g[rows].sum() / (h[rows].sum() + 1)))
    low = rows & (x[name] <= cut)
    return Tree(0.0, name, cut, _grow(x, g, h, low, depth - 1), _grow(x, g, h, rows & ~low, depth - 1))


@dataclass
class BoostedTrees:
    base: float
    trees: list[Tree] = field(default_factory=list)

    def predict(self, x: dict[str, np.ndarray]) -> np.ndarray:
        z = self.base + sum((t.predict(x) for t in self.trees), np.zeros(len(next(iter(x.values())))))
        return 1 / (1 + np.exp(-z))

    def column(self) -> Column:
        z = reduce(lambda a, b: a + b, [t.column() for t in self.trees], F.lit(self.base))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def boost(x: dict[str, np.ndarray], good: np.ndarray, total: np.ndarray, trees: int = 12, depth: int = 3,
          rate: float = 0.5) -> BoostedTrees:
    """Fit on patterns ``x`` of which ``good`` of ``total`` candidates are positive."""
    share = (good.sum() + 0.5) / (total.sum() + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    for _ in range(trees if len(total) else 0):
        p = model.predict(x)
        tree = _grow(x, total * p - good, total * p * (1 - p), np.ones(len(total), bool), depth)

        def shrink(t: Tree) -> None:
            t.value *= rate
            if t.feature is not None:
                shrink(t.low), shrink(t.high)

        shrink(tree)
        model.trees.append(tree)
    return model
