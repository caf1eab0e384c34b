"""A small classification tree, grown on a labelled table that fits on a page."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    share: float
    feature: int = -1
    most: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _impurity(ones: np.ndarray, count: np.ndarray) -> np.ndarray:
    share = ones / count
    return count * share * (1 - share)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """Split where impurity falls most, until leaves are pure; among equal splits the first feature wins."""
    share = float(labels.mean())
    best, gain = None, 1e-9
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            order = np.argsort(rows[:, feature], kind="stable")
            value, label = rows[order, feature], labels[order]
            cut = np.flatnonzero(value[1:] > value[:-1]) + 1
            if len(cut):
                ones = np.cumsum(label)[cut - 1]
                left = _impurity(ones, cut) + _impurity(label.sum() - ones, len(label) - cut)
                at = int(left.argmin())
                won = len(label) * share * (1 - share) - left[at]
                if won > gain:
                    best, gain = (feature, float(value[cut[at] - 1] + value[cut[at]]) / 2), won
    if best is None:
        return Node(share)
    low = rows[:, best[0]] <= best[1]
    return Node(share, *best, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


def predict(tree: Node, rows: np.ndarray) -> np.ndarray:
    """Share of label 1 in the leaf each row falls into."""
    if tree.low is None:
        return np.full(len(rows), tree.share)
    low = rows[:, tree.feature] <= tree.most
    out = np.empty(len(rows))
    out[low], out[~low] = predict(tree.low, rows[low]), predict(tree.high, rows[~low])
    return out
