"""A small binary decision tree, fitted by Gini impurity and applied as a Spark expression."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Internal node: rows go to ``low`` if the feature is <= ``threshold``, else to ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int = 12, split_cost: int = 6
) -> Tree:
    """Fit a tree greedily, pruning subtrees that fix at most ``split_cost`` errors per split.

    Ties are broken by the lowest feature index, so fitting is deterministic.
    """

    def build_subtree(
        rows: np.ndarray, labels: np.ndarray, depth: int
    ) -> tuple[Tree, int]:
        n_positive = int(labels.sum())
        leaf = 2 * n_positive > len(labels)
        n_errors = min(n_positive, len(labels) - n_positive)
        if depth == max_depth or n_errors <= split_cost:
            return leaf, n_errors
        splits = (_find_best_split(values, labels) for values in rows.T)
        impurity, feature, threshold = min((i, f, t) for f, (i, t) in enumerate(splits))
        if np.isinf(impurity):
            return leaf, n_errors
        is_low = rows[:, feature] <= threshold
        (low, high), costs = zip(
            *(
                build_subtree(rows[mask], labels[mask], depth + 1)
                for mask in (is_low, ~is_low)
            )
        )
        cost = sum(costs) + split_cost
        return (
            (Split(feature, threshold, low, high), cost)
            if cost < n_errors
            else (leaf, n_errors)
        )

    return build_subtree(rows, labels, 0)[0]


def tree_to_column(tree: Tree, get_feature: Callable[[int], Column]) -> Column:
    """Return the prediction as nested conditions. ``get_feature`` maps an index to its column."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = get_feature(tree.feature) <= tree.threshold
    return when(is_low, tree_to_column(tree.low, get_feature)).otherwise(
        tree_to_column(tree.high, get_feature)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values, n_low = values[order], np.arange(1, len(values))
    n_pos_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[values[1:] == values[:-1]] = np.inf
    best_index = impurity.argmin()
    return (
        float(impurity[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
