"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    when,
)

from tableferry.llm.frames import checkpoint_df, materialize
from tableferry.llm.salting import salted_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its component.

    The smallest node is the ``parent`` of all others in its component and has no row of its own.
    The number of steps is logarithmic in component size. Each step is an aggregation and a salted
    join, so no task receives all neighbours of a high-degree node, and its result is written to
    the shared folder.
    """
    left, right = edge_list.columns
    edges = edge_list.where(col(left) != col(right)).select(
        greatest(left, right).alias("node"), least(left, right).alias("parent")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(
        node_stats := checkpoint_df(_aggregate_neighbours(edges))
    ):
        edges = materialize(
            _small_star(checkpoint_df(_large_star(edges, node_stats))), "links"
        )
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components within one task, leaving fewer edges than nodes to shuffle."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``smallest`` parent (if any), ``n_parents`` and ``n_children``."""
    parent_nodes = edges.select(col("parent").alias("node"))
    return (
        edges.unionByName(parent_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("parent").alias("smallest"),
            count("parent").alias("n_parents"),
            count_if(isnull("parent")).alias("n_children"),
        )
    )


def _is_star_forest(node_stats: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    n_parents = col("n_parents")
    n_children = col("n_children")
    return node_stats.where((n_parents > 0) & (n_parents + n_children > 1)).count() == 0


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = node_stats.where(col("n_children") > 0).select(
        col("node").alias("parent"),
        coalesce("smallest", "node").alias("smallest"),
        col("n_children").alias("n_rows"),
    )
    joined = salted_join(
        edges, min_parents.drop("n_rows"), "parent", min_parents, ["node"]
    )
    return joined.select("node", col("smallest").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    min_parent = F.min("parent").alias("smallest")
    n_rows = count("*").alias("n_rows")
    min_parents = checkpoint_df(edges.groupBy("node").agg(min_parent, n_rows))
    joined = salted_join(
        edges, min_parents.drop("n_rows"), "node", min_parents, ["parent"]
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()
