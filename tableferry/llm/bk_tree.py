"""BK-trees (Burkhard and Keller, 1973) over 64-bit values, built and searched level by level.

A tree is stored as two arrays. The first holds the node values in breadth-first order. The second
holds the edge key ``parent * FANOUT + Hamming distance to the parent`` for each non-root node. The
keys are sorted, so a node's children within a distance range form a contiguous slice.
"""

import numpy as np

from tableferry.llm.arrays import expand_ranges

FANOUT = 65


def build_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` (unsigned, non-empty) in node order, and the edge keys."""
    nodes = np.zeros(1, np.int64)
    edges = np.zeros(0, np.int64)
    pending = np.arange(1, len(values))
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        candidate_keys = parents * FANOUT + np.bitwise_count(
            values[pending] ^ values[nodes[parents]]
        )
        # The first value with each edge key becomes the child node; the rest go into its subtree.
        keys, first_idx, child_idx = np.unique(
            candidate_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + child_idx, first_idx)
        nodes = np.append(nodes, pending[first_idx])
        edges = np.append(edges, keys)
        pending = np.delete(pending, first_idx)
    return nodes, edges


def search_tree(
    node_values: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of all pairs within Hamming distance ``radius``.

    By the triangle inequality, a subtree can contain a match only if its edge distance is within
    ``radius`` of the distance from the query to the current node.
    """
    first_child = np.searchsorted(edges, np.arange(len(node_values) * FANOUT + 1)) + 1
    query_idx = np.arange(len(queries))
    node_idx = np.zeros(len(queries), np.int64)
    matches = [(query_idx[:0], node_idx[:0])]
    while len(query_idx):
        distance = np.bitwise_count(queries[query_idx] ^ node_values[node_idx]).astype(
            np.int64
        )
        matches.append((query_idx[distance <= radius], node_idx[distance <= radius]))
        start = first_child[node_idx * FANOUT + np.maximum(distance - radius, 0)]
        end = first_child[node_idx * FANOUT + np.minimum(distance + radius + 1, FANOUT)]
        query_idx = np.repeat(query_idx, end - start)
        node_idx = expand_ranges(start, end - start)
    matched_queries, matched_nodes = zip(*matches)
    return np.concatenate(matched_queries), np.concatenate(matched_nodes)
