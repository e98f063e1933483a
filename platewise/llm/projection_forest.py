"""A forest of random-projection trees, searched best-first with one priority queue shared by all trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def embeddings_to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length embeddings to a float64 matrix with one row per embedding."""
    return (
        embeddings.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings) or 1, -1)
    )


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees in heap layout: the root is 1 and node ``n`` has children ``2n`` and ``2n + 1``.

    A vector goes to the right child if its projection onto the node's unit direction exceeds the node's
    threshold. Leaf ids are unique across the forest.
    """

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Fit a forest, splitting each node at its median along the line between two of its sampled vectors.

        Such directions follow the data distribution. A node without two distinct vectors uses a random direction.
        """
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(trees, 2**depth, sample.shape[1]))
        thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            vectors_by_node = {1: sample}
            for node in range(1, 2**depth):
                vectors = vectors_by_node.pop(node)
                direction = directions[tree, node]
                if len(vectors):
                    differences = vectors - rng.choice(vectors)
                    if differences.any():
                        direction[:] = rng.choice(differences[differences.any(axis=1)])
                direction /= np.linalg.norm(direction)
                projections = vectors @ direction
                thresholds[tree, node] = np.median(projections) if len(vectors) else 0
                goes_right = projections > thresholds[tree, node]
                vectors_by_node[2 * node], vectors_by_node[2 * node + 1] = (
                    vectors[~goes_right],
                    vectors[goes_right],
                )
        return cls(directions, thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector with its leaf id in each tree."""
        num_trees, leaves_per_tree = self.thresholds.shape
        nodes = np.ones((num_trees, len(vectors)), np.int32)
        for tree, current_nodes in enumerate(nodes):
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", vectors, self.directions[tree, current_nodes]
                )
                current_nodes[:] = 2 * current_nodes + (
                    projections > self.thresholds[tree, current_nodes]
                )
            current_nodes += (tree - 1) * leaves_per_tree
        return nodes.T

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        return (leaf for leaf, _ in self.detours(query))

    def detours(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield ``(leaf, cost)`` for all leaves, lowest cost first.

        The cost is the sum of squared distances from the query to the splits that separate it from the leaf.
        """
        num_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.directions[tree, node] @ query - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree, cost
