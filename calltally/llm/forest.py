"""A random projection forest for approximate nearest neighbour search over unit vectors.

All nodes on one level of a tree project on the same random direction and split at their own median (Hyvönen et al.,
"Fast Nearest Neighbor Search through Sparse Random Projections and Voting", 2016). One matrix product then routes a
batch of vectors through all trees, and the forest stays small regardless of how many vectors it indexes.

Nodes use 1-based binary heap indexing. Leaf ids are sequential across the forest, tree by tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Minimum average number of sample vectors per node required to fit per-node medians on a level.
MIN_NODE_SAMPLE = 8


@dataclass(frozen=True)
class Forest:
    #: Projection directions, shape (trees, levels, dimensions).
    directions: np.ndarray
    #: Per-node split thresholds for the upper levels, shape (trees, nodes).
    node_splits: np.ndarray
    #: Shared split thresholds for levels with too few samples per node, shape (trees, levels).
    level_splits: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Draw random projection directions and fit median splits to a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        directions = rng.normal(size=(trees, depth, dimensions))
        # Make each tree's directions orthogonal as far as the dimensions allow, so squared margins sum to a distance.
        for start in range(0, depth, dimensions):
            block = directions[:, start : start + dimensions]
            block[:] = np.linalg.qr(block.transpose(0, 2, 1))[0].transpose(0, 2, 1)
        fitted_levels = min(depth, (len(sample) // MIN_NODE_SAMPLE).bit_length())
        node_splits = np.zeros((trees, 1 << fitted_levels))
        level_splits = np.zeros((trees, depth))
        for tree in range(trees if depth else 0):
            projections = directions[tree] @ sample.T
            level_splits[tree] = np.median(projections, axis=1)
            nodes = np.ones(len(sample), np.int64)
            for level, values in enumerate(projections[:fitted_levels]):
                node_splits[tree, 1 << level : 2 << level] = level_splits[tree, level]
                sorted_values = values[np.lexsort((values, nodes))]
                nonempty_nodes, sizes = np.unique(nodes, return_counts=True)
                starts = sizes.cumsum() - sizes
                # Split midway between two projections, so rounding cannot move either across the threshold.
                lower_idx = starts + np.maximum(sizes // 2 - 1, 0)
                upper_idx = starts + sizes // 2
                node_splits[tree, nonempty_nodes] = (
                    sorted_values[lower_idx] + sorted_values[upper_idx]
                ) / 2
                nodes = 2 * nodes + (values > node_splits[tree, nodes])
        return cls(directions, node_splits, level_splits)

    @property
    def trees(self) -> int:
        return self.directions.shape[0]

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @property
    def dimensions(self) -> int:
        return self.directions.shape[2]

    @property
    def leaf_count(self) -> int:
        return self.trees << self.depth

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each unit vector in each tree."""
        tree_ids = np.arange(self.trees)
        fitted_node_limit = self.node_splits.shape[1]
        nodes = np.ones((len(vectors), self.trees), np.int64)
        for level in range(self.depth):
            splits = (
                self.node_splits[tree_ids, nodes]
                if 1 << level < fitted_node_limit
                else self.level_splits[:, level]
            )
            nodes = 2 * nodes + (vectors @ self.directions[:, level].T > splits)
        return nodes + ((tree_ids - 1) << self.depth)

    def leaves_near(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order for a unit query vector.

        A priority queue shared by all trees holds the unexplored branches, ordered by the sum of squared margins of
        the splits crossed to reach them, so the leaves most likely to contain a neighbour are visited first.
        """
        projections = (self.directions @ vector).tolist()
        depth = self.depth
        fitted_node_limit = self.node_splits.shape[1]
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                split = (
                    self.node_splits.item(tree, node)
                    if node < fitted_node_limit
                    else self.level_splits.item(tree, level)
                )
                margin = projections[tree][level] - split
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + ((tree - 1) << depth)
