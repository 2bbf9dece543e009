"""A random projection forest with best-first leaf traversal for approximate nearest neighbor search.

All nodes at the same level of a tree share a random direction and split at the median of their rows' projections, as
in Hyvönen et al., "Fast Nearest Neighbor Search through Sparse Random Projections and Voting" (2016). An extra
coordinate gives all vectors the same norm, which reduces maximum inner product search to nearest neighbor search
(Bachrach et al., 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_SEED = 0


@dataclass(frozen=True)
class Forest:
    """Random projection trees, with ``directions`` indexed by (tree, level, coordinate) and ``splits`` by (tree, node).

    The root of a tree is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. Leaves are numbered
    from 0 across all trees, and ``sampled_rows`` holds the number of sample rows in each leaf. ``radius`` is the
    maximum vector norm.
    """

    directions: np.ndarray
    splits: np.ndarray
    sampled_rows: np.ndarray
    radius: float

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, trees: int, depth: int) -> "Forest":
        """Fit trees that partition ``sample`` evenly across their leaves. Requires at least ``2 ** depth`` rows."""
        rng = np.random.default_rng(_SEED)
        num_dims = sample.shape[1] + 1
        # Orthogonal directions make the trees' errors independent.
        bases = [
            np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
            for _ in range(trees * depth // num_dims + 1)
        ]
        all_directions = np.vstack(bases)[: trees * depth].reshape(
            trees, depth, num_dims
        )
        forest = cls(
            all_directions,
            np.zeros((trees, 1 << depth)),
            np.zeros(trees << depth, np.int32),
            radius,
        )

        augmented = forest._lift(sample[: len(sample) >> depth << depth])
        for directions, splits in zip(forest.directions, forest.splits, strict=True):
            node_rows = np.arange(len(augmented))[None]
            for direction in directions:
                projections, (num_nodes, size) = augmented @ direction, node_rows.shape
                node_rows = np.take_along_axis(
                    node_rows, np.argsort(projections[node_rows], axis=1), axis=1
                )
                splits[num_nodes : 2 * num_nodes] = projections[
                    node_rows[:, size // 2 - 1 : size // 2 + 1]
                ].mean(axis=1)
                node_rows = node_rows.reshape(2 * num_nodes, -1)
        np.add.at(forest.sampled_rows, forest.leaves_of(sample), 1)
        return forest

    @property
    def dimensions(self) -> int:
        return self.directions.shape[2] - 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        (num_trees, num_leaves), augmented = self.splits.shape, self._lift(vectors)
        nodes = np.ones((len(vectors), num_trees), np.int32)
        for level in range(self.directions.shape[1]):
            nodes = 2 * nodes + (
                augmented @ self.directions[:, level].T
                > self.splits[np.arange(num_trees), nodes]
            )
        return nodes + num_leaves * (np.arange(num_trees, dtype=np.int32) - 1)

    def visiting_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        A single priority queue holds the unvisited branches of all trees. A branch's cost is the sum of squared
        distances from the query to the splits crossed to reach it, so the search favors the smallest margins.
        """
        projections = (
            self.directions[..., :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        num_trees, num_leaves = self.splits.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self.splits.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + num_leaves * (tree - 1)

    def route(self, query: np.ndarray, min_leaves: int, min_rows: int) -> list[int]:
        """Return the first ``min_leaves`` leaves to probe, plus any needed to guarantee ``min_rows`` distinct rows."""
        (num_trees, num_leaves), leaf_order = self.splits.shape, self.visiting_order(
            query
        )
        probe_leaves, rows_by_tree = [], [0] * num_trees
        for leaf in leaf_order:
            probe_leaves.append(leaf)
            rows_by_tree[leaf // num_leaves] += self.sampled_rows.item(leaf)
            if rows_by_tree[leaf // num_leaves] >= min_rows:
                break
        return [
            *probe_leaves,
            *islice(leaf_order, max(min_leaves - len(probe_leaves), 0)),
        ]

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
        )
