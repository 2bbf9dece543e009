"""The task-local part of the fingerprint self-join, which runs on subtries of bounded size."""

from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 1 << 16


class BinaryTrie(NamedTuple):
    """A path-compressed binary trie over sorted, distinct, unsigned 64-bit integers. Node 0 is the root.

    All values under a node share the prefix selected by its ``mask``. ``value`` is the smallest of them and
    ``first`` is its index. A node's children are ``child`` and ``child + 1``; ``child`` is -1 for a leaf.
    """

    first: np.ndarray
    value: np.ndarray
    mask: np.ndarray
    child: np.ndarray

    @classmethod
    def over(cls, values: np.ndarray) -> "BinaryTrie":
        levels = []
        start = np.array([0])
        stop = np.array([len(values)])
        size = 0
        while len(start):
            size += len(start)
            suffix_mask = values[start] ^ values[stop - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            splits = suffix_mask > 0
            levels.append(
                (
                    start,
                    values[start],
                    ~suffix_mask,
                    np.where(splits, size + 2 * (np.cumsum(splits) - 1), -1),
                )
            )
            middle = np.searchsorted(
                values,
                (values[start] | suffix_mask >> np.uint64(1))[splits],
                side="right",
            )
            start = np.column_stack([start[splits], middle]).ravel()
            stop = np.column_stack([middle, stop[splits]]).ravel()
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def close_pairs(
        self, left_root: int, right_root: int, max_distance: int
    ) -> np.ndarray:
        """Return the indices of all value pairs, one from each subtrie, within Hamming distance ``max_distance``.

        Both subtries are traversed together. The distance between two nodes' prefixes is a lower bound for every
        pair under them, so node pairs over the limit are pruned. Passing the same node twice performs a self-join.
        """
        matches = []
        stack = [(np.array([left_root]), np.array([right_root]))]
        while stack:
            left, right = stack.pop()
            distances = np.bitwise_count(
                (self.value[left] ^ self.value[right])
                & self.mask[left]
                & self.mask[right]
            )
            left, right = (
                left[distances <= max_distance],
                right[distances <= max_distance],
            )

            # Expand the node with the shorter prefix, which is a leaf only if both nodes are leaves.
            expand_left = self.mask[left] <= self.mask[right]
            expanded = np.where(expand_left, left, right)
            other = np.where(expand_left, right, left)
            child = self.child[expanded]
            is_self_pair = left == right
            is_leaf_pair = (child < 0) & ~is_self_pair
            matches.append(
                self.first[np.stack([left[is_leaf_pair], right[is_leaf_pair]])]
            )

            should_expand = (child >= 0) & ~is_self_pair
            self_child = child[(child >= 0) & is_self_pair]
            child = child[should_expand]
            other = other[should_expand]
            left = np.concatenate(
                [child, child + 1, self_child, self_child, self_child + 1]
            )
            right = np.concatenate(
                [other, other, self_child, self_child + 1, self_child + 1]
            )
            batches = (
                slice(start, start + _PAIRS_PER_STEP)
                for start in range(0, len(left), _PAIRS_PER_STEP)
            )
            stack += [(left[batch], right[batch]) for batch in batches]
        return np.concatenate(matches, axis=1)


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array to star edges linking each ID to the minimum ID in its connected component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(ids))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([ids, ids[root]])[:, root != np.arange(len(ids))]
