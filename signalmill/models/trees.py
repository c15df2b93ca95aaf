"""Task-local random forest routines: building block histograms, choosing splits and routing rows through a tree.

The root is node 1, and the children of node n are 2n and 2n + 1. All sampling is based on a hash of the tree ID
and the row key or node ID, so it is deterministic across tasks.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from signalmill.operators.sampling import SEED

# Sentinel threshold for leaves. No bin exceeds it, so a row that reaches a leaf stays there.
LEAF = 255
# A split must reduce impurity by more than this fraction of the node's squared values.
ROUNDING_TOLERANCE = 1e-20

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_NODES_PER_SEARCH = 128
_STEPS_BETWEEN_CHECKS = 4


@dataclass(frozen=True)
class TreeParams:
    """Forest parameters and split logic, following MLlib: Gini impurity with ``class_weights``, variance without."""

    trees: int
    depth: int
    bins: int
    width: int
    class_weights: Sequence[float] = ()

    @property
    def row_type(self) -> np.dtype:
        return np.dtype(
            [
                ("bins", "u1", (self.width,)),
                ("label", "u2" if self.class_weights else "f8"),
                ("n", "u1"),
            ]
        )

    @property
    def node_type(self) -> np.dtype:
        value_field = ("value", "f8", (len(self.class_weights) or 1,))
        feature_field = ("feature", feature_index_dtype(self.width))
        return np.dtype(
            [
                ("number", "i8"),
                feature_field,
                ("cut", "u1"),
                ("gain", "f8"),
                value_field,
            ]
        )

    @property
    def features_per_node(self) -> int:
        if self.trees == 1:
            return self.width
        return math.ceil(
            math.sqrt(self.width) if self.class_weights else self.width / 3
        )

    def candidates(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample the candidate split features for each node."""
        hashes = _hash_keys(
            node_ids[:, None] * self.width + np.arange(self.width), tree_id
        )
        return hashes.argsort(axis=1)[:, : self.features_per_node]

    def histograms(
        self, rows: np.ndarray, node_indices: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Build histograms indexed by statistic, node, candidate feature and bin.

        The statistics are the row count, followed by each class's weight (classification) or by the total
        weight and the weighted label sum (regression).
        """
        (num_nodes, num_candidates), num_classes = candidates.shape, len(
            self.class_weights
        )
        total_bins = num_nodes * self.bins
        row_offsets = np.arange(len(rows)) * rows.itemsize
        row_bytes = rows.view(np.uint8)
        labels = rows["label"]
        weights = rows["n"].astype(float)
        node_offsets = node_indices * self.bins
        weighted_values = weights * (
            np.take(self.class_weights, labels) if num_classes else labels
        )
        histograms = np.empty(
            (1 + (num_classes or 2), num_nodes, num_candidates, self.bins)
        )
        for candidate_index, features in enumerate(candidates.T):
            histogram_keys = node_offsets + row_bytes.take(
                row_offsets + features.take(node_indices)
            )
            if num_classes:
                sums = [
                    np.bincount(
                        labels.astype(np.intp) * total_bins + histogram_keys,
                        weighted_values,
                        num_classes * total_bins,
                    )
                ]
            else:
                sums = [
                    np.bincount(histogram_keys, weights, total_bins),
                    np.bincount(histogram_keys, weighted_values, total_bins),
                ]
            histograms[:, :, candidate_index] = np.concatenate(
                [np.bincount(histogram_keys, None, total_bins), *sums]
            ).reshape(-1, num_nodes, self.bins)
        return histograms

    def best_splits(
        self, node_ids: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple:
        """Return the nodes, each with its best split or as a leaf, and their left and right row counts."""
        left_stats = histograms.cumsum(axis=3)
        right_stats = left_stats[..., -1:] - left_stats
        (
            (left_weight, left_mean),
            (right_weight, right_mean),
            (node_weight, node_mean),
        ) = map(self._means, (left_stats, right_stats, left_stats[:, :, 0, -1]))
        gains = (
            ((left_mean - right_mean) ** 2).sum(axis=0) * left_weight * right_weight
        ).reshape(len(node_ids), -1)
        node_indices, (candidate_indices, thresholds) = np.arange(
            len(node_ids)
        ), np.divmod(gains.argmax(axis=1), self.bins)
        best_gains = gains.max(axis=1) / node_weight
        is_split = (
            best_gains > ROUNDING_TOLERANCE * node_weight * (node_mean**2).sum(axis=0)
        ) & (node_ids < 1 << self.depth)
        nodes = np.zeros(len(node_ids), self.node_type)
        nodes["feature"], nodes["cut"] = candidates[
            node_indices, candidate_indices
        ] * is_split, np.where(is_split, thresholds, LEAF)
        nodes["number"], nodes["gain"], nodes["value"] = (
            node_ids,
            best_gains * is_split,
            np.where(is_split, 0, node_mean).T,
        )
        return (
            nodes,
            left_stats[0, node_indices, candidate_indices, thresholds],
            right_stats[0, node_indices, candidate_indices, thresholds],
        )

    def branch(self, tree_id: int, node_id: int, rows: np.ndarray) -> np.ndarray:
        """Grow the subtree rooted at ``node_id`` from the rows that reach it, and return its nodes."""
        node_ids = np.array([node_id])
        node_indices = np.zeros(len(rows), np.intp)
        levels = []
        while len(node_ids):
            nodes = self._level(tree_id, node_ids, rows, node_indices)
            levels.append(nodes)
            is_split = nodes["cut"] != LEAF
            active_rows = np.flatnonzero(is_split.take(node_indices))
            rows = rows.take(active_rows)
            node_indices = node_indices.take(active_rows)
            feature_bins = rows.view(np.uint8).take(
                np.arange(len(rows)) * rows.itemsize
                + nodes["feature"].take(node_indices)
            )
            node_indices = (2 * is_split.cumsum() - 2).take(node_indices) + (
                feature_bins > nodes["cut"].take(node_indices)
            )
            node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        return np.concatenate(levels)

    def _level(
        self,
        tree_id: int,
        node_ids: np.ndarray,
        rows: np.ndarray,
        node_indices: np.ndarray,
    ) -> np.ndarray:
        """Find one level's splits in batches. Nodes at maximum depth need only one histogram, for the leaf value."""
        candidates = self.candidates(tree_id, node_ids)[
            :, : 1 if node_ids[0] >= 1 << self.depth else None
        ]
        histograms = self.histograms(rows, node_indices, candidates)
        batches = (
            slice(start, start + _NODES_PER_SEARCH)
            for start in range(0, len(node_ids), _NODES_PER_SEARCH)
        )
        return np.concatenate(
            [
                self.best_splits(
                    node_ids[batch], candidates[batch], histograms[:, batch]
                )[0]
                for batch in batches
            ]
        )

    def _means(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight, totals = (
            (stats[1:].sum(axis=0), stats[1:])
            if self.class_weights
            else (stats[1], stats[2:])
        )
        return weight, totals / np.where(weight > 0, weight, 1)


def feature_index_dtype(num_features: int) -> np.dtype:
    return np.min_scalar_type(num_features - 1).newbyteorder("<")


def binned(values: np.ndarray, bin_edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin index of each value. A value equal to a bin edge falls in the lower bin."""
    return np.column_stack(
        [
            np.searchsorted(feature_edges, column).astype(np.uint8)
            for feature_edges, column in zip(bin_edges, values.T)
        ]
    )


def bootstrap_counts(keys: np.ndarray, tree_id: int) -> np.ndarray:
    """Return how many times each row appears in the tree's Poisson bootstrap sample."""
    hashes = (_hash_keys(keys, tree_id) >> 32).astype(np.uint32)
    return sum(
        (hashes > int(probability * 2**32)).view(np.uint8)
        for probability in _POISSON_CDF
    )


def route_rows(
    columns: np.ndarray,
    splits: Mapping[int, tuple],
    row_mask: np.ndarray,
    node_id: int = 1,
) -> Iterator[tuple]:
    """Route rows through the known ``splits``, yielding each frontier node's ID and row mask."""
    if node_id not in splits:
        yield node_id, row_mask
        return
    feature, threshold = splits[node_id]
    goes_right = columns[feature] > threshold
    yield from route_rows(columns, splits, row_mask & ~goes_right, 2 * node_id)
    yield from route_rows(columns, splits, row_mask & goes_right, 2 * node_id + 1)


def compact(nodes: np.ndarray) -> dict[str, np.ndarray]:
    """Convert a tree's nodes to arrays: ``left`` is the left child's index, and ``value`` indexes into ``values``."""
    nodes = nodes[nodes["number"].argsort()]
    is_split = nodes["cut"] != LEAF
    values, value_indices = np.unique(
        nodes["value"],
        axis=0 if nodes["value"].shape[1] > 1 else None,
        return_inverse=True,
    )
    left_indices = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(nodes)))
    return {
        "feature": nodes["feature"],
        "cut": nodes["cut"],
        "left": left_indices,
        "value": value_indices.ravel(),
        "values": values,
    }


def predict_leaf_values(
    tree: Mapping[str, np.ndarray], bins: np.ndarray, num_outputs: int
) -> np.ndarray:
    """Return the value of the leaf that each row reaches in a ``compact`` tree."""
    flat_bins = bins.ravel()
    leaf_indices = np.zeros(len(bins), np.intp)
    active_rows = np.arange(len(bins))
    node_indices = leaf_indices.copy()
    while len(active_rows):
        row_offsets = active_rows * bins.shape[1]
        for _ in range(_STEPS_BETWEEN_CHECKS):
            goes_right = flat_bins.take(
                row_offsets + tree["feature"].take(node_indices)
            ) > tree["cut"].take(node_indices)
            node_indices = np.add(
                tree["left"].take(node_indices), goes_right, dtype=np.intp
            )
        leaf_indices[active_rows] = node_indices
        non_leaf_positions = np.flatnonzero(tree["cut"].take(node_indices) != LEAF)
        active_rows = active_rows.take(non_leaf_positions)
        node_indices = node_indices.take(non_leaf_positions)
    return (
        tree["values"]
        .reshape(-1, num_outputs)
        .take(tree["value"].take(leaf_indices), axis=0)
    )


def _hash_keys(keys: np.ndarray, tree_id: int) -> np.ndarray:
    """Hash 64-bit keys with SplitMix64, using a separate stream for each tree."""
    state = keys.view(np.uint64) + np.uint64(
        (SEED + tree_id) * 0x9E3779B97F4A7C15 % 2**64
    )
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31
