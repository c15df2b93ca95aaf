"""Cover trees over integer vectors, and dual-tree maximum inner product search.

The node-pair upper bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import io
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
MAX_CHILDREN = 16

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)

# float64 represents every integer below this exactly, with headroom for rounding in the limit check itself.
_FLOAT64_EXACT_LIMIT = 2.0**52
_ROUNDING_MARGIN = 1e-9


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Node n covers ``points[slice(*members[n])]``, all within ``radii[n]`` of the first point, its centre.
    Its children are the nodes ``range(*children[n])``. The first child shares its parent's centre (nesting),
    every point is assigned to the nearest child centre (covering), and child centres are at least as far
    apart as any point is from its own centre (separation).
    """

    ids: np.ndarray
    points: np.ndarray
    members: np.ndarray
    children: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "CoverTree":
        """Build a tree, halving the covering radius at each level or reducing it as far as ``MAX_CHILDREN`` allows."""
        order = np.arange(len(ids))
        members = [(0, len(ids))]
        children = []
        radii = []
        while len(radii) < len(members):
            start, end = members[len(radii)]
            node_points = points[order[start:end]].astype(np.float64)
            distance = _l2_norms(node_points - node_points[0])
            radius, first_child = distance.max(), len(members)
            if end - start > leaf_size and radius > 0:
                nearest_child = np.zeros(len(node_points), np.int64)
                for child in range(1, MAX_CHILDREN):
                    if distance.max() <= radius / 2:
                        break
                    new_distance = _l2_norms(
                        node_points - node_points[distance.argmax()]
                    )
                    nearest_child[new_distance < distance] = child
                    distance = np.minimum(distance, new_distance)
                order[start:end] = order[start:end][
                    np.lexsort((distance, nearest_child))
                ]
                members += pairwise(
                    [start, *(start + np.cumsum(np.bincount(nearest_child)))]
                )
            radii.append(radius)
            children.append((first_child, len(members)))
        return cls(
            ids[order],
            points[order],
            np.array(members),
            np.array(children),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting the points to the smallest integer dtype that fits."""
        min_dtype = np.min_scalar_type(
            min(int(self.points.min(initial=0)), -1 - int(self.points.max(initial=0)))
        )
        with io.BytesIO() as buffer:
            np.savez(
                buffer, **self._replace(points=self.points.astype(min_dtype))._asdict()
            )
            return buffer.getvalue()

    def is_leaf(self, nodes: np.ndarray | int) -> np.ndarray:
        return self.children[nodes, 0] == self.children[nodes, 1]

    def below(self, node: int) -> np.ndarray:
        """Return the node's children, or the node itself if it is a leaf."""
        return (
            np.array([node]) if self.is_leaf(node) else np.arange(*self.children[node])
        )


class DualTreeSearch:
    """Traverse a query tree and a data tree together to find each query's top ``k`` inner products.

    A node pair is pruned if its upper bound is below the lowest k-th best score among its queries.
    ``scored_pairs`` counts the inner products actually computed.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool):
        num_dims = min(queries.points.shape[1], data.points.shape[1])
        self._queries = queries._replace(points=queries.points[:, :num_dims])
        self._data = data._replace(points=data.points[:, :num_dims])
        self._k, self._skip_own_id = k, skip_own_id
        self._scores = np.full((len(queries.ids), k), NO_SCORE)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of the top-k matches, breaking ties by smallest data id."""
        stack = [(np.inf, 0, 0)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if bound < self._worst_score(query_node):
                continue
            query_children, data_children = self._queries.below(
                query_node
            ), self._data.below(data_node)
            for query_child, bounds in zip(
                query_children, self._bounds(query_children, data_children)
            ):
                is_candidate = bounds >= self._worst_score(query_child)
                is_base_case = (
                    is_candidate
                    & self._data.is_leaf(data_children)
                    & self._queries.is_leaf(query_child)
                )
                if is_base_case.any():
                    self._score(query_child, data_children[is_base_case])
                # Visit the pair with the highest bound first to raise the pruning threshold early.
                stack += sorted(
                    (bounds[i], query_child, data_children[i])
                    for i in np.flatnonzero(is_candidate & ~is_base_case)
                )
        rows, ranks = np.nonzero(self._scores > NO_SCORE)
        return (
            self._queries.ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        )

    def _worst_score(self, query_node: int) -> int:
        return self._scores[slice(*self._queries.members[query_node]), -1].min()

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return each node pair's score upper bound, q.r + a|r| + b|q| + ab, for centres q, r and radii a, b."""
        query_centres = self._queries.points[
            self._queries.members[query_nodes, 0]
        ].astype(np.float64)
        data_centres = self._data.points[self._data.members[data_nodes, 0]].astype(
            np.float64
        )
        query_norms = _l2_norms(query_centres)
        data_norms = _l2_norms(data_centres)
        max_norm_products = np.outer(
            query_norms + self._queries.radii[query_nodes],
            data_norms + self._data.radii[data_nodes],
        )
        bounds = (
            query_centres @ data_centres.T
            + max_norm_products * (1 + _ROUNDING_MARGIN)
            - np.outer(query_norms, data_norms)
        )
        return np.maximum(bounds, NO_SCORE)

    def _score(self, query_leaf: int, data_leaves: np.ndarray) -> None:
        rows = slice(*self._queries.members[query_leaf])
        columns = np.concatenate(
            [
                np.arange(start, end)
                for start, end in self._data.members[data_leaves].tolist()
            ]
        )
        ids = self._data.ids[columns]
        scores = _exact_inner_products(
            self._queries.points[rows], self._data.points[columns]
        )
        self.scored_pairs += scores.size
        if self._skip_own_id:
            scores[self._queries.ids[rows, None] == ids] = NO_SCORE
        candidates = np.flatnonzero((scores >= self._scores[rows, -1:]).any(axis=0))
        if len(candidates):
            all_scores = np.hstack([self._scores[rows], scores[:, candidates]])
            all_ids = np.hstack(
                [self._ids[rows], np.tile(ids[candidates], (len(scores), 1))]
            )
            top_k = np.lexsort((all_ids, ~all_scores))[:, : self._k]
            self._scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
            self._ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using fast float64 when it is lossless and big integers otherwise."""
    left_doubles = left.astype(np.float64)
    right_doubles = right.astype(np.float64)
    if (
        _l2_norms(left_doubles).max() * _l2_norms(right_doubles).max()
        < _FLOAT64_EXACT_LIMIT
    ):
        return (left_doubles @ right_doubles.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)
