"""Growing a classifying forest on long sparse vectors without negative values, such as those of texts.

MLlib makes every row dense and shuffles full histograms. Here each level is one shuffle: blocks of rows count
only their entries in the features that a node tries, and the zeros follow from the node's totals.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.batches import sparse_entries
from signalmill.models.trees import (
    LEAF,
    TreeParams,
    feature_index_dtype,
    bootstrap_counts,
)
from signalmill.operators.execution import materialize, union_all
from signalmill.operators.sampling import SEED

_ROWS_PER_BLOCK = 20_000
_MIN_BLOCKS = 8
# A split must lower the impurity by more than this share of the node's weight.
_ROUNDING_TOLERANCE = 1e-9

_COUNT_FIELDS = ("members", "member_counts", "cells", "cell_counts")
_LEVEL_SCHEMA = "tree bigint, routes binary, nodes binary"
_ROUTE_DTYPE = np.dtype([("feature", "<i4"), ("cut", "u1")])


class _Block(NamedTuple):
    """Binned rows, and for each tree every row's place among the nodes of the current level, or -1."""

    keys: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    bins: np.ndarray
    places: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.arange(len(self.keys)).repeat(self.lengths)


def grow_trees(
    session: SparkSession,
    rows: DataFrame,
    row_count: int,
    growth: TreeParams,
    cuts: Sequence[Sequence[float]],
) -> DataFrame:
    """From (id, label, vector), the nodes of each ``tree`` as one ``content`` per level."""
    context, levels = session.sparkContext, []
    cached = [
        _build_blocks(rows, row_count, growth, build_bin_edge_matrix(cuts)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    schema = f"tree bigint, {', '.join(f'{name} binary' for name in _COUNT_FIELDS)}"
    try:
        for depth in range(growth.depth + 1):
            counts = session.createDataFrame(
                cached[-1].flatMap(partial(_compute_block_counts, growth, depth)),
                schema,
            )
            by_tree = counts.repartition(context.defaultParallelism, "tree").groupBy(
                "tree"
            )
            level = materialize(
                by_tree.applyInArrow(_make_splitter(growth, depth), _LEVEL_SCHEMA)
            )
            levels.append(
                level.select(
                    "tree", F.lit(depth).alias("depth"), F.col("nodes").alias("content")
                )
            )
            routes = {
                tree: np.frombuffer(own, _ROUTE_DTYPE)
                for tree, own in level.select("tree", "routes").collect()
            }
            if all((own["cut"] == LEAF).all() for own in routes.values()):
                break
            if len(cached) > 1:
                cached.pop(0).unpersist()
            descended = cached[-1].map(
                partial(_route_to_children, growth, context.broadcast(routes))
            )
            cached.append(descended.persist(StorageLevel.MEMORY_AND_DISK))
    finally:
        for blocks in cached:
            blocks.unpersist()
    return union_all(levels)


def number_nodes(growth: TreeParams, levels: pa.Table) -> np.ndarray:
    """All nodes of one ``grown`` tree, with their numbers."""
    numbers, parts = np.array([1]), []
    for content in levels.sort_by("depth")["content"]:
        parts.append(
            nodes := np.frombuffer(content.as_buffer(), growth.node_type).copy()
        )
        nodes["number"] = numbers
        numbers = (2 * numbers[nodes["cut"] != LEAF, None] + [0, 1]).ravel()
    return np.concatenate(parts)


def build_bin_edge_matrix(cuts: Sequence[Sequence[float]]) -> np.ndarray:
    """One line of cuts per feature, filled up with infinity to a power of two."""
    matrix = np.full((len(cuts), 1 << max(map(len, cuts)).bit_length()), np.inf)
    for line, own in zip(matrix, cuts):
        line[: len(own)] = own
    return matrix


def assign_bins(
    features: np.ndarray, values: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """The bin of every entry, by bisection in a ``cut_matrix``."""
    bins = np.zeros(len(values), np.intp)
    step = cuts.shape[1]
    while step := step // 2:
        bins += step * (cuts[features, bins + step - 1] < values)
    return bins.astype(np.uint8)


def _build_blocks(
    rows: DataFrame, row_count: int, growth: TreeParams, cuts: np.ndarray
) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in filter(len, batches):
            owners, features, values = sparse_entries(batch["vector"])
            kept = np.flatnonzero(bins := assign_bins(features, values, cuts))
            lengths = np.bincount(owners[kept], None, len(batch))
            features = features[kept].astype(feature_index_dtype(growth.width))
            parts.append(
                (
                    np.array(batch["key"]),
                    np.array(batch["label"]),
                    lengths,
                    features,
                    bins[kept],
                )
            )
        if parts:
            keys, *others = map(np.concatenate, zip(*parts))
            places = (
                np.array(
                    [bootstrap_counts(keys, tree) > 0 for tree in range(growth.trees)],
                    np.int8,
                )
                - 1
            )
            yield pa.record_batch(
                {"block": [cloudpickle.dumps(_Block(keys, *others, places))]}
            )

    dealt = rows.repartition(
        max(math.ceil(row_count / _ROWS_PER_BLOCK), _MIN_BLOCKS), "id"
    )
    packed = dealt.select(F.xxhash64("id").alias("key"), "label", "vector").mapInArrow(
        pack, "block binary"
    )
    return packed.rdd.map(lambda row: cloudpickle.loads(row.block))


def _permute_features(growth: TreeParams, depth: int) -> np.ndarray:
    """The features in a random order. Each node of the level tries a run of them, which may wrap around."""
    return np.random.default_rng([SEED, depth]).permutation(growth.width)


def _sample_feature_offsets(
    growth: TreeParams, depth: int, tree: int, nodes: int
) -> np.ndarray:
    return (
        np.random.default_rng([SEED, depth, tree + 1]).random(nodes) * growth.width
    ).astype(np.intp)


def _compute_block_counts(
    growth: TreeParams, depth: int, block: _Block
) -> Iterator[tuple]:
    """For each tree, the drawn rows by node and class, and their entries by node, tried feature, class and bin."""
    tried = growth.features_per_node
    classes = len(growth.class_weights)
    stride = 2 * growth.width
    positions = _permute_features(growth, depth).argsort().take(block.features)
    entries = (block.owners * stride + positions) * growth.bins + (
        growth.bins - 1 - block.bins
    )
    entries = np.sort(
        np.concatenate(
            [entries, entries[positions < tried] + growth.width * growth.bins]
        )
    )
    spots, bins_from_top = np.divmod(entries, growth.bins)
    for tree, places in enumerate(block.places):
        if not len(rows := np.flatnonzero(places >= 0)):
            continue
        nodes = places[rows].astype(np.int64)
        labels = block.labels[rows]
        drawn = bootstrap_counts(block.keys[rows], tree)
        starts = (
            rows * stride
            + _sample_feature_offsets(growth, depth, tree, nodes.max() + 1)[nodes]
        )
        firsts = spots.searchsorted(starts)
        lengths = spots.searchsorted(starts + tried * (depth < growth.depth)) - firsts
        owners = np.arange(len(rows)).repeat(lengths)
        found = np.arange(len(owners)) + (firsts + lengths - lengths.cumsum())[owners]
        slots = (nodes * tried - starts)[owners] + spots[found]
        cells = (slots * classes + labels[owners]) * growth.bins + bins_from_top[found]
        members = np.unique(
            (nodes * classes + labels).repeat(drawn), return_counts=True
        )
        counted = np.unique(cells.repeat(drawn[owners]), return_counts=True)
        yield tree, *(part.tobytes() for part in (*members, *counted))


def _make_splitter(growth: TreeParams, depth: int):
    def split(parts: pa.Table) -> pa.Table:
        tree = parts["tree"][0].as_py()
        counts = (
            np.frombuffer(b"".join(parts[name].to_pylist()), np.int64)
            for name in _COUNT_FIELDS
        )
        nodes = _level(growth, depth, tree, *counts)
        routes = nodes[["feature", "cut"]].astype(_ROUTE_DTYPE)
        return pa.table(
            {"tree": [tree], "routes": [routes.tobytes()], "nodes": [nodes.tobytes()]}
        )

    return split


def _level(
    growth: TreeParams, depth: int, tree: int, *counts: np.ndarray
) -> np.ndarray:
    """The nodes of one level, each with the split that lowers its Gini impurity most, or as a leaf."""
    members, member_counts, cells, cell_counts = counts
    tried = growth.features_per_node
    classes = len(growth.class_weights)
    nodes = np.zeros(members.max() // classes + 1, growth.node_type)
    sizes = np.bincount(members, member_counts, len(nodes) * classes).reshape(
        -1, classes
    )
    totals = sizes * growth.class_weights
    weight = totals.sum(axis=1)
    square = np.square(totals).sum(axis=1)
    nodes["cut"], nodes["value"] = LEAF, totals / weight[:, None]
    mixed = (np.count_nonzero(sizes, axis=1) > 1)[
        cells // (tried * classes * growth.bins)
    ]
    if not mixed.any():
        return nodes

    cells, same = np.unique(cells[mixed], return_inverse=True)
    moved, (runs, bins_from_top) = np.bincount(same, cell_counts[mixed]), np.divmod(
        cells, growth.bins
    )
    slots, labels = np.divmod(runs, classes)
    unit = np.take(growth.class_weights, labels)
    steps = (
        1,
        unit,
        unit * unit * (2 * _cumsum_by_group(moved, runs) - moved),
        unit * totals[slots // tried, labels],
    )
    splits, same = np.unique(slots * growth.bins + bins_from_top, return_inverse=True)
    slots, bins_from_top = np.divmod(splits, growth.bins)
    size, right, right_square, product = (
        _cumsum_by_group(np.bincount(same, moved * step), slots) for step in steps
    )
    own = slots // tried
    divides = size < sizes.sum(axis=1)[own]
    left = (square[own] - 2 * product + right_square) / np.where(
        divides, weight[own] - right, 1
    )
    gains = (left + right_square / right - (square / weight)[own]) * divides

    most = _ROUNDING_TOLERANCE * weight
    np.maximum.at(most, own, gains)
    best = np.flatnonzero(gains == most[own])
    best = best[np.diff(own[best], prepend=-1) > 0]
    split = own[best]
    positions = (
        _sample_feature_offsets(growth, depth, tree, len(nodes))[split]
        + slots[best] % tried
    )
    nodes["feature"][split] = _permute_features(growth, depth).take(
        positions, mode="wrap"
    )
    nodes["cut"][split], nodes["gain"][split] = (
        growth.bins - 2 - bins_from_top[best],
        gains[best],
    )
    nodes["value"][split] = 0
    return nodes


def _cumsum_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Running sums that begin anew with each of the ascending groups."""
    sums = values.cumsum()
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return sums - (sums[starts] - values[starts]).repeat(
        np.diff(starts, append=len(values))
    )


def _route_to_children(growth: TreeParams, routes: Broadcast, block: _Block) -> _Block:
    """The block with its rows one level further down."""
    spots = np.append(
        block.owners * growth.width + block.features, len(block.keys) * growth.width
    )
    bins = np.append(block.bins, np.uint8(0))
    places = np.full(block.places.shape, -1, np.int32)
    for tree, own in routes.value.items():
        splits = own["cut"] != LEAF
        before = block.places[tree]
        rows = np.flatnonzero((before >= 0) & splits[before])
        nodes = before[rows]
        found = spots.searchsorted(
            wanted := rows * growth.width + own["feature"][nodes]
        )
        above = (spots[found] == wanted) & (bins[found] > own["cut"][nodes])
        places[tree, rows] = (2 * splits.cumsum() - 2)[nodes] + above
    return block._replace(places=places)
