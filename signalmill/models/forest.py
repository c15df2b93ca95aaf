"""Distributed training of random forests too large for the driver, stored as a table with one row per tree.

MLlib keeps every node as objects on the driver, and shuffles a histogram per node and partition regardless of
the node's row count. Here, only large nodes are split by aggregating histograms. The rows of each smaller
node are shuffled to a single task, which builds the rest of that subtree.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, SparkFiles
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import (
    as_sparse,
    from_matrix,
    sparse_entries,
    to_matrix,
)
from signalmill.models import sparse_trees, trees
from signalmill.models.catalog import MAX_NARROW_FEATURES, feature_count, is_narrow
from signalmill.models.trees import LEAF, TreeParams
from signalmill.operators.execution import materialize, union_all
from signalmill.operators.sampling import SEED, random_sort_keys
from signalmill.session import clone_session
from signalmill.sources.location import Location
from signalmill.sources.tables import write_table

# Forests that cannot exceed this many leaves are trained with MLlib.
MAX_DRIVER_LEAVES = 500_000
# Maximum row count for building a subtree in a single task.
BRANCH_ROWS = 131_072
# Approximate size of the trees held in memory per scoring pass. Larger forests take multiple passes.
BYTES_PER_PASS = 256 << 20
# Trees are broadcast up to this total size. Above it, they are distributed as files to bypass driver memory.
BYTES_PER_BROADCAST = 8 << 20

_BYTES_PER_FILE = 32 << 20
_ROWS_PER_BLOCK = 200_000
_BINS_PER_SLICE = 10_000_000
_MIN_BLOCKS = 8
# Each tree shuffles its own copy of the data, so trees are trained in batches totalling this many rows.
_WAVE_ROWS = 50_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# As in MLlib, bin edges are computed from a sample of this size. Training still uses all rows.
_BINNING_SAMPLE_ROWS = 10_000

_ARRAY_DTYPES = {
    "feature": "u1",
    "cut": "u1",
    "left": "<i4",
    "value": "<i4",
    "values": "<f8",
}
_TREES_SCHEMA = f"tree bigint, bytes bigint, gains array<double>, {', '.join(f'`{name}` binary' for name in _ARRAY_DTYPES)}"
_PARTS_SCHEMA = "tree bigint, number bigint, block bigint, content binary"
_SPLITS_SCHEMA = f"{_PARTS_SCHEMA}, feature bigint, cut bigint, sizes array<double>"
_METADATA_FILE = "forest.json"

# The (feature, cut) split of each node too large for a single task, keyed by tree ID and node ID.
TopSplits = Mapping[int, dict[int, tuple[int, int]]]


def exceeds_driver_capacity(
    settings: Mapping[str, Any], rows: DataFrame, row_count: int
) -> bool:
    """Return whether a forest with these settings should be trained as a ``StoredForest``."""
    return _is_large(settings, row_count) and is_narrow(rows)


def should_use_sparse_trees(
    settings: Mapping[str, Any], rows: DataFrame, row_count: int
) -> bool:
    """Return whether a classifier on high-dimensional vectors should be trained as a ``StoredForest``.

    The vectors must be sparse, with finite, non-negative values.
    """
    if not _is_large(settings, row_count) or feature_count(rows) <= MAX_NARROW_FEATURES:
        return False
    vector = F.unwrap_udt("features")
    is_supported = vector["indices"].isNotNull() & F.forall(
        vector["values"], lambda value: (value >= 0) & (value < math.inf)
    )
    return rows.filter(~is_supported).isEmpty()


def _is_large(settings: Mapping[str, Any], row_count: int) -> bool:
    max_leaves = settings["trees"] * min(row_count, 2 ** settings["depth"])
    return max_leaves > MAX_DRIVER_LEAVES and 2 <= settings["bins"] <= LEAF


@dataclass(frozen=True)
class StoredForest:
    """A forest stored as a table of trees, with per-feature bin edges and the number of outputs per leaf."""

    table: DataFrame
    tree_count: int
    cuts: Sequence[Sequence[float]]
    outputs: int

    @classmethod
    def fit(
        cls,
        settings: Mapping[str, Any],
        rows: DataFrame,
        row_count: int,
        class_weights: Sequence[float] = (),
    ) -> "StoredForest":
        """Fit a forest on (id, label, features) rows. If ``class_weights`` is given, labels are class indices."""
        params = TreeParams(
            settings["trees"],
            settings["depth"],
            settings["bins"],
            feature_count(rows),
            class_weights,
        )
        session = clone_session(rows.sparkSession, _SHUFFLE_CLEANUP_CONF)
        if params.width > MAX_NARROW_FEATURES:
            sparse_df = rows.select(
                "id", "label", as_sparse("features").alias("vector")
            )
            cuts = _compute_sparse_bin_edges(sparse_df, params)
            parts_df = sparse_trees.grow_trees(
                session, sparse_df, row_count, params, cuts
            )
        else:
            dense_df = rows.select(
                "id", "label", vector_to_array("features").alias("values")
            )
            cuts = compute_bin_edges(dense_df, params.bins)
            blocks_df = materialize(
                _build_blocks(dense_df, row_count, params, cuts), session
            )
            num_batches = min(
                math.ceil(params.trees * row_count / _WAVE_ROWS), params.trees
            )
            parts_df = union_all(
                _grow_tree_parts(
                    blocks_df, row_count, params, range(i, params.trees, num_batches)
                )
                for i in range(num_batches)
            )
        trees_df = _distribute_groups(parts_df, "tree").applyInArrow(
            lambda group: _assemble_tree(params, group), _TREES_SCHEMA
        )
        return cls(
            materialize(trees_df, rows.sparkSession),
            params.trees,
            cuts,
            len(class_weights) or 1,
        )

    @cached_property
    def featureImportances(self) -> DenseVector:
        """Return each feature's impurity reduction, normalized per tree and averaged across trees, as in MLlib."""
        gains = np.array([row.gains for row in self._summaries])
        importances = sum(
            (tree_gains / tree_gains.sum() for tree_gains in gains if tree_gains.any()),
            np.zeros(len(self.cuts)),
        )
        return DenseVector(importances / (importances.sum() or 1))

    def with_votes(self, rows: DataFrame, name: str) -> DataFrame:
        """Add an array column of class probabilities, or a single regression prediction, averaged across trees."""
        rows = rows.withColumn(name, F.lit([0.0] * self.outputs))
        make_udf, convert_vector = (
            (_make_sparse_vote_udf, as_sparse)
            if len(self.cuts) > MAX_NARROW_FEATURES
            else (_make_vote_udf, vector_to_array)
        )
        for pass_index, tree_batch in enumerate(self._passes):
            vote_udf = make_udf(tree_batch, self.cuts, self.outputs)
            rows = (materialize(rows) if pass_index else rows).withColumn(
                name, vote_udf(convert_vector("features"), name)
            )
        return rows.withColumn(
            name,
            F.array(*(F.col(name)[i] / self.tree_count for i in range(self.outputs))),
        )

    def save(self, path: str) -> None:
        folder = Location(self.table.sparkSession, path)
        write_table(self.table, (folder / "trees").path)
        metadata = {
            "tree_count": self.tree_count,
            "cuts": self.cuts,
            "outputs": self.outputs,
        }
        (folder / _METADATA_FILE).write_text(json.dumps(metadata))

    @classmethod
    def load(cls, folder: Location) -> "StoredForest":
        metadata = json.loads(
            (folder / _METADATA_FILE).require("Saved forest").read_text()
        )
        return cls(
            folder.spark.read.schema(_TREES_SCHEMA).parquet((folder / "trees").path),
            **metadata,
        )

    @cached_property
    def _summaries(self) -> list:
        return sorted(self.table.select("tree", "bytes", "gains").collect())

    @cached_property
    def _passes(self) -> list["Broadcast | _TreeFiles"]:
        """Split the trees into one batch per scoring pass and distribute each batch to the executors."""
        sizes_by_pass, offset = {}, 0
        for tree, size, _ in self._summaries:
            sizes_by_pass.setdefault(offset // BYTES_PER_PASS, {})[tree] = size
            offset += size
        return [self._shipped(sizes) for sizes in sizes_by_pass.values()]

    def _shipped(self, sizes: Mapping[int, int]) -> "Broadcast | _TreeFiles":
        sc = self.table.sparkSession.sparkContext
        trees_df = self.table.filter(F.col("tree").isin(list(sizes)))
        if sum(sizes.values()) <= BYTES_PER_BROADCAST:
            return sc.broadcast(_deserialize_trees(trees_df.toArrow(), len(self.cuts)))
        # Executors may fetch the files at any time, so materialize a copy that lasts until the application ends.
        files = materialize(
            trees_df.coalesce(math.ceil(sum(sizes.values()) / _BYTES_PER_FILE))
        ).inputFiles()
        for file in files:
            sc.addFile(file)
        return _TreeFiles([file.rpartition("/")[2] for file in files], len(self.cuts))


class _TreeFiles:
    """Trees distributed to executors through ``SparkFiles`` and loaded lazily by each task."""

    def __init__(self, names: Sequence[str], width: int):
        self.names = names
        self.width = width
        self._read = None

    @property
    def value(self) -> list[dict[str, np.ndarray]]:
        if self._read is None:
            readers = (
                pq.ParquetFile(SparkFiles.get(name)).iter_batches(1, use_threads=False)
                for name in self.names
            )
            self._read = _deserialize_trees(
                pa.Table.from_batches(chain.from_iterable(readers)), self.width
            )
        return self._read


def _deserialize_trees(
    stored: pa.Table, num_features: int
) -> list[dict[str, np.ndarray]]:
    """Deserialize stored trees into NumPy arrays, ordered by tree ID."""
    dtypes = _ARRAY_DTYPES | {"feature": trees.feature_index_dtype(num_features)}
    return [
        {
            name: np.frombuffer(stored[name][i].as_buffer(), dtype)
            for name, dtype in dtypes.items()
        }
        for i in stored["tree"].to_numpy().argsort().tolist()
    ]


def _make_vote_udf(
    grove: Broadcast | _TreeFiles, cuts: Sequence[Sequence[float]], outputs: int
):
    def vote(values: pa.Array, previous_votes: pa.Array) -> pa.Array:
        bins = trees.binned(to_matrix(values), cuts)
        votes = to_matrix(previous_votes)
        for tree in grove.value:
            votes += trees.predict_leaf_values(tree, bins, outputs)
        return from_matrix(votes)

    return F.arrow_udf(vote, "array<double>")


def _make_sparse_vote_udf(
    grove: Broadcast | _TreeFiles, cuts: Sequence[Sequence[float]], outputs: int
):
    bin_edges = sparse_trees.build_bin_edge_matrix(cuts)
    chunk_size = max(_BINS_PER_SLICE // len(cuts), 1)

    def vote(vectors: pa.Array, previous_votes: pa.Array) -> pa.Array:
        votes = to_matrix(previous_votes)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(votes), chunk_size)
        ):
            row_indices, feature_indices, values = sparse_entries(vectors[chunk])
            bins = np.zeros((len(votes[chunk]), len(bin_edges)), np.uint8)
            bins[row_indices, feature_indices] = sparse_trees.assign_bins(
                feature_indices, values, bin_edges
            )
            for tree in grove.value:
                votes[chunk] += trees.predict_leaf_values(tree, bins, outputs)
        return from_matrix(votes)

    return F.arrow_udf(vote, "array<double>")


def compute_bin_edges(rows: DataFrame, bins: int) -> list[list[float]]:
    """Compute approximately equal-frequency bin edges per feature, using midpoints between adjacent values."""
    return [
        _compute_column_bin_edges(column, bins)
        for column in to_matrix(_sample_column(rows, "values", bins)).T
    ]


def _compute_sparse_bin_edges(rows: DataFrame, growth: TreeParams) -> list[list[float]]:
    sample = _sample_column(rows, "vector", growth.bins)
    _, feature_indices, values = sparse_entries(sample)
    columns = np.split(
        values[feature_indices.argsort()],
        np.bincount(feature_indices, None, growth.width).cumsum()[:-1],
    )
    return [
        _compute_column_bin_edges(
            np.append(column, np.zeros(len(sample) - len(column))), growth.bins
        )
        for column in columns
    ]


def _sample_column(rows: DataFrame, column: str, bins: int) -> pa.Array:
    sample_df = rows.orderBy(*random_sort_keys("id", SEED + 3)).limit(
        max(_BINNING_SAMPLE_ROWS, bins**2)
    )
    return sample_df.select(column).toArrow()[column].combine_chunks()


def _compute_column_bin_edges(column: np.ndarray, bins: int) -> list[float]:
    distinct_values, counts = np.unique(column, return_counts=True)
    midranks = counts.cumsum()[:-1] + counts[1:] / 2
    cuts = []
    for i, midrank in enumerate(midranks.tolist()):
        if (
            len(distinct_values) <= bins
            or midrank > (len(cuts) + 1) * len(column) / bins
        ):
            cuts.append(float(distinct_values[i] / 2 + distinct_values[i + 1] / 2))
    return cuts


def _build_blocks(
    rows: DataFrame, row_count: int, growth: TreeParams, cuts: Sequence[Sequence[float]]
) -> DataFrame:
    """Pack binned rows into deterministic blocks, so the same seed produces the same trees on any cluster."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffers, row_buffers = [], []
        for batch in filter(len, batches):
            records = np.zeros(len(batch), growth.row_type)
            records["bins"], records["label"] = (
                trees.binned(to_matrix(batch["values"]), cuts),
                batch["label"].to_numpy(),
            )
            if not np.isfinite(records["label"]).all():
                raise ValueError("Labels must be finite")
            key_buffers.append(batch["key"].to_numpy().tobytes())
            row_buffers.append(records.tobytes())
        if key_buffers:
            yield pa.record_batch(
                {"keys": [b"".join(key_buffers)], "content": [b"".join(row_buffers)]}
            )

    partitioned_df = rows.repartition(
        max(math.ceil(row_count / _ROWS_PER_BLOCK), _MIN_BLOCKS), "id"
    ).sortWithinPartitions("id")
    keyed_df = partitioned_df.select(F.xxhash64("id").alias("key"), "label", "values")
    return keyed_df.mapInArrow(pack_partition, "keys binary, content binary")


def _grow_tree_parts(
    blocks_df: DataFrame, row_count: int, growth: TreeParams, tree_ids: range
) -> DataFrame:
    """Train a batch of trees and return their serialized parts: one per large node and one per remaining subtree."""
    top_splits = {tree: {} for tree in tree_ids}
    part_dfs = []
    large_nodes = set()
    small_nodes = set()
    (large_nodes if row_count > BRANCH_ROWS else small_nodes).update(
        (tree, 1) for tree in tree_ids
    )
    while large_nodes:
        histograms_df = blocks_df.mapInArrow(
            partial(
                _group_rows_by_node,
                growth,
                top_splits,
                large_nodes,
                _compute_node_histogram,
            ),
            _PARTS_SCHEMA,
        )
        splits_df = histograms_df.groupBy("tree", "number").applyInArrow(
            lambda group: _split_node(growth, group), _SPLITS_SCHEMA
        )
        splits_df = materialize(splits_df)
        large_nodes = set()
        part_dfs.append(splits_df.select("tree", "content"))
        for node in splits_df.filter(F.col("cut") != LEAF).drop("content").collect():
            top_splits[node.tree][node.number] = node.feature, node.cut
            for child_id, size in enumerate(node.sizes, start=2 * node.number):
                (large_nodes if size > BRANCH_ROWS else small_nodes).add(
                    (node.tree, child_id)
                )
    node_rows_df = blocks_df.mapInArrow(
        partial(_group_rows_by_node, growth, top_splits, small_nodes, None),
        _PARTS_SCHEMA,
    )
    subtrees_df = _distribute_groups(node_rows_df, "tree", "number").applyInArrow(
        lambda group: _grow_subtree(growth, group), _PARTS_SCHEMA
    )
    return union_all([*part_dfs, materialize(subtrees_df.select("tree", "content"))])


def _distribute_groups(df: DataFrame, *keys: str):
    """Repartition and group by ``keys``, so a few expensive groups get more tasks than their size alone would."""
    return df.repartition(
        3 * df.sparkSession.sparkContext.defaultParallelism, *keys
    ).groupBy(*keys)


def _group_rows_by_node(
    growth: TreeParams,
    crowns: TopSplits,
    wanted: set,
    summary,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's bootstrapped rows, or their ``summary``, for each (tree ID, node ID) in ``wanted``."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        keys = np.frombuffer(block["keys"], np.int64)
        rows = np.frombuffer(block["content"], growth.row_type).copy()
        columns = np.ascontiguousarray(rows["bins"].T)
        for tree in {tree for tree, _ in wanted}:
            rows["n"] = sample_counts = trees.bootstrap_counts(keys, tree)
            parts = []
            for node_id, mask in trees.route_rows(
                columns, crowns[tree], sample_counts > 0
            ):
                if (tree, node_id) in wanted and len(
                    node_rows := rows.take(np.flatnonzero(mask))
                ):
                    content = (
                        summary(growth, tree, node_id, node_rows)
                        if summary
                        else node_rows
                    )
                    parts.append(
                        {
                            "tree": tree,
                            "number": node_id,
                            "block": keys[0],
                            "content": content.tobytes(),
                        }
                    )
            if parts:
                yield pa.RecordBatch.from_pylist(parts)


def _compute_node_histogram(
    growth: TreeParams, tree: int, number: int, rows: np.ndarray
) -> np.ndarray:
    return growth.histograms(
        rows, np.zeros(len(rows), np.intp), growth.candidates(tree, np.array([number]))
    )


def _concat_parts(parts: pa.Table) -> tuple[dict, bytes]:
    """Return a node's first part and the content of all its parts, concatenated in block order."""
    sorted_parts = parts.sort_by("block").to_pylist()
    return sorted_parts[0], b"".join(part["content"] for part in sorted_parts)


def _split_node(growth: TreeParams, parts: pa.Table) -> pa.Table:
    first_part, content = _concat_parts(parts)
    histogram = (
        np.frombuffer(content)
        .reshape(len(parts), -1, 1, growth.features_per_node, growth.bins)
        .sum(axis=0)
    )
    node_ids = np.array([first_part["number"]])
    (node,), (left_size,), (right_size,) = growth.best_splits(
        node_ids, growth.candidates(first_part["tree"], node_ids), histogram
    )
    split = {
        "feature": int(node["feature"]),
        "cut": int(node["cut"]),
        "sizes": [left_size, right_size],
    }
    return pa.Table.from_pylist([{**first_part, "content": node.tobytes(), **split}])


def _grow_subtree(growth: TreeParams, parts: pa.Table) -> pa.Table:
    first_part, content = _concat_parts(parts)
    nodes = growth.branch(
        first_part["tree"],
        first_part["number"],
        np.frombuffer(content, growth.row_type),
    )
    return pa.Table.from_pylist([{**first_part, "content": nodes.tobytes()}])


def _assemble_tree(growth: TreeParams, parts: pa.Table) -> pa.Table:
    if growth.width > MAX_NARROW_FEATURES:
        nodes = sparse_trees.number_nodes(growth, parts)
    else:
        nodes = np.frombuffer(
            b"".join(sorted(parts["content"].to_pylist())), growth.node_type
        )
    dtypes = _ARRAY_DTYPES | {"feature": trees.feature_index_dtype(growth.width)}
    arrays = {
        name: array.astype(dtypes[name]).tobytes()
        for name, array in trees.compact(nodes).items()
    }
    gains = np.bincount(nodes["feature"], nodes["gain"], growth.width).tolist()
    summary = {
        "tree": parts["tree"][0].as_py(),
        "bytes": sum(map(len, arrays.values())),
        "gains": gains,
    }
    return pa.Table.from_pylist([{**summary, **arrays}])
