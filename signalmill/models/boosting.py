"""MLlib-style gradient-boosted trees for narrow feature vectors, with one pass per tree level shared by all fits.

MLlib runs a shuffle for every level of every tree of every fit. Here, tasks cache their binned rows and aggregate
the histograms of all fits at once. Trees are complete binary trees: the root is node 1, the children of node n
are 2n and 2n + 1, and a node that does not split routes all its rows to the left child.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from signalmill.functions.batches import to_matrix
from signalmill.models.forest import compute_bin_edges
from signalmill.models.trees import LEAF, ROUNDING_TOLERANCE, binned
from signalmill.operators.execution import map_concurrently
from signalmill.sources.location import Location

# Fits with fewer rows or deeper trees fall back to MLlib.
MIN_ROWS = 30_000
MAX_DEPTH = 6

_ROWS_PER_BLOCK = 200_000
_MIN_BLOCKS = 6
_REDUCE_FAN_IN = 32
# At this interval, recompute the margins from the initial blocks and all trees to keep the lineage short.
_TREES_PER_CHECKPOINT = 20
_METADATA_FILE = "boosted.json"


@dataclass(frozen=True)
class FitSpec:
    """The hyperparameters, row filter and target of one fit. The target is numeric, or -1/1 if ``classifies``."""

    settings: Mapping[str, Any]
    where: Column
    target: Column
    classifies: bool = False


class Tree(NamedTuple):
    """The split feature, threshold bin and impurity reduction by node id, and each leaf's margin contribution."""

    features: list[int]
    cuts: list[int]
    gains: list[float]
    values: list[float]

    def places(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's zero-based node index within the level below the last splits."""
        flat_bins = bins.ravel()
        offsets = np.arange(len(bins)) * bins.shape[1]
        node_ids = np.ones(len(bins), np.intp)
        features = np.array(self.features)
        cuts = np.array(self.cuts, np.uint8)
        for _ in range(len(cuts).bit_length() - 1):
            goes_right = flat_bins.take(offsets + features.take(node_ids)) > cuts.take(
                node_ids
            )
            node_ids += node_ids + goes_right
        return node_ids - len(cuts)


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted tree ensemble with per-feature bin edges. The settings determine the number and size of the trees."""

    cuts: Sequence[Sequence[float]]
    trees: Sequence[Tree]

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total impurity reduction across all trees, as in MLlib's GBT models."""
        gains = sum(
            np.bincount(tree.features, tree.gains, len(self.cuts))
            for tree in self.trees
        )
        return DenseVector(gains / (gains.sum() or 1))

    def margin(self) -> Column:
        """Sum the tree outputs for ``features``: the regression prediction, or half the positive-class log-odds."""
        cuts, trees = self.cuts, self.trees

        def margins(values: pa.Array) -> pa.Array:
            return pa.array(
                _add_tree_predictions(
                    np.zeros(len(values)), trees, binned(to_matrix(values), cuts)
                )
            )

        return F.arrow_udf(margins, "double")(vector_to_array("features"))

    def save(self, folder: Location) -> None:
        (folder / _METADATA_FILE).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, folder: Location) -> "BoostedTrees":
        metadata = json.loads(
            (folder / _METADATA_FILE).require("Saved boosted trees").read_text()
        )
        return cls(metadata["cuts"], [Tree(*tree) for tree in metadata["trees"]])


def shares_passes(settings: Mapping[str, Any], row_count: int) -> bool:
    """Return whether to use ``fit_boosted`` for these settings and row count, assuming narrow feature vectors."""
    within_limits = (
        1 <= settings["depth"] <= MAX_DEPTH and 2 <= settings["bins"] <= LEAF
    )
    return (
        row_count >= MIN_ROWS
        and within_limits
        and settings["trees"] >= 1
        and 0 < settings["rate"] <= 1
    )


def fit_boosted(rows: DataFrame, problems: Sequence[FitSpec]) -> list[BoostedTrees]:
    """Fit one model per spec on the rows that match its filter. ``rows`` must have ``id`` and ``features``."""
    rows = rows.withColumn("values", vector_to_array("features"))
    cuts = map_concurrently(
        rows.sparkSession,
        lambda spec: compute_bin_edges(rows.filter(spec.where), spec.settings["bins"]),
        problems,
    )
    fits = [_FitState(spec) for spec in problems]
    initial_blocks = blocks = _build_blocks(rows, problems, cuts).persist(
        StorageLevel.DISK_ONLY
    )
    cached_rdds = []
    try:
        for iteration in range(max(spec.settings["trees"] for spec in problems)):
            source, first_tree = (
                (blocks, iteration - 1)
                if iteration % _TREES_PER_CHECKPOINT
                else (initial_blocks, 0)
            )
            blocks = source.map(
                partial(_update_block_margins, [fit.trees[first_tree:] for fit in fits])
            )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            _grow_trees(
                blocks,
                {
                    i: fit
                    for i, fit in enumerate(fits)
                    if iteration < fit.settings["trees"]
                },
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in (initial_blocks, *cached_rdds):
            rdd.unpersist()
    return [BoostedTrees(fit_cuts, fit.trees) for fit_cuts, fit in zip(cuts, fits)]


class _BlockRows(NamedTuple):
    """The training rows for one fit within a block."""

    bins: np.ndarray
    targets: np.ndarray
    margins: np.ndarray


class _LevelState(NamedTuple):
    """A fit's state for one level: its partially built tree, and a mask of the nodes that need a histogram."""

    tree: Tree
    counted: np.ndarray
    bin_count: int
    classifies: bool
    is_first: bool

    def histograms(self, rows: _BlockRows) -> np.ndarray:
        """Return row counts and residual sums, each indexed by ``counted`` node, feature and bin."""
        node_indices = self.tree.places(rows.bins)
        row_indices = np.flatnonzero(self.counted.take(node_indices))
        offsets = ((self.counted.cumsum() - 1) * self.bin_count).take(
            node_indices.take(row_indices)
        )
        residuals = self._residuals(
            rows.targets.take(row_indices), rows.margins.take(row_indices)
        )
        sums = np.empty((2, rows.bins.shape[1], self.counted.sum() * self.bin_count))
        for feature, column in enumerate(rows.bins.take(row_indices, axis=0).T):
            bin_ids = offsets + column
            sums[:, feature] = np.bincount(bin_ids, None, sums.shape[2]), np.bincount(
                bin_ids, residuals, sums.shape[2]
            )
        return sums.reshape(2, sums.shape[1], -1, self.bin_count).swapaxes(1, 2)

    def _residuals(self, targets: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the targets for the first tree, and the negative gradient of the loss for later trees."""
        if self.is_first:
            return targets
        return (
            4 * targets / (1 + np.exp(2 * targets * margins))
            if self.classifies
            else 2 * (targets - margins)
        )


class _FitState:
    """The training state of one fit: its completed ``trees``, and the current ``level`` of the tree being built."""

    def __init__(self, spec: FitSpec):
        self.settings = spec.settings
        self.classifies = spec.classifies
        self.trees = []
        self._plant()

    def advance(self, sums: np.ndarray) -> None:
        """Split the level's nodes, deriving each larger sibling's histogram as the parent minus the smaller sibling."""
        if self._parents is not None:
            child_sums = sums.repeat(2, axis=1)
            parent_sums = self._parents.repeat(2, axis=1)
            sums = np.where(
                self.level.counted[:, None, None], child_sums, parent_sums - child_sums
            )
            sums[1][sums[0] == 0] = 0
        *splits, (counts, totals) = _find_best_splits(sums)
        tree_fields = [
            [*existing, *added.tolist()]
            for existing, added in zip(self.level.tree, splits)
        ]
        if len(counts) == 2 ** self.settings["depth"]:
            learning_rate = self.settings["rate"] if self.trees else 1.0
            self.trees.append(
                Tree(
                    *tree_fields,
                    (learning_rate * totals / np.maximum(counts, 1)).tolist(),
                )
            )
            self._plant()
        else:
            use_left = counts[::2] <= counts[1::2]
            self.level = self.level._replace(
                tree=Tree(*tree_fields, []), counted=np.c_[use_left, ~use_left].ravel()
            )
            self._parents = sums

    def _plant(self) -> None:
        root = Tree([0], [LEAF], [0.0], [])
        self.level = _LevelState(
            root,
            np.array([True]),
            self.settings["bins"],
            self.classifies,
            not self.trees,
        )
        self._parents = None


def _find_best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's best feature, threshold bin and squared-error reduction, plus child counts and sums."""
    left_sums = sums.cumsum(axis=3)
    split_sums = np.stack(
        [left_sums, left_sums[..., -1:] - left_sums], axis=-1
    ).reshape(2, sums.shape[1], -1, 2)
    counts = split_sums[0]
    means = split_sums[1] / np.maximum(split_sums[0], 1)
    gains = (
        (means[..., 0] - means[..., 1]) ** 2
        * counts.prod(axis=2)
        / np.maximum(counts.sum(axis=2), 1)
    )
    node_counts, node_totals = left_sums[:, :, 0, -1]
    should_split = gains.max(axis=1) * node_counts > ROUNDING_TOLERANCE * node_totals**2
    # Nodes that do not split use a feature's last bin as the threshold, which routes every row left.
    best_splits = np.where(should_split, gains.argmax(axis=1), sums.shape[3] - 1)
    features, cuts = np.divmod(best_splits, sums.shape[3])
    child_sums = split_sums[:, np.arange(len(best_splits)), best_splits].reshape(2, -1)
    return (
        features,
        np.where(should_split, cuts, LEAF),
        gains.max(axis=1) * should_split,
        child_sums,
    )


def _grow_trees(blocks: RDD, fits: Mapping[int, _FitState]) -> None:
    """Add one tree to each fit."""
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _REDUCE_FAN_IN)), 1
    )
    for depth in range(max(fit.settings["depth"] for fit in fits.values())):
        levels = {
            i: fit.level for i, fit in fits.items() if depth < fit.settings["depth"]
        }
        histograms = blocks.map(partial(_compute_histograms, levels))
        for i, sums in zip(
            levels,
            histograms.treeReduce(
                lambda acc, x: list(map(np.add, acc, x)), reduce_depth
            ),
        ):
            fits[i].advance(sums)


def _compute_histograms(
    levels: Mapping[int, _LevelState], block: Sequence[_BlockRows]
) -> list[np.ndarray]:
    return [level.histograms(block[i]) for i, level in levels.items()]


def _update_block_margins(
    trees: Sequence[Sequence[Tree]], block: Sequence[_BlockRows]
) -> list[_BlockRows]:
    return [
        rows._replace(margins=_add_tree_predictions(rows.margins, fit_trees, rows.bins))
        for fit_trees, rows in zip(trees, block)
    ]


def _add_tree_predictions(
    margins: np.ndarray, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    return sum((np.take(tree.values, tree.places(bins)) for tree in trees), margins)


def _build_blocks(
    rows: DataFrame,
    problems: Sequence[FitSpec],
    cuts: Sequence[Sequence[Sequence[float]]],
) -> RDD:
    """Bin each fit's rows and partition them into deterministic blocks, so sums are reproducible across clusters."""

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = [[] for _ in cuts]
        targets = [[] for _ in cuts]
        for batch in filter(len, batches):
            values = to_matrix(batch["values"])
            for i, target_col in enumerate(batch.columns[1:]):
                non_null_targets = target_col.drop_null().to_numpy()
                if not np.isfinite(non_null_targets).all():
                    raise ValueError("Labels must be finite")
                bins[i].append(
                    binned(
                        values[target_col.is_valid().to_numpy(zero_copy_only=False)],
                        cuts[i],
                    ).tobytes()
                )
                targets[i].append(non_null_targets.tobytes())
        yield pa.record_batch(
            {
                "bins": [list(map(b"".join, bins))],
                "targets": [list(map(b"".join, targets))],
            }
        )

    def deserialize_block(block: Row) -> list[_BlockRows]:
        return [
            _BlockRows(
                np.frombuffer(bins, np.uint8).reshape(len(targets), num_features),
                targets,
                np.zeros(len(targets)),
            )
            for bins, targets in zip(block.bins, map(np.frombuffer, block.targets))
        ]

    num_features = len(cuts[0])
    num_blocks = max(math.ceil(rows.count() / _ROWS_PER_BLOCK), _MIN_BLOCKS)
    target_cols = (
        F.when(spec.where, spec.target.cast("double")).alias(f"target_{i}")
        for i, spec in enumerate(problems)
    )
    partitioned_df = (
        rows.select("id", "values", *target_cols)
        .repartition(num_blocks, "id")
        .sortWithinPartitions("id")
        .drop("id")
    )
    serialized_rdd = partitioned_df.mapInArrow(
        serialize_block, "bins array<binary>, targets array<binary>"
    ).rdd
    # Add a shuffle boundary so the upstream query plan is not serialized with the tasks of every pass.
    keyed_rdd = serialized_rdd.mapPartitionsWithIndex(
        lambda i, partition: ((i, deserialize_block(block)) for block in partition)
    )
    return keyed_rdd.partitionBy(serialized_rdd.getNumPartitions()).values()
