"""Batched multinomial logistic regression on subsets of one sparse dataset, with one shared pass per iteration.

MLlib scans the table twice for every fit, caches a copy of its rows and runs a job for each gradient evaluation.
Here the rows are cached once, grouped by the fits that train on them, and every fit is optimised with L-BFGS.
One-vs-rest linear SVMs over many classes share their passes in the same way.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import as_sparse, sparse_entries
from signalmill.models.catalog import feature_count

# Fall back to MLlib for fewer fits or rows, or when the combined coefficients are too large to transfer efficiently.
MIN_FITS = 10
MIN_ROWS = 50_000
MAX_COEFFICIENTS = 2_000_000
# With at least this many classes and rows, even a single classifier uses this solver.
MANY_CLASSES = 10
MIN_ROWS_OF_MANY_CLASSES = 10_000

_ENTRIES_PER_TASK = 3_000_000
_MIN_TASKS = 4
# A worker holds one row group in memory at a time, regardless of partition size.
_ENTRIES_PER_GROUP = 250_000
_MARGINS_PER_GROUP = 2_000_000
_ENTRIES_PER_PRODUCT = 1024
# Each task's partial sums are as large as all models combined, so keep the treeReduce fan-in small.
_REDUCE_FAN_IN = 4

# A fit has converged when the expected relative decrease in its objective from a full step is below this value.
_TOLERANCE = 1e-7
_SUFFICIENT_DECREASE = 1e-4
_LBFGS_HISTORY_SIZE = 6
_MIN_CURVATURE = 1e-12
# As in MLlib, an SVM has converged when it improves by less than its estimator's tolerance over this many iterations.
_CONVERGENCE_WINDOW = 20


@dataclass(frozen=True)
class Problem:
    """An L2-regularised estimator and the filter that selects its training rows."""

    estimator: LogisticRegression | LinearSVC
    where: Column


def has_many_classes(row_count: int, classes: int) -> bool:
    return classes >= MANY_CLASSES and row_count >= MIN_ROWS_OF_MANY_CLASSES


def shares_passes(df: DataFrame, row_counts: Sequence[int], classes: int) -> bool:
    """Return whether fits on subsets of these sizes should use ``fit_multinomial``."""
    max_rows = max(row_counts, default=0)
    is_large = (
        len(row_counts) >= MIN_FITS and max_rows >= MIN_ROWS
    ) or has_many_classes(max_rows, classes)
    return (
        is_large
        and classes > 2
        and len(row_counts) * classes * feature_count(df) <= MAX_COEFFICIENTS
    )


def fit_multinomial(
    df: DataFrame, class_index: Column, classes: int, problems: Sequence[Problem]
) -> list[LogisticRegressionModel]:
    """Fit one model per problem, minimising the same regularised mean loss as its estimator."""
    solutions = _minimize_losses(
        df, class_index, classes, problems, _SoftmaxOptimizer, _softmax_loss
    )
    return [
        _model(problem.estimator, params)
        for problem, params in zip(problems, solutions)
    ]


def fit_one_vs_rest(
    df: DataFrame, class_index: Column, classes: int, estimator: LinearSVC
) -> list[LinearSVCModel]:
    """Fit a one-vs-rest SVM for each class, minimising the estimator's regularised mean hinge loss."""
    java_class = "org.apache.spark.ml.classification.LinearSVCModel"
    models = []
    batch_size = max(MAX_COEFFICIENTS // feature_count(df), 1)
    for start in range(0, classes, batch_size):
        problems = [Problem(estimator, F.lit(True))] * min(batch_size, classes - start)
        for (params,) in _minimize_losses(
            df, class_index - start, 1, problems, _HingeOptimizer, _hinge_loss
        ):
            java_model = estimator._new_java_obj(
                java_class,
                estimator.uid,
                DenseVector(params[:-1].copy()),
                float(params[-1]),
            )
            models.append(LinearSVCModel(java_model))
    return models


def count_predictions(
    df: DataFrame,
    class_index: Column,
    models: Sequence[LogisticRegressionModel],
    trials: Sequence[tuple],
) -> DataFrame:
    """Return partial confusion matrix counts. Sum ``times`` by ``trial``, ``label`` and ``predicted`` for the totals.

    A trial is a model index and a filter selecting the rows to score. All trials are evaluated in one pass.
    Classes are indices, with -1 for any class unknown to the models.
    """
    weights = np.concatenate(
        [model.coefficientMatrix.toArray() for model in models]
    ).T.copy()
    intercepts = np.array([model.interceptVector.toArray() for model in models])
    model_indices = [i for i, _ in trials]
    classes = intercepts.shape[1]
    chunk_size = max(_MARGINS_PER_GROUP // intercepts.size, 1)
    shape = (len(trials), classes + 1, classes)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            margins = (
                _PaddedSparseMatrix(
                    *sparse_entries(chunk["vector"]), len(chunk), np.float64
                )
                @ weights
            )
            predicted = (
                (margins.reshape(len(chunk), -1, classes) + intercepts)
                .argmax(axis=2)
                .take(model_indices, axis=1)
            )
            cells = (
                np.arange(shape[0]) * shape[1] + chunk["label"].to_numpy()[:, None] + 1
            ) * classes + predicted
            cells, counts = np.unique(
                cells[_to_boolean_matrix(chunk["trials"])], return_counts=True
            )
            trial, label, predicted = np.unravel_index(cells, shape)
            yield pa.record_batch(
                {
                    "trial": trial,
                    "label": label - 1,
                    "predicted": predicted,
                    "times": counts,
                }
            )

    trial_mask = _conditions_to_array(condition for _, condition in trials).alias(
        "trials"
    )
    examples_df = df.select(
        class_index.alias("label"), trial_mask, as_sparse("features").alias("vector")
    )
    return examples_df.mapInArrow(
        compute_partial_counts,
        "trial bigint, label bigint, predicted bigint, times bigint",
    )


def _conditions_to_array(conditions: Iterable[Column]) -> Column:
    return F.array(*(F.coalesce(condition, F.lit(False)) for condition in conditions))


def _minimize_losses(
    df: DataFrame,
    class_index: Column,
    classes: int,
    problems: Sequence[Problem],
    kind: type,
    loss_of: Callable,
) -> list[np.ndarray]:
    num_cols = feature_count(df) + 1
    groups = _build_row_groups(df, class_index, classes, problems, num_cols).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    depth = max(math.ceil(math.log(groups.getNumPartitions(), _REDUCE_FAN_IN)), 1)
    try:
        sum_squares = groups.map(lambda group: group.by_feature.squares()).treeReduce(
            np.add, depth
        )
        optimizers = [
            kind(problem.estimator, classes, sum_squares / sum_squares[-1])
            for problem in problems
        ]
        iteration = 0
        while running := [
            i for i, optimizer in enumerate(optimizers) if optimizer.steps_left
        ]:
            iteration += 1
            trial_params = np.stack(
                [optimizers[i].trial.T for i in running], axis=1, dtype=np.float32
            )
            trials = groups.context.broadcast(np.ascontiguousarray(trial_params))
            roundings = np.array([optimizers[i].rounding for i in running], np.float32)
            sum_partition = partial(
                _compute_partition_sums,
                loss_of,
                running,
                roundings,
                iteration in kind.rescaling_passes,
                trials,
            )
            partial_sums = groups.mapPartitions(sum_partition)
            totals = partial_sums.treeReduce(
                lambda acc, x: list(map(np.add, acc, x)), depth
            )
            trials.destroy()
            for i, count, loss, sums in zip(running, *totals):
                optimizers[i].advance(loss / count, *(sums / count))
    finally:
        groups.unpersist()
    return [optimizer.point for optimizer in optimizers]


class _Optimizer:
    """L-BFGS state for one fit: the best parameters so far (``point``) and the next to evaluate (``trial``).

    Both have one row per class, holding the coefficients followed by the intercept.
    """

    rounding = 0.0
    rescaling_passes = ()

    def __init__(
        self,
        estimator: LogisticRegression | LinearSVC,
        classes: int,
        mean_squares: np.ndarray,
    ):
        self.penalty = np.append(
            np.full(len(mean_squares) - 1, estimator.getRegParam()), 0.0
        )
        curvature = mean_squares / classes + self.penalty
        self.scales = 1 / np.where(curvature > 0, curvature, 1)
        self.point = self.trial = self.slope = np.zeros((classes, len(mean_squares)))
        self.objective = np.inf
        self.promised = 0.0
        self.steps_left = estimator.getMaxIter()
        self.history = deque(maxlen=_LBFGS_HISTORY_SIZE)

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Accept the trial and propose the next if the Armijo condition holds; otherwise backtrack to a quarter step."""
        if not np.isfinite(loss):
            raise ValueError("Features must be finite")
        objective = loss + (self.penalty * self.trial**2).sum() / 2
        gradient = gradient + self.penalty * self.trial
        if objective <= self.objective - _SUFFICIENT_DECREASE * self.promised:
            step = self.trial - self.point
            gradient_delta = gradient - self.slope
            if (curvature := (step * gradient_delta).sum()) > 0:
                self.history.append(
                    (
                        step.astype(np.float32),
                        gradient_delta.astype(np.float32),
                        curvature,
                    )
                )
            self.point, self.objective, self.slope = self.trial, objective, gradient
            self.trial = self.point - self._descent()
            self.promised = (gradient * (self.point - self.trial)).sum()
        else:
            self.trial, self.promised = (
                3 * self.point + self.trial
            ) / 4, self.promised / 4
        self.steps_left = (
            self.steps_left - 1 if self.promised > _TOLERANCE * self.objective else 0
        )

    def _descent(self) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
        direction, alphas = self.slope.copy(), []
        for step, gradient_delta, curvature in reversed(self.history):
            alphas.append((step * direction).sum() / curvature)
            direction -= alphas[-1] * gradient_delta
        direction = self._scaled(direction)
        if self.history:
            _, gradient_delta, curvature = self.history[-1]
            direction *= (
                curvature / (self._scaled(gradient_delta) * gradient_delta).sum()
            )
        for step, gradient_delta, curvature in self.history:
            direction += (
                alphas.pop() - (gradient_delta * direction).sum() / curvature
            ) * step
        return direction

    def _scaled(self, gradient: np.ndarray) -> np.ndarray:
        return self.scales * gradient


class _SoftmaxOptimizer(_Optimizer):
    """L-BFGS that periodically centres and scales features by the loss's exact curvature, saving many iterations."""

    rescaling_passes = (1, 4, 8, 16, 32, 64)

    def advance(self, loss: float, gradient: np.ndarray, *moments: np.ndarray) -> None:
        """Update the preconditioner if ``moments`` are given, then take a step.

        The moments are the per-class means of each feature and of its square, weighted by the curvature.
        """
        if moments:
            (means, mean_squares), reg_param = moments, self.penalty[0]
            self.centres = means / (means[:, -1:] + reg_param)
            self.centres[:, -1] = 0
            self.scales = 1 / (
                np.maximum(mean_squares - self.centres * means, 0)
                + max(reg_param, _MIN_CURVATURE)
            )
        super().advance(loss, gradient)

    def _scaled(self, gradient: np.ndarray) -> np.ndarray:
        scaled = self.scales * (
            gradient
            - gradient.mean(axis=0)
            - self.centres * (gradient[:, -1:] - gradient[:, -1].mean())
        )
        scaled[:, -1] -= (self.centres * scaled).sum(axis=1)
        # Softmax probabilities are invariant to a shift shared by all classes.
        return scaled - scaled.mean(axis=0)


class _HingeOptimizer(_Optimizer):
    """L-BFGS on a smoothed hinge loss.

    The hinge loss is non-smooth, so its gradient need not vanish and a step may fail far from the minimum.
    It is therefore smoothed over ``rounding`` units of margin, a width that shrinks each time the fit converges.
    """

    def __init__(self, estimator: LinearSVC, classes: int, mean_squares: np.ndarray):
        super().__init__(estimator, classes, mean_squares)
        self.rounding = 1.0
        self.tolerance = estimator.getTol()
        self.recent = deque(maxlen=_CONVERGENCE_WINDOW)

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        steps_left = self.steps_left - 1
        super().advance(loss, gradient)
        self.recent.append(self.objective)
        converged = (
            len(self.recent) == _CONVERGENCE_WINDOW
            and self.recent[0] - self.objective < self.tolerance
        )
        if converged or not self.steps_left:
            self.steps_left = steps_left if self.rounding else 0
            self.rounding = self.rounding / 16 if self.rounding == 1 else 0.0
            self.trial, self.objective = self.point, np.inf
            self.recent.clear()


class _PaddedSparseMatrix:
    """A sparse matrix with rows padded to power-of-two lengths, so equal-length rows are multiplied in batches."""

    def __init__(
        self,
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
        num_rows: int,
        kind=np.float32,
    ):
        order = row_indices.argsort(kind="stable")
        lengths = np.bincount(row_indices, minlength=num_rows)
        offsets = lengths.cumsum() - lengths
        self.height = num_rows
        self.bands = []
        for padded_length in 2 ** np.arange(int(lengths.max() - 1).bit_length() + 1):
            rows = np.flatnonzero(
                (padded_length // 2 < lengths) & (lengths <= padded_length)
            )
            entry_indices = order.take(
                offsets[rows, None] + np.arange(padded_length), mode="clip"
            )
            data = np.where(
                np.arange(padded_length) < lengths[rows, None], values[entry_indices], 0
            ).astype(kind)
            cols = col_indices[entry_indices].astype(
                np.min_scalar_type(col_indices.max(initial=0))
            )
            self.bands.append((rows.astype(np.int32), cols, data[:, None]))

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return self._product(self.bands, dense)

    def squared_product(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the element-wise square of this matrix by ``dense``."""
        return self._product(
            [(rows, cols, data**2) for rows, cols, data in self.bands], dense
        )

    def _product(self, bands: Sequence[tuple], dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        for rows, cols, data in bands:
            chunk_size = max(_ENTRIES_PER_PRODUCT // cols.shape[1], 1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                product[rows[chunk]] = (data[chunk] @ dense.take(cols[chunk], axis=0))[
                    :, 0
                ]
        return product

    def squares(self) -> np.ndarray:
        """Return the sum of squares of each row."""
        sums = np.zeros(self.height)
        for rows, _, data in self.bands:
            sums[rows] = np.square(data, dtype=float).sum(axis=(1, 2))
        return sums


class _RowGroup(NamedTuple):
    """Training rows shared by the same set of fits. The last feature is a constant 1 for the intercept."""

    learners: np.ndarray
    labels: np.ndarray
    by_row: _PaddedSparseMatrix
    by_feature: _PaddedSparseMatrix


def _build_row_groups(
    df: DataFrame,
    class_index: Column,
    classes: int,
    problems: Sequence[Problem],
    num_cols: int,
) -> RDD:
    max_rows = max(_MARGINS_PER_GROUP // (classes * len(problems)), 1)

    def serialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _split_into_runs(batches, max_rows):
            yield pa.record_batch(
                {"group": [cloudpickle.dumps(_build_row_group(run, num_cols))]}
            )

    vector = as_sparse("features")
    examples_df = df.select(
        "id",
        class_index.alias("label"),
        _conditions_to_array(problem.where for problem in problems).alias("learners"),
        vector.alias("vector"),
    )
    num_entries = df.agg(F.sum(F.size(vector["values"]) + 1)).first()[0]
    partitioned_df = examples_df.repartition(
        _MIN_TASKS * math.ceil(num_entries / _ENTRIES_PER_TASK / _MIN_TASKS), "id"
    )
    groups_df = (
        partitioned_df.sortWithinPartitions("learners", "id")
        .drop("id")
        .mapInArrow(serialize_groups, "group binary")
    )
    return groups_df.rdd.map(lambda row: cloudpickle.loads(row.group))


def _split_into_runs(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split rows into size-limited runs with the same ``learners`` mask, independent of input batch boundaries."""

    def get_first_run_length(rows: pa.RecordBatch) -> int:
        fit_masks = _to_boolean_matrix(rows["learners"])
        cumulative_entries = (
            pc.list_value_length(rows["vector"].field("values")).to_numpy().cumsum()
        )
        is_outside_run = (fit_masks != fit_masks[0]).any(axis=1) | (
            cumulative_entries > _ENTRIES_PER_GROUP
        )
        return (
            max(int(is_outside_run.argmax()), 1) if is_outside_run.any() else len(rows)
        )

    pending = []
    for batch in filter(len, batches):
        remaining = pa.concat_batches([*pending, batch])
        while (length := get_first_run_length(remaining[:max_rows])) < len(remaining):
            yield remaining[:length]
            remaining = remaining[length:]
        pending = [remaining]
    yield from pending


def _to_boolean_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _build_row_group(batch: pa.RecordBatch, num_cols: int) -> _RowGroup:
    intercept_entries = (
        np.arange(len(batch)),
        np.full(len(batch), num_cols - 1),
        np.ones(len(batch)),
    )
    rows, cols, values = map(
        np.concatenate, zip(sparse_entries(batch["vector"]), intercept_entries)
    )
    by_row = _PaddedSparseMatrix(rows, cols, values, len(batch))
    by_feature = _PaddedSparseMatrix(cols, rows, values, num_cols)
    return _RowGroup(
        _to_boolean_matrix(batch["learners"][:1])[0],
        batch["label"].to_numpy(),
        by_row,
        by_feature,
    )


def _compute_partition_sums(
    loss_of: Callable,
    running: Sequence[int],
    roundings: np.ndarray,
    with_moments: bool,
    trials: Broadcast,
    groups: Iterable[_RowGroup],
) -> Iterator[list[np.ndarray]]:
    """Yield each running fit's row count and its summed loss, gradient and, optionally, moments."""
    num_cols, num_fits, classes = trials.value.shape
    counts = np.zeros(num_fits)
    losses = np.zeros(num_fits)
    sums = np.zeros((num_fits, 3 if with_moments else 1, classes, num_cols), np.float32)
    for group in groups:
        if not len(fit_indices := np.flatnonzero(group.learners[running])):
            continue
        margins = group.by_row @ trials.value.take(fit_indices, axis=1).reshape(
            num_cols, -1
        )
        margins = np.ascontiguousarray(margins.T).reshape(len(fit_indices), classes, -1)
        loss, residuals = loss_of(
            margins, group.labels, np.take(running, fit_indices), roundings[fit_indices]
        )
        losses[fit_indices] += loss
        residuals = np.ascontiguousarray(residuals.reshape(-1, len(group.labels)).T)
        products = [group.by_feature @ residuals]
        if with_moments:
            curvatures = np.abs(residuals) - residuals**2
            products += [
                group.by_feature @ curvatures,
                group.by_feature.squared_product(curvatures),
            ]
        for i, product in enumerate(products):
            sums[fit_indices, i] += product.T.reshape(
                len(fit_indices), classes, num_cols
            )
        counts[fit_indices] += len(group.labels)
    yield [counts, losses, sums]


def _softmax_loss(
    margins: np.ndarray, labels: np.ndarray, *_
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fit's total cross-entropy and its gradient with respect to ``margins``, shaped (fit, class, row)."""
    margins -= margins.max(axis=1, keepdims=True)
    one_hot = (labels == np.arange(margins.shape[1])[:, None]).astype(np.float32)
    label_margin_sums = (margins * one_hot).sum(axis=1).sum(axis=1, dtype=float)
    residuals = np.exp(margins, out=margins)
    exp_sums = residuals.sum(axis=1, keepdims=True)
    residuals /= exp_sums
    residuals -= one_hot
    return np.log(exp_sums).sum(axis=(1, 2), dtype=float) - label_margin_sums, residuals


def _hinge_loss(
    margins: np.ndarray,
    labels: np.ndarray,
    positives: np.ndarray,
    roundings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each one-vs-rest fit's total smoothed hinge loss and its gradient with respect to ``margins``.

    ``positives`` holds each fit's positive class, and ``roundings`` its smoothing width.
    """
    signs = np.where(labels == positives[:, None, None], np.float32(1), np.float32(-1))
    slacks = np.maximum(1 - signs * margins, 0)
    roundings = roundings[:, None, None]
    derivatives = np.minimum(slacks / np.maximum(roundings, 1e-12), 1)
    return (derivatives * (slacks - derivatives * roundings / 2)).sum(
        axis=(1, 2), dtype=float
    ), -signs * derivatives


def _model(
    estimator: LogisticRegression, params: np.ndarray
) -> LogisticRegressionModel:
    """Build the model through its JVM-only constructor. As in MLlib, parameters sum to zero across classes."""
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    params = params - params.mean(axis=0)
    coefficients = DenseMatrix(
        *params[:, :-1].shape, params[:, :-1].ravel(), isTransposed=True
    )
    intercepts = DenseVector(params[:, -1].copy())
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, coefficients, intercepts, len(params), True
    )
    return LogisticRegressionModel(java_model)
