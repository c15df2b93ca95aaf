"""Binary logistic regression on low-dimensional features, using Newton's method.

MLlib runs a job for every gradient of every fit, and needs up to a thousand iterations on nearly separable classes.
Here tasks also aggregate the Hessian, which cuts the iterations to a few dozen, and all fits share each pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import from_matrix, to_matrix
from signalmill.models.catalog import feature_count
from signalmill.operators.execution import materialize

# Fall back to MLlib for fits on fewer rows.
MIN_ROWS = 5_000

# A fit has converged when the expected relative decrease in its objective from a full step is below this value.
_TOLERANCE = 1e-9
_SUFFICIENT_DECREASE = 1e-4
# Keeps the Hessian invertible when features are constant or collinear. It does not change the optimum.
_DAMPING = 1e-12
_MAX_SWEEPS = 100


@dataclass(frozen=True)
class Problem:
    """A regularised estimator, its training row filter, the positive class condition and both class weights."""

    estimator: LogisticRegression
    where: Column
    positive: Column
    class_weights: Sequence[float]


def fit_logistic(
    rows: DataFrame, problems: Sequence[Problem]
) -> list[LogisticRegressionModel]:
    """Fit one model per problem, minimising the same regularised mean loss as its estimator."""
    labels = [
        F.when(problem.where, problem.positive.cast("int")).otherwise(-1).cast("byte")
        for problem in problems
    ]
    examples_df = materialize(
        rows.select(
            vector_to_array("features").alias("values"),
            F.array(*labels).alias("classes"),
        )
    )
    num_features = feature_count(rows)
    optimizers = [
        _NewtonOptimizer(problem.estimator, num_features) for problem in problems
    ]
    while running := {
        i: (opt.trial, problems[i].class_weights)
        for i, opt in enumerate(optimizers)
        if opt.steps_left
    }:
        for i, loss_stats in zip(running, _aggregate_loss_stats(examples_df, running)):
            optimizers[i].advance(loss_stats)
    return [
        _model(problem.estimator, opt.point)
        for problem, opt in zip(problems, optimizers)
    ]


class _NewtonOptimizer:
    """Proximal Newton state for one fit: the best parameters so far (``point``) and the next to evaluate (``trial``).

    Both hold the coefficients followed by the intercept.
    """

    def __init__(self, estimator: LogisticRegression, num_features: int):
        penalty = np.append(np.full(num_features, estimator.getRegParam()), 0.0)
        self.l1 = penalty * estimator.getElasticNetParam()
        self.l2 = penalty * (1 - estimator.getElasticNetParam())
        self.point = self.trial = np.zeros(num_features + 1)
        self.objective = np.inf
        self.promised = 0.0
        self.steps_left = estimator.getMaxIter()

    def advance(self, loss_stats: np.ndarray) -> None:
        """Accept the trial and propose the next if the Armijo condition holds; otherwise backtrack to a half step."""
        if not np.isfinite(loss_stats).all():
            raise ValueError("Features must be finite")
        (loss,), gradient, hessian = np.split(
            loss_stats[1:] / loss_stats[0], [1, 1 + len(self.point)]
        )
        objective = loss + self.l1 @ np.abs(self.trial) + self.l2 @ self.trial**2 / 2
        if objective <= self.objective - _SUFFICIENT_DECREASE * self.promised:
            self.point, self.objective = self.trial, objective
            gradient = gradient + self.l2 * self.point
            self.trial = self._lowest(
                gradient,
                hessian.reshape(len(gradient), -1) + np.diag(self.l2 + _DAMPING),
            )
            self.promised = gradient @ (self.point - self.trial) + self.l1 @ (
                np.abs(self.point) - np.abs(self.trial)
            )
        else:
            self.trial, self.promised = (self.point + self.trial) / 2, self.promised / 2
        self.steps_left = (
            self.steps_left - 1 if self.promised > _TOLERANCE * self.objective else 0
        )

    def _lowest(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Minimise the quadratic approximation plus the L1 penalty.

        Coordinate descent selects the signs, and a linear solve on the active set gives the magnitudes.
        """
        params = self.point.copy()
        rhs = hessian @ self.point - gradient
        for _ in range(_MAX_SWEEPS):
            previous_params = params.copy()
            for i, row in enumerate(hessian):
                partial_residual = rhs[i] - row @ params + row[i] * params[i]
                params[i] = (
                    np.sign(partial_residual)
                    * max(abs(partial_residual) - self.l1[i], 0)
                    / row[i]
                )
            while True:
                active = (params != 0) | (self.l1 == 0)
                target = np.zeros(len(params))
                target[active] = np.linalg.solve(
                    hessian[np.ix_(active, active)],
                    (rhs - self.l1 * np.sign(params))[active],
                )
                sign_flips = np.flatnonzero((self.l1 > 0) & (target * params < 0))
                if not len(sign_flips):
                    break
                step_sizes = params[sign_flips] / (params - target)[sign_flips]
                params += step_sizes.min() * (target - params)
                params[sign_flips[step_sizes.argmin()]] = 0
            params = target
            if np.array_equal(params, previous_params):
                break
        return params


def _aggregate_loss_stats(
    examples_df: DataFrame, trials: dict[int, tuple]
) -> np.ndarray:
    """Return the total weight and the weighted sums of the loss, gradient and Hessian for each trial, in order."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features, labels = np.c_[
                to_matrix(batch["values"]), np.ones(len(batch))
            ], to_matrix(batch["classes"])
            sums = [
                _compute_loss_stats(features, labels[:, i], *trial)
                for i, trial in trials.items()
            ]
            yield pa.record_batch({"sums": from_matrix(np.concatenate(sums)[None])})

    sums_df = examples_df.mapInArrow(compute_partial_sums, "sums array<double>").select(
        F.posexplode("sums").alias("cell", "part")
    )
    totals = (
        sums_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["total"].to_numpy().reshape(len(trials), -1)


def _compute_loss_stats(
    features: np.ndarray,
    labels: np.ndarray,
    params: np.ndarray,
    class_weights: Sequence[float],
) -> np.ndarray:
    features = features[labels >= 0]
    labels = labels[labels >= 0].astype(int)
    signs = 2 * labels - 1
    weights = np.take(class_weights, labels)
    losses = np.logaddexp(0, -signs * (features @ params))
    p_correct = np.exp(-losses)
    p_error = -np.expm1(-losses)
    gradient = -(weights * signs * p_error) @ features
    hessian = (features.T * (weights * p_correct * p_error)) @ features
    return np.concatenate(
        [[weights.sum(), weights @ losses], gradient, hessian.ravel()]
    )


def _model(
    estimator: LogisticRegression, params: np.ndarray
) -> LogisticRegressionModel:
    """Build the MLlib model through its JVM-only constructor."""
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, DenseVector(params[:-1]), float(params[-1])
    )
    return LogisticRegressionModel(java_model)
