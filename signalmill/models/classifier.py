"""A common interface for all classifier families.

Training data must have a unique ``id``, a string ``label`` and a ``features`` vector. It should come from a
materialized table, because fitting scans it more than once.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

import numpy as np
from pyspark.ml import Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.arrays import argmax, softmax
from signalmill.models import boosting, multinomial, newton
from signalmill.models.catalog import (
    CLASSIFIERS,
    TREE_FAMILIES,
    ModelSpec,
    build_classifier_estimator,
    fit_model,
    is_narrow,
    repartition_for_training,
)
from signalmill.models.forest import (
    StoredForest,
    should_use_sparse_trees,
    exceeds_driver_capacity,
)
from signalmill.models.machines import FittedModel, load_fitted_model, save_fitted_model
from signalmill.operators.execution import collect_bounded, map_concurrently
from signalmill.sources.location import Location

_METADATA_FILE = "classifier.json"

# For these families, a single MLlib model outputs class probabilities that need no post-processing.
_NATIVE_PROBABILITY_FAMILIES = ("logistic_regression", "random_forest")
# On large, narrow datasets, these families can share each scan across all binary fits.
_BATCH_FITTERS = {
    "logistic_regression": newton.fit_logistic,
    "gradient_boosting": boosting.fit_boosted,
}


def class_sizes(
    df: DataFrame, max_classes: int = ModelSpec.max_classes
) -> dict[str, int]:
    """Return the row count per label, sorted by label in code-point order."""
    return dict(
        sorted(
            collect_bounded(
                df.groupBy("label").count(), max_classes, "classes; raise max_classes"
            )
        )
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier.

    ``machines`` holds the underlying models: one MLlib model, one per class (one-vs-rest) for binary-only
    families, or none if the training data had a single class. Large forests use ``StoredForest``, and
    boosting on large datasets produces ``BoostedTrees``.
    """

    spec: ModelSpec
    class_sizes: dict[str, int]
    machines: Sequence[FittedModel] = ()

    @property
    def labels(self) -> list[str]:
        return list(self.class_sizes)

    @classmethod
    def fit(cls, spec: ModelSpec, df: DataFrame) -> "Classifier":
        (classifier,) = fit_many(df, [(spec, F.lit(True))])
        if classifier is None:
            raise ValueError("There are no rows to learn from")
        return classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margins`` and ``probabilities`` (both in ``labels`` order), ``predicted`` and ``confidence``."""
        scored_df, outputs = df, []
        has_native_probs = (
            bool(self.machines) and self.spec.family in _NATIVE_PROBABILITY_FAMILIES
        )
        probabilities = (
            vector_to_array(F.col("_probability"))
            if has_native_probs
            else softmax(F.col("margins"))
        )
        for i, model in enumerate(self.machines):
            if isinstance(model, StoredForest):
                scored_df = model.with_votes(scored_df, "_votes")
                probabilities = F.col("_votes")
                outputs.append(probabilities)
                continue
            if isinstance(model, boosting.BoostedTrees):
                scored_df = scored_df.withColumn("_margin", model.margin())
                outputs.append(F.array(-F.col("_margin"), "_margin"))
                continue
            param_map = {model.rawPredictionCol: f"_raw_{i}", model.predictionCol: ""}
            if model.hasParam("probabilityCol"):
                param_map[model.probabilityCol] = (
                    "_probability" if has_native_probs else ""
                )
            scored_df = model.transform(scored_df, param_map)
            outputs.append(vector_to_array(F.col(f"_raw_{i}")))
        best_index = argmax(F.col("probabilities" if has_native_probs else "margins"))
        return (
            scored_df.withColumn("margins", self._margins(outputs))
            .select(*df.columns, "margins", probabilities.alias("probabilities"))
            .withColumns(
                {
                    "predicted": F.lit(self.labels)[best_index],
                    "confidence": F.array_max("probabilities"),
                }
            )
        )

    def with_first_trees(self, spec: ModelSpec) -> "Classifier":
        """Return this boosted model truncated to match ``spec``, which must differ only by having fewer trees."""
        num_trees = spec.resolved(CLASSIFIERS)["trees"]
        return replace(
            self,
            spec=spec,
            machines=[_truncate_ensemble(model, num_trees) for model in self.machines],
        )

    def probability_of(self, label: str) -> Column:
        """Return the probability of ``label`` in scored rows, or 0 if it was not seen in training."""
        return (
            F.col("probabilities")[self.labels.index(label)]
            if label in self.class_sizes
            else F.lit(0.0)
        )

    def coefficients(self) -> np.ndarray:
        """Return a linear model's coefficient matrix, with one row per label."""
        if self.spec.family not in ("svm", "logistic_regression"):
            raise ValueError(f"'{self.spec.family}' has no coefficients")
        if len(self.labels) == 1:
            return np.zeros((1, 0))
        if self.spec.family == "svm":
            return np.array([model.coefficients.toArray() for model in self.machines])
        matrix = self.machines[0].coefficientMatrix.toArray()
        return matrix if len(matrix) > 1 else np.vstack([-matrix, matrix])

    def importances(self, feature_count: int) -> np.ndarray:
        """Return each feature's normalized impurity reduction (trees) or mean absolute coefficient (linear models)."""
        if len(self.labels) == 1:
            return np.zeros(feature_count)
        if self.spec.family in TREE_FAMILIES:
            return np.mean(
                [model.featureImportances.toArray() for model in self.machines], axis=0
            )
        return np.abs(self.coefficients()).mean(axis=0)

    def save(self, folder: Location) -> None:
        indices = range(len(self.machines))
        map_concurrently(
            folder.spark,
            lambda i: save_fitted_model(self.machines[i], folder / str(i)),
            indices,
        )
        metadata = {
            "spec": {**asdict(self.spec), "settings": self.spec.resolved(CLASSIFIERS)},
            "class_sizes": self.class_sizes,
            "machines": [type(model).__name__ for model in self.machines],
            "saved_at": datetime.now(timezone.utc).isoformat(),
        }
        (folder / _METADATA_FILE).write_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, folder: Location) -> "Classifier":
        metadata = json.loads(
            (folder / _METADATA_FILE).require("Saved classifier").read_text()
        )
        saved_models = [
            (class_name, folder / str(i))
            for i, class_name in enumerate(metadata["machines"])
        ]
        models = map_concurrently(
            folder.spark,
            lambda entry: load_fitted_model(classification, *entry),
            saved_models,
        )
        return cls(ModelSpec(**metadata["spec"]), metadata["class_sizes"], models)

    def _margins(self, outputs: Sequence[Column]) -> Column:
        """Return per-label margins: vote fractions for forests, unnormalized log probabilities otherwise."""
        if not outputs:
            return F.lit([1.0])
        if len(outputs) > 1:
            log_odds_scale = 2 if self.spec.family == "gradient_boosting" else 1
            return F.array(*(output[1] * log_odds_scale for output in outputs))
        if self.spec.family == "random_forest" and not isinstance(
            self.machines[0], StoredForest
        ):
            num_trees = self.machines[0].getNumTrees
            return F.transform(outputs[0], lambda votes: votes / num_trees)
        if self.spec.family == "logistic_regression" and len(self.labels) == 2:
            # The raw outputs are the log-odds and its negation. Halve them so their difference is the log-odds.
            return F.transform(outputs[0], lambda log_odds: log_odds / 2)
        if self.spec.family == "naive_bayes":
            # MLlib smooths the priors as well as the likelihoods. Replace its priors with the class frequencies.
            row_count = sum(self.class_sizes.values())
            priors = zip(
                self.class_sizes.values(), self.machines[0].pi.toArray().tolist()
            )
            corrections = F.lit(
                [math.log(size / row_count) - smoothed for size, smoothed in priors]
            )
            return F.zip_with(
                outputs[0], corrections, lambda score, correction: score + correction
            )
        return outputs[0]


def fit_many(
    df: DataFrame, fits: Sequence[tuple[ModelSpec, Column]]
) -> list[Classifier | None]:
    """Fit specs concurrently, each on the labelled rows matching its filter. A fit with no rows returns None."""
    df = df.filter(F.isnotnull("label"))
    counts_df = df.groupBy("label").agg(
        *(
            F.count_if(condition).alias(f"fit_{i}")
            for i, (_, condition) in enumerate(fits)
        )
    )
    counts = sorted(
        collect_bounded(
            counts_df,
            min(spec.max_classes for spec, _ in fits),
            "classes; raise max_classes",
        )
    )
    tasks = [
        _FitTask(
            spec,
            condition,
            {row.label: row[f"fit_{i}"] for row in counts if row[f"fit_{i}"]},
        )
        for i, (spec, condition) in enumerate(fits)
    ]
    classifiers = _fit_multinomial_batch(df, tasks, len(counts))
    for family, fit_batch in _BATCH_FITTERS.items():
        batch = {
            i: task
            for i, task in enumerate(tasks)
            if task.spec.family == family and task.shares_passes
        }
        if batch and is_narrow(df):
            models = fit_batch(df, [task.problem() for task in batch.values()])
            classifiers |= {
                i: Classifier(tasks[i].spec, tasks[i].sizes, [model])
                for i, model in zip(batch, models)
            }
    return map_concurrently(
        df.sparkSession,
        lambda i: classifiers.get(i) or tasks[i].fit(df),
        range(len(tasks)),
    )


def label_or_uncertain(threshold: float) -> Column:
    """Return a scored row's predicted label if its confidence is at least ``threshold``, otherwise 'uncertain'."""
    return F.when(F.col("confidence") >= threshold, F.col("predicted")).otherwise(
        "uncertain"
    )


@dataclass(frozen=True)
class _FitTask:
    """A model spec, its training row filter, and the class counts of the matching rows."""

    spec: ModelSpec
    where: Column
    sizes: dict[str, int]

    @property
    def shares_passes(self) -> bool:
        if len(self.sizes) != 2:
            return False
        row_count = sum(self.sizes.values())
        if self.spec.family == "gradient_boosting":
            return not self.spec.balanced and boosting.shares_passes(
                self.spec.resolved(CLASSIFIERS), row_count
            )
        return (
            self.spec.family == "logistic_regression" and row_count >= newton.MIN_ROWS
        )

    def problem(self) -> newton.Problem | boosting.FitSpec:
        if self.spec.family == "gradient_boosting":
            signed_label = 2 * self.class_index() - 1
            return boosting.FitSpec(
                self.spec.resolved(CLASSIFIERS),
                self.where,
                signed_label,
                classifies=True,
            )
        estimator = build_classifier_estimator(self.spec, sum(self.sizes.values()))
        return newton.Problem(
            estimator, self.where, self.class_index() == 1, self._weights()
        )

    def fit(self, df: DataFrame) -> Classifier | None:
        labels = list(self.sizes)
        row_count = sum(self.sizes.values())
        if not labels:
            return None
        estimator = build_classifier_estimator(self.spec, row_count)
        if len(labels) == 1:
            return Classifier(self.spec, self.sizes)
        filtered_df = df.filter(self.where)
        settings = self.spec.resolved(CLASSIFIERS)
        if (
            self.spec.family == "svm"
            and not self.spec.balanced
            and multinomial.has_many_classes(row_count, len(labels))
        ):
            models = multinomial.fit_one_vs_rest(
                filtered_df, self.class_index(), len(labels), estimator
            )
            return Classifier(self.spec, self.sizes, models)
        is_forest = self.spec.family == "random_forest"
        if is_forest and (
            exceeds_driver_capacity(settings, filtered_df, row_count)
            or should_use_sparse_trees(settings, filtered_df, row_count)
        ):
            forest = StoredForest.fit(
                settings,
                filtered_df.withColumn("label", self.class_index()),
                row_count,
                self._weights(),
            )
            return Classifier(self.spec, self.sizes, [forest])
        train_df = repartition_for_training(
            filtered_df, self.spec, row_count, len(labels)
        )
        if self.spec.balanced:
            train_df, estimator = train_df.withColumn(
                "weight", self._weight()
            ), estimator.setWeightCol("weight")

        def fit_target(target: Column, classes: int) -> Model:
            label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
            labelled_df = train_df.withColumn(
                "label", target.cast("double")
            ).withMetadata("label", label_metadata)
            return fit_model(estimator, labelled_df)

        if self.spec.family == "svm" or (
            self.spec.family == "gradient_boosting" and len(labels) > 2
        ):
            models = map_concurrently(
                df.sparkSession,
                lambda label: fit_target(F.col("label") == label, 2),
                labels,
            )
        else:
            models = [fit_target(self.class_index(), len(labels))]
        return Classifier(self.spec, self.sizes, models)

    def class_index(self) -> Column:
        return F.array_position(F.lit(list(self.sizes)), F.col("label")).cast("int") - 1

    def _weight(self) -> Column:
        return F.lit(self._weights())[self.class_index()]

    def _weights(self) -> list[float]:
        mean_size = sum(self.sizes.values()) / len(self.sizes)
        return [
            mean_size / size if self.spec.balanced else 1.0
            for size in self.sizes.values()
        ]


def _fit_multinomial_batch(
    df: DataFrame, tasks: Sequence[_FitTask], classes: int
) -> dict[int, Classifier]:
    """Batch-fit the unweighted L2 logistic regressions that cover all classes.

    Return the classifiers keyed by task index, or an empty dict if the workload is too small to share scans.
    """
    eligible_tasks = {
        i: task
        for i, task in enumerate(tasks)
        if task.spec.family == "logistic_regression"
        and len(task.sizes) == classes
        and not task.spec.balanced
        if task.spec.resolved(CLASSIFIERS)["penalty"] == "l2"
    }
    batch = list(eligible_tasks.values())
    row_counts = [sum(task.sizes.values()) for task in eligible_tasks.values()]
    if not multinomial.shares_passes(df, row_counts, classes):
        return {}
    problems = [
        multinomial.Problem(build_classifier_estimator(task.spec, n), task.where)
        for task, n in zip(batch, row_counts)
    ]
    models = multinomial.fit_multinomial(df, batch[0].class_index(), classes, problems)
    return {
        i: Classifier(task.spec, task.sizes, [model])
        for (i, task), model in zip(eligible_tasks.items(), models)
    }


def _truncate_ensemble(model: FittedModel, count: int) -> FittedModel:
    """Keep the first ``count`` trees. For MLlib models, the required constructor is only available on the JVM."""
    if isinstance(model, boosting.BoostedTrees):
        return replace(model, trees=model.trees[:count])
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    trees = java_model.trees()[:count]
    weights = java_model.treeWeights()[:count]
    truncated_model = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        model.uid, trees, weights
    )
    return classification.GBTClassificationModel(truncated_model)
