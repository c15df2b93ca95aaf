"""The model families, their default settings and their MLlib estimators."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame

from signalmill.operators.sampling import SEED

# MLlib's maximum tree depth. A larger ``depth``, or None for unlimited, is capped at this value.
MAX_DEPTH = 30

# ``c`` is the inverse regularization strength relative to the summed loss, and ``bins`` is the number of
# bins a tree uses to discretize each feature.
CLASSIFIERS = {
    "logistic_regression": {"c": 1.0, "penalty": "l2"},
    "naive_bayes": {"alpha": 1.0},
    "svm": {"c": 1.0},
    "random_forest": {"trees": 100, "depth": MAX_DEPTH, "bins": 32},
    "gradient_boosting": {"trees": 100, "depth": 5, "rate": 0.1, "bins": 32},
}
REGRESSORS = {
    "random_forest": {"trees": 100, "depth": 15, "bins": 32},
    "gradient_boosting": {"trees": 100, "depth": 5, "rate": 0.1, "bins": 32},
    "ridge": {"alpha": 0.1},
    "lasso": {"alpha": 0.1},
}
TREE_FAMILIES = ("random_forest", "gradient_boosting")
L1_RATIOS = {"l1": 1.0, "l2": 0.0}

# Rows with up to this many features are processed as dense matrices. Wider vectors, such as text features, are not.
MAX_NARROW_FEATURES = 128

ParamGrid = Mapping[str, Sequence[Any]]

_LINEAR_PARAMS = {"maxIter": 1000, "tol": 1e-4, "standardization": False}

# Training makes hundreds of passes over the data, so the overhead of small tasks outweighs the extra parallelism.
# One unit of cost corresponds to one row of a binary linear model.
_MIN_TASK_COST = 40_000
_FOREST_ROW_COST = 10
_SMALL_DATASET_TASKS = 8
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class ModelSpec:
    """A model family and its hyperparameter overrides.

    ``balanced`` gives all classes equal weight. A model holds parameters for every class and is serialized to
    each task, so fitting on more than ``max_classes`` distinct labels is rejected.
    """

    family: str
    settings: Mapping[str, Any] = field(default_factory=dict)
    balanced: bool = False
    max_classes: int = 10_000

    @classmethod
    def parse(cls, text: str) -> "ModelSpec":
        """Parse a spec string such as 'random_forest,balanced,trees=50'."""
        family, *parts = text.split(",")
        raw_settings = dict(part.split("=") for part in parts if part != "balanced")
        settings = {
            name: json.loads(value) if value[:1].isdigit() else value
            for name, value in raw_settings.items()
        }
        max_classes = settings.pop("max_classes", cls.max_classes)
        return cls(family, settings, "balanced" in parts, max_classes)

    def resolved(self, catalog: Mapping[str, Mapping[str, Any]]) -> dict[str, Any]:
        if self.family not in catalog:
            raise ValueError(
                f"Unknown model '{self.family}'; choose from {', '.join(catalog)}"
            )
        if unknown := set(self.settings) - set(catalog[self.family]):
            raise ValueError(
                f"'{self.family}' has no setting {', '.join(sorted(unknown))}"
            )
        settings = {**catalog[self.family], **self.settings}
        if "depth" in settings and (
            settings["depth"] is None or settings["depth"] > MAX_DEPTH
        ):
            settings["depth"] = MAX_DEPTH
        return settings

    def variants(self, grid: ParamGrid) -> list["ModelSpec"]:
        """Return one spec per combination in the parameter grid, in grid order."""
        combinations = (dict(zip(grid, values)) for values in product(*grid.values()))
        return [
            replace(self, settings={**self.settings, **overrides})
            for overrides in combinations
        ]


def build_classifier_estimator(spec: ModelSpec, row_count: int) -> Estimator:
    """Build a classifier. MLlib regularizes against the mean loss, so ``regParam`` is scaled by the row count."""
    settings = spec.resolved(CLASSIFIERS)
    match spec.family:
        case "logistic_regression":
            l1_ratio = L1_RATIOS[settings["penalty"]]
            reg_param = 1 / (settings["c"] * row_count)
            return classification.LogisticRegression(
                regParam=reg_param, elasticNetParam=l1_ratio, **_LINEAR_PARAMS
            )
        case "svm":
            return classification.LinearSVC(
                regParam=1 / (settings["c"] * row_count), **_LINEAR_PARAMS
            )
        case "naive_bayes":
            return classification.NaiveBayes(smoothing=settings["alpha"])
        case "random_forest":
            return classification.RandomForestClassifier(**_forest_params(settings))
    return classification.GBTClassifier(**_boosting_params(settings))


def build_regressor_estimator(
    spec: ModelSpec, row_count: int, label_stddev: float
) -> Estimator:
    """Build a regressor. Ridge's alpha is relative to the summed loss; MLlib also divides it by the label stddev."""
    settings = spec.resolved(REGRESSORS)
    match spec.family:
        case "ridge":
            reg_param = settings["alpha"] * label_stddev / row_count
            return regression.LinearRegression(
                regParam=reg_param, standardization=False
            )
        case "lasso":
            return regression.LinearRegression(
                regParam=settings["alpha"],
                elasticNetParam=1.0,
                maxIter=1000,
                standardization=False,
            )
        case "random_forest":
            return regression.RandomForestRegressor(**_forest_params(settings))
    return regression.GBTRegressor(**_boosting_params(settings))


def feature_count(df: DataFrame) -> int:
    return len(df.select("features").first().features)


def is_narrow(df: DataFrame) -> bool:
    return 0 < feature_count(df) <= MAX_NARROW_FEATURES


def repartition_for_training(
    df: DataFrame, spec: ModelSpec, row_count: int, class_count: int = 2
) -> DataFrame:
    """Partition the training data according to its estimated training cost.

    Tree models sample rows by partition and position, so their input is partitioned and sorted deterministically.
    The same seed then produces the same trees on any cluster.
    """
    row_cost = {
        "random_forest": _FOREST_ROW_COST * class_count / 2,
        "logistic_regression": class_count / 2,
    }
    partitions_by_cost = min(
        row_count * row_cost.get(spec.family, 1) / _MIN_TASK_COST, _SMALL_DATASET_TASKS
    )
    num_partitions = math.ceil(max(partitions_by_cost, row_count / _MAX_ROWS_PER_TASK))
    if spec.family in TREE_FAMILIES:
        return df.repartition(num_partitions, "id").sortWithinPartitions("id")
    return df.coalesce(num_partitions)


def fit_model(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a copy of the estimator and drop the training summary.

    The summary references the SparkSession and would be serialized with the model to every scoring task.
    Serialization fails once any query in the session has used ``observe``.
    """
    model = estimator.copy().fit(df)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def _tree_params(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {"maxDepth": settings["depth"], "maxBins": settings["bins"], "seed": SEED}


def _forest_params(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {
        "numTrees": settings["trees"],
        "cacheNodeIds": True,
        **_tree_params(settings),
    }


def _boosting_params(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {
        "maxIter": settings["trees"],
        "stepSize": settings["rate"],
        **_tree_params(settings),
    }
