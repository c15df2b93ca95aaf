import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from signalmill.functions.batches import from_matrix
from signalmill.models.catalog import ModelSpec
from signalmill.models.classifier import Classifier, fit_many
from signalmill.operators.execution import materialize


def test_fit_many_converges_for_each_model_on_large_input(spark, store):
    features = np.random.default_rng(1).normal(size=(8000, 5)) * [0.05, 1, 30, 0, 1]
    features[:, 4] = features[:, 1]
    labels = (20 * features[:, 0] + features[:, 1] > 1).astype(int)
    ids = np.arange(8000)
    table = pa.table(
        {"id": ids, "label": labels.astype(str), "features": from_matrix(features)}
    )
    df = materialize(
        spark.createDataFrame(table).withColumn("features", array_to_vector("features"))
    )
    specs = ModelSpec("logistic_regression", balanced=True).variants(
        {"c": (0.01, 10.0), "penalty": ("l1", "l2")}
    )

    models = fit_many(
        df, [(spec, F.col("id") % 4 != fold) for fold, spec in enumerate(specs)]
    )

    for fold, model in enumerate(models):
        x_train = features[ids % 4 != fold]
        y_train = labels[ids % 4 != fold]
        coefficients = model.coefficients()[1]
        probabilities = np.exp(
            -np.logaddexp(0, -x_train @ coefficients - model.machines[0].intercept)
        )
        residuals = (
            (y_train - probabilities)
            * len(y_train)
            / (2 * np.bincount(y_train))[y_train]
        )
        gradient = model.spec.settings["c"] * x_train.T @ residuals
        signs = np.where(coefficients != 0, np.sign(coefficients), gradient.clip(-1, 1))
        assert gradient == pytest.approx(
            signs if model.spec.settings["penalty"] == "l1" else coefficients, abs=0.02
        )
        assert residuals.mean() == pytest.approx(0, abs=1e-5)
    models[0].save(store.root / "model")
    assert Classifier.load(store.root / "model").score(df).head(5) == models[0].score(
        df
    ).head(5)
