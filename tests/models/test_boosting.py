import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from signalmill.models import boosting
from signalmill.models.catalog import ModelSpec
from signalmill.models.classifier import Classifier, fit_many
from signalmill.operators.execution import materialize

SPEC = ModelSpec("gradient_boosting", {"trees": 4, "depth": 3})
FILL_VALUES = dict.fromkeys(("first", "second", "third", "constant"), 0.0)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training rows with low-cardinality features so that MLlib picks the same split thresholds."""
    first, second, third, noise = (
        F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(12)) / 12 for salt in range(4)
    )
    features = dict(zip(FILL_VALUES, (first, second, third, F.lit(1.0))))
    label = 3 * first * second + F.sin(5 * third) + F.exp(noise)
    return materialize(
        spark.range(3000).withColumns(
            {**features, "label": label, "fold": F.col("id") % 3}
        )
    )


def collect_sorted_by_id(df, column: str) -> np.ndarray:
    return np.array([value for _, value in sorted(df.select("id", column).collect())])


def test_jointly_trained_classifiers_match_mllib(rows, store, monkeypatch):
    flip_label = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    label = ((F.col("label") > 2.5) != flip_label).cast("string")
    examples = rows.withColumns(
        {"label": label, "features": array_to_vector(F.array(*FILL_VALUES))}
    )
    truncated_spec, shallow_spec = SPEC.variants({"trees": [2], "depth": [3, 2]})
    fit_configs = [(SPEC, F.col("fold") != 0), (shallow_spec, F.col("fold") != 1)]
    mllib_models = fit_many(
        examples, [*fit_configs, (truncated_spec, F.col("fold") != 0)]
    )
    monkeypatch.setattr(boosting, "MIN_ROWS", 0)

    models = fit_many(examples, fit_configs)

    for model, mllib_model in zip(
        [*models, models[0].with_first_trees(truncated_spec)], mllib_models, strict=True
    ):
        assert isinstance(model.machines[0], boosting.BoostedTrees)
        probabilities = collect_sorted_by_id(model.score(examples), "probabilities")
        assert probabilities == pytest.approx(
            collect_sorted_by_id(mllib_model.score(examples), "probabilities")
        )
        assert model.importances(len(FILL_VALUES)) == pytest.approx(
            mllib_model.importances(len(FILL_VALUES))
        )
    models[0].save(store.root / "model")
    assert Classifier.load(store.root / "model").machines == models[0].machines
