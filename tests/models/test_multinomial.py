import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from signalmill.models import classifier, multinomial, selection
from signalmill.models.catalog import ModelSpec
from signalmill.operators.execution import materialize
from tests.compare import assert_rows_equal


def test_logistic_regressions_converge_in_shared_passes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    ids = np.arange(900)
    features = rng.random((900, 40)) * (rng.random((900, 40)) < np.linspace(0, 0.2, 40))
    labels = (features @ rng.normal(0, 2, (40, 3)) + rng.gumbel(size=(900, 3))).argmax(
        axis=1
    )
    vectors = [Vectors.sparse(40, row.nonzero()[0], row[row != 0]) for row in features]
    vectors[1] = Vectors.dense(features[1])
    records = list(zip(ids.tolist(), labels.astype(str).tolist(), vectors))
    df = materialize(spark.createDataFrame(records, ["id", "label", "features"]))
    subsets = [(fold, size) for fold in range(5) for size in (200, 900)]
    fits = [
        (
            ModelSpec("logistic_regression"),
            (F.col("id") % 5 != fold) & (F.col("id") < n),
        )
        for fold, n in subsets
    ]
    monkeypatch.setattr(multinomial, "MIN_ROWS", 0)
    monkeypatch.setattr(
        classifier, "fit_model", lambda *_: pytest.fail("A fit made passes of its own")
    )

    models = classifier.fit_many(df, fits)

    for (fold, size), model in zip(subsets, models, strict=True):
        exp_logits = np.exp(
            features @ model.coefficients().T
            + model.machines[0].interceptVector.toArray()
        )
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        train_mask = (ids % 5 != fold) & (ids < size)
        residuals = (np.eye(3)[labels] - probabilities)[train_mask]
        assert residuals.T @ features[train_mask] == pytest.approx(
            model.coefficients(), abs=0.02
        )
        assert residuals.mean(axis=0) == pytest.approx(0, abs=5e-4)
    scored = sorted(model.score(df).select("id", "probabilities").collect())
    assert np.array([row.probabilities for row in scored]) == pytest.approx(
        probabilities
    )


def test_row_group_packing_uses_bounded_memory(spark, monkeypatch):
    df = spark.createDataFrame(
        [(1, Vectors.sparse(100, [0], [1.0]))], ["id", "features"]
    )
    pack_funcs, map_in_arrow = [], type(df).mapInArrow

    def spy_map_in_arrow(input_df, func, schema):
        pack_funcs.append(func)
        return map_in_arrow(input_df, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    multinomial._build_row_groups(
        df, F.lit(0), 30, [multinomial.Problem(None, F.lit(True))], 101
    )
    row = {
        "label": 0,
        "learners": [True],
        "vector": {"indices": list(range(100)), "values": [0.1] * 100},
    }
    batch = pa.RecordBatch.from_pylist([row] * 1000)

    def get_group_sizes(batches):
        return [
            len(pickle.loads(packed["group"][0].as_py()).labels)
            for packed in pack_funcs[0](iter(batches))
        ]

    tracemalloc.start()
    try:
        sizes, (_, peak_bytes) = (
            get_group_sizes([batch] * 30),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()

    assert sum(sizes) == 30_000 and peak_bytes < 40e6
    assert get_group_sizes([batch[:300]] * 100) == sizes


def test_learning_curve_scores_all_models_in_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(2)
    features = rng.random((400, 12)) * (rng.random((400, 12)) < 0.2)
    labels = (features @ rng.normal(0, 3, (12, 3)) + rng.gumbel(size=(400, 3))).argmax(
        axis=1
    )
    vectors = [Vectors.sparse(12, row.nonzero()[0], row[row != 0]) for row in features]
    records = [
        *zip(range(400), labels.astype(str).tolist(), vectors),
        (400, None, Vectors.dense(features[0])),
    ]
    df = materialize(spark.createDataFrame(records, ["id", "label", "features"]))

    def compute_curve():
        return selection.learning_curve(
            ModelSpec("logistic_regression"), df, (50, 100), folds=2
        ).collect()

    with monkeypatch.context() as patch:
        patch.setattr(multinomial, "MAX_COEFFICIENTS", 0)
        unbatched_curve = compute_curve()
    monkeypatch.setattr(
        classifier.Classifier,
        "score",
        lambda *_: pytest.fail("A model made a pass of its own"),
    )

    assert_rows_equal(compute_curve(), unbatched_curve)
