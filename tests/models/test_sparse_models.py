import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from signalmill.models import classifier, forest, multinomial
from signalmill.models.catalog import ModelSpec
from signalmill.models.classifier import Classifier
from signalmill.models.trees import bootstrap_counts
from signalmill.operators.execution import materialize
from signalmill.sources.location import Location

ROWS, WIDTH, CLASSES = 600, 300, 3
LABELS = np.arange(ROWS) % CLASSES


@pytest.fixture(scope="module")
def features():
    rng = np.random.default_rng(1)
    signal_mask = (np.arange(WIDTH) % CLASSES == LABELS[:, None]) & (
        np.arange(WIDTH) >= 270
    )
    return (
        rng.random((ROWS, WIDTH))
        * (rng.random((ROWS, WIDTH)) < np.where(signal_mask, 0.4, 0.03))
        / 2
    )


@pytest.fixture(scope="module")
def rows(spark, features):
    vectors = [
        Vectors.sparse(WIDTH, row.nonzero()[0], row[row != 0]) for row in features
    ]
    records = list(zip(range(ROWS), LABELS.astype(str).tolist(), vectors))
    return materialize(spark.createDataFrame(records, ["id", "label", "features"]))


def probabilities(model, df):
    return np.array(
        [
            row.probabilities
            for row in sorted(model.score(df).select("id", "probabilities").collect())
        ]
    )


def test_sparse_tree_finds_optimal_splits_without_densifying(
    rows, features, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_DRIVER_LEAVES", 0)
    monkeypatch.setattr(
        classifier, "fit_model", lambda *_: pytest.fail("The rows were made dense")
    )
    model = Classifier.fit(ModelSpec("random_forest", {"trees": 1, "depth": 2}), rows)
    keys = np.array(
        [key for _, key in sorted(rows.selectExpr("id", "xxhash64(id)").collect())]
    )
    weights = np.eye(CLASSES)[LABELS] * bootstrap_counts(keys, 0)[:, None]
    split_masks = np.array(
        [
            column > cut
            for column, cuts in zip(features.T, model.machines[0].cuts)
            for cut in cuts
        ]
    )

    def purity(node_mask):
        class_counts = node_mask @ weights
        return (class_counts**2).sum(axis=-1) / np.maximum(class_counts.sum(axis=-1), 1)

    def split_node(node_mask):
        best_split = split_masks[
            (
                purity(node_mask & split_masks) + purity(node_mask & ~split_masks)
            ).argmax()
        ]
        return node_mask & best_split, node_mask & ~best_split

    expected_purity = sum(
        purity(leaf)
        for child in split_node(np.ones(ROWS, bool))
        for leaf in split_node(child)
    )
    assert (probabilities(model, rows) * weights).sum() == pytest.approx(
        expected_purity
    )


def test_sparse_forest_accuracy_and_save_load_round_trip(
    spark, rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(forest, "MAX_DRIVER_LEAVES", 0)
    model = Classifier.fit(
        ModelSpec("random_forest", {"trees": 40, "depth": 5}, balanced=True), rows
    )
    votes = probabilities(model, rows)
    model.save(model_dir := Location(spark, str(tmp_path)) / "model")
    monkeypatch.setattr(forest, "BYTES_PER_BROADCAST", 0)

    assert isinstance(model.machines[0], forest.StoredForest)
    assert (votes.argmax(axis=1) == LABELS).mean() > 0.9
    assert probabilities(Classifier.load(model_dir), rows) == pytest.approx(votes)


def test_shared_pass_svms_match_loss_of_separate_fits(rows, features, monkeypatch):
    def compute_objectives(model):
        margins = features @ model.coefficients().T + [
            svm.intercept for svm in model.machines
        ]
        hinge_losses = np.maximum(1 - (2 * np.eye(CLASSES)[LABELS] - 1) * margins, 0)
        return hinge_losses.sum(axis=0) + (model.coefficients() ** 2).sum(axis=1) / 2

    baseline_model = Classifier.fit(ModelSpec("svm"), rows)
    monkeypatch.setattr(multinomial, "MANY_CLASSES", CLASSES)
    monkeypatch.setattr(multinomial, "MIN_ROWS_OF_MANY_CLASSES", ROWS)
    monkeypatch.setattr(
        classifier,
        "fit_model",
        lambda *_: pytest.fail("A class made passes of its own"),
    )
    shared_pass_model = Classifier.fit(ModelSpec("svm"), rows)

    assert compute_objectives(shared_pass_model) == pytest.approx(
        compute_objectives(baseline_model), rel=0.01
    )
    assert probabilities(shared_pass_model, rows) == pytest.approx(
        probabilities(baseline_model, rows), abs=0.05
    )
