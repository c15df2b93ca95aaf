from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from signalmill.models import forest, selection, trees
from signalmill.models.catalog import ModelSpec
from signalmill.models.classifier import Classifier
from signalmill.models.importance import rank_features
from signalmill.operators.execution import materialize
from tests.compare import collect_column

BALANCED_FOREST = ModelSpec("random_forest", balanced=True)


@pytest.fixture(scope="module")
def rows(spark):
    """The first two features determine the label; the third is noise and the fourth is constant."""
    first, second, noise = (
        F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000 for salt in range(3)
    )
    label = F.when(first + second > 1.3, "high").otherwise("low").alias("label")
    features = array_to_vector(F.array(first, second, noise, F.lit(0.0))).alias(
        "features"
    )
    return materialize(
        spark.range(8000).select("id", label, features, (F.col("id") % 4).alias("fold"))
    )


@pytest.fixture(scope="module")
def model(rows):
    return Classifier.fit(BALANCED_FOREST, rows.filter("fold != 0"))


def test_large_forest_stores_all_trees_in_table(model, rows):
    (stored_forest,) = model.machines
    assert sorted(collect_column(stored_forest.table, "tree")) == list(range(100))
    scored = model.score(rows.filter("fold = 0")).collect()
    assert (
        len(scored) == 2000
        and np.mean([row.predicted == row.label for row in scored]) > 0.97
    )
    assert all(
        sum(row.probabilities) == pytest.approx(1) and row.margins == row.probabilities
        for row in scored
    )


def test_distributed_and_single_task_training_build_identical_trees(rows, monkeypatch):
    settings = {"trees": 4, "depth": 4, "bins": 32}
    indexed_df = rows.withColumn("label", (F.col("label") == "low").cast("int"))
    single_task = forest.StoredForest.fit(settings, indexed_df, 8000, [2.0, 1.0])
    monkeypatch.setattr(forest, "BRANCH_ROWS", 1000)
    monkeypatch.setattr(forest, "_WAVE_ROWS", 16_000)
    distributed = forest.StoredForest.fit(
        settings, indexed_df.repartition(3), 8000, [2.0, 1.0]
    )
    assert sorted(distributed.table.drop("gains").collect()) == sorted(
        single_task.table.drop("gains").collect()
    )


@pytest.mark.parametrize(
    "class_weights", [(), (1.0, 2.5, 0.5)], ids=["variance", "gini"]
)
def test_split_minimizes_impurity(class_weights):
    params = trees.TreeParams(1, 1, 8, 3, class_weights)
    rng = np.random.default_rng(1)
    sample = np.zeros(200, params.row_type)
    sample["bins"], sample["label"] = rng.integers(8, size=(200, 3)), rng.integers(
        3, size=200
    )
    sample["n"] = rng.integers(1, 4, size=200)

    def impurity(subset: np.ndarray) -> float:
        labels = subset["label"].repeat(subset["n"])
        if not class_weights:
            return labels.var() * len(labels)
        weights = np.bincount(labels, minlength=3) * np.array(class_weights)
        return weights.sum() - (weights**2).sum() / weights.sum()

    left_masks = {
        (feature, cut): sample["bins"][:, feature] <= cut
        for feature in range(3)
        for cut in range(7)
    }
    impurities = {
        split: impurity(sample[mask]) + impurity(sample[~mask])
        for split, mask in left_masks.items()
    }
    root, _, _ = params.branch(0, 1, sample)
    assert (root["feature"], root["cut"]) == min(impurities, key=impurities.get)
    assert root["gain"] == pytest.approx(impurity(sample) - min(impurities.values()))


def test_bootstrap_samples_are_independent_across_trees():
    first, second = (
        trees.bootstrap_counts(np.arange(100_000), tree) for tree in range(2)
    )
    assert (
        first.mean(),
        first.var(),
        np.corrcoef(first, second)[0, 1],
    ) == pytest.approx((1, 1, 0), abs=0.02)


def test_loaded_forest_reads_saved_table_and_scores_identically(model, rows, store):
    model.save(store.root / "model")
    loaded = Classifier.load(store.root / "model")
    assert all(
        store.root.path in file for file in loaded.machines[0].table.inputFiles()
    )
    assert sorted(loaded.score(rows.repartition(3)).collect()) == sorted(
        model.score(rows).collect()
    )
    assert loaded.score(rows.filter("id < 0")).collect() == []


def test_multi_pass_scoring_matches_single_pass(model, rows, monkeypatch):
    expected = sorted(model.score(rows).collect())
    total_bytes = sum(collect_column(model.machines[0].table, "bytes"))
    monkeypatch.setattr(forest, "BYTES_PER_PASS", total_bytes // 3)
    monkeypatch.setattr(forest, "BYTES_PER_BROADCAST", total_bytes // 7)
    multi_pass = replace(model, machines=[replace(model.machines[0])])
    assert (
        sorted(multi_pass.score(rows).collect()) == expected
        and len(multi_pass.machines[0]._passes) == 3
    )


def test_stored_forest_ranks_informative_features_first(model, rows):
    assert isinstance(model.machines[0], forest.StoredForest)
    ranked_df = rank_features(
        model,
        rows.filter("fold = 0"),
        ["first", "second", "noise", "constant"],
        shuffles=2,
    )
    ranking = {row.feature: row for row in ranked_df.collect()}
    assert sum(row.builtin_importance for row in ranking.values()) == pytest.approx(1)
    assert {ranking["first"].importance_rank, ranking["second"].importance_rank} == {
        1,
        2,
    }
    assert (
        ranking["constant"].builtin_importance == 0
        and abs(ranking["noise"].permutation_importance) < 0.01
    )


def test_stored_forests_support_parallel_cross_validation(rows, monkeypatch):
    monkeypatch.setattr(forest, "MAX_DRIVER_LEAVES", 0)
    spec = replace(BALANCED_FOREST, settings={"trees": 10})
    (cv_result,) = selection.cross_validate(
        [spec], rows, selection.make_auc_scorer("high"), folds=2
    )
    assert len(cv_result.scores) == 2 and min(cv_result.scores) > 0.98


def test_large_forest_scores_without_broadcasting_trees(spark, rows, monkeypatch):
    regression_df = rows.withColumn("label", (F.col("id") % 97).cast("double"))
    fitted = forest.StoredForest.fit(
        {"trees": 6, "depth": 8, "bins": 32}, regression_df, 8000
    )
    expected = sorted(fitted.with_votes(regression_df, "votes").collect())
    monkeypatch.setattr(forest, "BYTES_PER_BROADCAST", 1000)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("The trees went through the driver"),
    )
    assert (
        sorted(replace(fitted).with_votes(regression_df, "votes").collect()) == expected
    )
