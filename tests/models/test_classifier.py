import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from signalmill.models import selection
from signalmill.models.catalog import ModelSpec, repartition_for_training
from signalmill.models.classifier import Classifier
from signalmill.models.importance import rank_features
from signalmill.operators.execution import materialize
from tests.compare import assert_rows_equal, collect_column

LABELS = ["a", "b", "c"]
NAIVE_BAYES = ModelSpec("naive_bayes")
SMALL_FOREST = ModelSpec("random_forest", {"trees": 5, "depth": 3})
MODEL_SPECS = [
    ModelSpec("logistic_regression"),
    NAIVE_BAYES,
    ModelSpec("svm"),
    SMALL_FOREST,
    ModelSpec("gradient_boosting", {"trees": 2, "depth": 2}),
]


@pytest.fixture(scope="module")
def points():
    """Generate three imbalanced classes with one informative feature each. The fourth feature is noise."""
    classes = np.repeat([0, 1, 2], [150, 100, 50])
    return np.random.default_rng(1).random((300, 4)) + 1.2 * np.eye(4)[classes], classes


@pytest.fixture(scope="module")
def rows(spark, points):
    records = [
        (row_id, LABELS[class_index], Vectors.dense(row), row_id % 2)
        for row_id, (row, class_index) in enumerate(zip(*points))
    ]
    return materialize(
        spark.createDataFrame(records, ["id", "label", "features", "fold"])
    )


@pytest.mark.parametrize("spec", MODEL_SPECS, ids=lambda spec: spec.family)
def test_model_is_accurate_and_scores_match_after_reload(rows, store, spec):
    model = Classifier.fit(spec, rows.filter("fold = 0"))
    model.save(store.root / "model")
    scored = (
        Classifier.load(store.root / "model")
        .score(rows.filter("fold = 1"))
        .drop("features")
        .collect()
    )
    assert np.mean([row.predicted == row.label for row in scored]) > 0.9
    assert all(sum(row.probabilities) == pytest.approx(1) for row in scored)
    assert all(
        row.probabilities[LABELS.index(row.predicted)] == row.confidence
        for row in scored
    )
    assert_rows_equal(model.score(rows.filter("fold = 1")).drop("features"), scored)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_logistic_regression_minimizes_regularized_total_loss(rows, points, penalty):
    features, classes = (array[:250] for array in points)
    binary_df = rows.filter("label != 'c'")
    model = Classifier.fit(
        ModelSpec(
            "logistic_regression", {"c": 0.05, "penalty": penalty}, balanced=True
        ),
        binary_df,
    )
    probabilities = np.array(
        collect_column(model.score(binary_df).orderBy("id"), model.probability_of("b"))
    )
    sample_weights = 250 / (2 * np.bincount(classes))[classes]
    negative_gradient = 0.05 * features.T @ (sample_weights * (classes - probabilities))
    coefficients = model.coefficients()[1]
    if penalty == "l2":
        assert negative_gradient == pytest.approx(coefficients, abs=0.02)
    else:
        assert negative_gradient[:2] == pytest.approx(
            np.sign(coefficients[:2]), abs=0.02
        )
        assert np.abs(negative_gradient[2:]).max() < 1 and not coefficients[2:].any()


def test_scoring_works_after_session_uses_observation(rows):
    rows.observe(Observation(), F.count("*")).collect()
    model = Classifier.fit(
        ModelSpec("logistic_regression"), rows.filter("label != 'c'")
    )
    assert set(collect_column(model.score(rows), "predicted")) == {"a", "b"}


def test_single_class_model_always_predicts_that_class(rows):
    model = Classifier.fit(SMALL_FOREST, rows.filter("label = 'b'"))
    predictions_df = (
        model.score(rows)
        .select("predicted", "confidence", model.probability_of("a"))
        .distinct()
    )
    assert_rows_equal(predictions_df, [("b", 1.0, 0.0)])


def test_specs_are_parsed_and_validated(rows):
    spec = ModelSpec.parse("logistic_regression,balanced,c=0.5,penalty=l1")
    assert spec == ModelSpec(
        "logistic_regression", {"c": 0.5, "penalty": "l1"}, balanced=True
    )
    with pytest.raises(ValueError, match="no setting trees"):
        Classifier.fit(ModelSpec("svm", {"trees": 3}), rows)
    with pytest.raises(ValueError, match="no rows"):
        Classifier.fit(NAIVE_BAYES, rows.limit(0))
    with pytest.raises(ValueError, match="raise max_classes"):
        Classifier.fit(ModelSpec.parse("naive_bayes,max_classes=2"), rows)


def test_tree_training_partitions_scale_with_row_count_not_cores(rows):
    partition_counts = [
        repartition_for_training(rows, SMALL_FOREST, row_count).rdd.getNumPartitions()
        for row_count in (300, 10**6, 10**7)
    ]
    assert partition_counts == [1, 8, 20]


def test_truncated_boosted_models_match_independently_fitted_models(rows):
    binary_df = rows.filter("label != 'c'").withColumn(
        "label", F.expr("if(id % 7 = 0, 'b', label)")
    )
    auc_scorer = selection.make_auc_scorer("b")
    truncated_spec, full_spec = ModelSpec("gradient_boosting", {"depth": 2}).variants(
        {"trees": (1, 4)}
    )
    cv_results = selection.cross_validate(
        [truncated_spec, full_spec], binary_df, auc_scorer, folds=2
    )
    independent_fits = [
        (
            Classifier.fit(truncated_spec, binary_df.filter(f"fold != {fold}")),
            binary_df.filter(f"fold = {fold}"),
        )
        for fold in (0, 1)
    ]
    assert (
        cv_results[0].scores == pytest.approx(auc_scorer(independent_fits))
        and cv_results[0].scores != cv_results[1].scores
    )


def test_grid_search_refits_first_best_candidate_on_tie(spark, rows):
    search = selection.grid_search(
        NAIVE_BAYES, {"alpha": (1e6, 1.0, 1.0)}, rows, selection.weighted_f1, folds=2
    )
    results = search.table(spark).collect()
    assert [row.is_best for row in results] == [False, True, False]
    assert (
        results[0].mean_score
        < 0.5
        < results[1].mean_score
        == pytest.approx(np.mean(results[1].fold_scores))
    )
    assert search.best.class_sizes == {"a": 150, "b": 100, "c": 50}


def test_failed_candidate_ranks_last_without_aborting_comparison(spark, rows):
    def evaluate(spec):
        return Classifier.fit(spec, rows), {"score": 0.0}

    succeeded, failed = selection.compare_candidates(
        spark, [ModelSpec("crystal_ball"), NAIVE_BAYES], evaluate, by="score"
    )
    assert (succeeded.name, succeeded.error) == ("naive_bayes", None)
    assert failed.model is None and "Unknown model 'crystal_ball'" in failed.error


def test_learning_curve_trains_on_requested_percentages(rows):
    curve = (
        selection.learning_curve(NAIVE_BAYES, rows, percents=(20, 100), folds=2)
        .orderBy("size_pct")
        .collect()
    )
    assert [(row.size_pct, row.total_rows, row.train_rows) for row in curve] == [
        (20, 300, 30),
        (100, 300, 150),
    ]
    assert curve[1].val_f1_mean > 0.9


def test_noise_feature_has_negligible_permutation_importance(rows):
    model = Classifier.fit(SMALL_FOREST, rows)
    ranking = {
        row.feature: row
        for row in rank_features(model, rows, [*LABELS, "noise"], shuffles=3).collect()
    }
    assert sum(row.builtin_importance for row in ranking.values()) == pytest.approx(1)
    assert sum(row.combined_importance for row in ranking.values()) == pytest.approx(1)
    assert (
        ranking["noise"].importance_rank == 4
        and abs(ranking["noise"].permutation_importance) < 0.02
    )
    assert max(row.permutation_importance for row in ranking.values()) > 0.15
