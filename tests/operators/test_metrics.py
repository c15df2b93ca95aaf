import random
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from signalmill.functions.batches import map_values
from signalmill.operators import metrics
from tests.compare import assert_rows_equal

LABELS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [
        ("a", "a", [0.8, 0.1, 0.1]),
        ("a", "a", [0.5, 0.4, 0.1]),
        ("a", "b", [0.3, 0.6, 0.1]),
        ("b", "b", [0.3, 0.6, 0.1]),
        ("c", "a", [0.6, 0.1, 0.3]),
    ]
    return spark.createDataFrame(
        rows, "label string, predicted string, probabilities array<double>"
    )


def test_auc_equals_fraction_of_concordant_pairs(spark, as_if_large):
    rng = random.Random(5)
    scores = [
        ("mixed", rng.random() < 0.3, rng.choice([0.5, round(rng.random(), 2)]))
        for _ in range(400)
    ]
    positives, negatives = (
        [score for _, positive, score in scores if positive == label]
        for label in (True, False)
    )
    expected = fmean(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )
    df = spark.createDataFrame(
        [*scores, ("one class", True, 0.1)],
        "model string, positive boolean, score double",
    )
    assert_rows_equal(
        metrics.roc_auc(df, ["model"]), [("mixed", expected), ("one class", None)]
    )


def test_roc_pr_curve_groups_tied_scores_into_one_threshold(spark):
    scores_df = spark.createDataFrame(
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)], ["positive", "score"]
    )
    expected = [
        (1, 0.9, 1, 0, 0.5, 0.0, 1.0),
        (2, 0.5, 2, 1, 1.0, 0.5, 2 / 3),
        (3, 0.1, 2, 2, 1.0, 1.0, 0.5),
    ]
    assert_rows_equal(metrics.roc_pr_curve(scores_df), expected)


def test_confusion_matrix_includes_zero_count_cells(predictions):
    nonzero_cells = {
        ("a", "a"): (2, 2 / 3),
        ("a", "b"): (1, 1 / 3),
        ("b", "b"): (1, 1.0),
        ("c", "a"): (1, 1.0),
    }
    expected = [
        (*pair, *nonzero_cells.get(pair, (0, 0.0)))
        for pair in product(LABELS, repeat=2)
    ]
    assert_rows_equal(metrics.confusion_matrix(predictions, LABELS), expected)


def test_classification_report_with_averages(predictions):
    expected = [
        ("class", "a", 3, 2 / 3, 2 / 3, 2 / 3, 3.5 / 6),
        ("class", "b", 1, 0.5, 1.0, 2 / 3, 3.5 / 4),
        ("class", "c", 1, 0.0, 0.0, 0.0, 1.0),
        ("macro", "", 5, 7 / 18, 5 / 9, 4 / 9, (3.5 / 6 + 3.5 / 4 + 1) / 3),
        ("weighted", "", 5, 0.5, 0.6, 8 / 15, (3.5 / 2 + 3.5 / 4 + 1) / 5),
    ]
    assert_rows_equal(
        metrics.with_averages(metrics.classification_report(predictions, LABELS)),
        expected,
    )
    assert_rows_equal(
        metrics.weighted_scores(predictions), [(5, 0.6, 0.5, 0.6, 8 / 15)]
    )


def test_error_analysis(predictions):
    assert_rows_equal(
        metrics.error_analysis(predictions),
        [("a", "b", 1, 1, 2, 0.4, 1), ("c", "a", 1, 1, 2, 0.4, 2)],
    )


def test_r2_is_null_for_constant_labels(spark):
    rows = [
        ("varied", 1.0, 2.0),
        ("varied", 5.0, 2.0),
        ("flat", 0.1, 0.1),
        ("flat", 0.1, 0.1),
    ]
    scores_df = metrics.regression_scores(
        spark.createDataFrame(rows, ["kind", "label", "prediction"]), ["kind"]
    )
    assert_rows_equal(
        scores_df, [("varied", 2, 2.0, 5**0.5, -0.25), ("flat", 2, 0.0, 0.0, None)]
    )


def test_one_vs_rest_scores_each_row_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def score(row_id):
        calls.add(1)
        return [0.5, 0.3, 0.2] if row_id else None

    probabilities = map_values(F.col("id"), score, "array<double>").alias(
        "probabilities"
    )
    scores_df = metrics.one_vs_rest_scores(
        spark.range(5).select(F.lit("a").alias("label"), probabilities), LABELS
    )
    assert sorted(scores_df.collect()) == sorted(
        [("a", True, 0.5), ("b", False, 0.3), ("c", False, 0.2)] * 4
    )
    assert calls.value == 5
