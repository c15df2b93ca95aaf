"""Evaluation metrics for classification and regression.

Classification predictions have the columns ``label`` and ``predicted``; binary scores have ``positive``
and ``score``; regression predictions have ``label`` and ``prediction``. Use ``by`` to evaluate multiple
models, folds or splits in one pass. Rows are aggregated to counts before any sort or window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import ratio_or_zero
from signalmill.operators.ordering import with_running_totals

CLASS_METRICS = ("precision_score", "recall_score", "f1_score", "roc_auc")
MOST_CONFUSED_PAIRS = 5


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    positives_above = F.col("running_positives") - F.col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    auc = F.try_divide(F.sum(positives_above * F.col("negatives")), pair_count)
    return (
        _cumulative_counts_by_score(scores, by).groupBy(*by).agg(auc.alias("roc_auc"))
    )


def roc_pr_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC and precision-recall curves, with one point per distinct score."""
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return _cumulative_counts_by_score(scores, by).select(
        *by,
        F.col("running_points").alias("point_no"),
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "total_positives").alias("tpr"),
        F.try_divide(false_positives, "total_negatives").alias("fpr"),
        (true_positives / (true_positives + false_positives)).alias("precision_score"),
    )


def one_vs_rest_scores(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode ``probabilities``, which must follow the order of ``labels``, into binary scores per ``label``."""
    # posexplode_outer avoids an inferred non-empty filter that would make Spark score each row again.
    indexed_scores = F.posexplode_outer("probabilities").alias("index", "score")
    exploded = predictions.select(
        F.col("label").alias("actual"), indexed_scores
    ).filter(F.isnotnull("index"))
    label = _label_array(labels)[F.col("index")]
    return exploded.select(
        label.alias("label"), (label == F.col("actual")).alias("positive"), "score"
    )


def confusion_matrix(predictions: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each (true, predicted) label pair and its share of the true label.

    Includes every observed pair and every pair of ``labels``, even those with a zero count.
    """
    label_array = _label_array(labels)
    empty_cells = predictions.sparkSession.range(len(labels)).select(
        label_array[F.col("id").cast("int")].alias("true_label"),
        F.explode(label_array).alias("predicted_label"),
        F.lit(0).alias("row_count"),
    )
    cells = empty_cells.union(predictions.select("label", "predicted", F.lit(1)))
    counts = cells.groupBy("true_label", "predicted_label").agg(
        F.sum("row_count").alias("row_count")
    )
    support = F.sum("row_count").over(Window.partitionBy("true_label"))
    return counts.withColumn("row_share", ratio_or_zero("row_count", support))


def class_scores(
    predictions: DataFrame, by: Sequence[str] = (), count_column: str | None = None
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every actual or predicted label.

    For pre-aggregated input, ``count_column`` holds the number of predictions each row represents.
    """

    def count_if(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col(count_column)).otherwise(0))
            if count_column
            else F.count_if(condition)
        )

    label_entries = F.expr("""inline(array(
        named_struct('label', label, 'actual', true, 'hit', label = predicted),
        named_struct('label', predicted, 'actual', false, 'hit', false)))""")
    counts = (
        predictions.select(*by, *filter(None, [count_column]), label_entries)
        .groupBy(*by, "label")
        .agg(
            count_if(F.col("actual")).alias("support"),
            count_if(~F.col("actual")).alias("predicted_count"),
            count_if(F.col("hit")).alias("true_positives"),
        )
    )
    true_positives = F.col("true_positives")
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero(true_positives, "predicted_count"),
            "recall_score": ratio_or_zero(true_positives, "support"),
            "f1_score": ratio_or_zero(
                2 * true_positives, F.col("support") + F.col("predicted_count")
            ),
        }
    )


def weighted_scores(
    predictions: DataFrame, by: Sequence[str] = (), count_column: str | None = None
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    return (
        class_scores(predictions, by, count_column)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("row_count"),
            ratio_or_zero(F.sum("true_positives"), F.sum("support")).alias("accuracy"),
            *(
                _support_weighted_mean(f"{name}_score").alias(f"{name}_weighted")
                for name in ("precision", "recall", "f1")
            ),
        )
    )


def classification_report(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return ``class_scores`` with each label's one-vs-rest AUC, or 0 where the AUC is undefined."""
    auc_by_label = roc_auc(one_vs_rest_scores(predictions, labels), ["label"])
    return (
        class_scores(predictions)
        .join(auc_by_label, "label", "left")
        .fillna(0.0, "roc_auc")
    )


def with_averages(report: DataFrame) -> DataFrame:
    """Add macro and support-weighted average rows to a classification report."""
    row_type = F.col("row_type")
    exploded = report.withColumn(
        "row_type", F.explode(F.lit(["class", "macro", "weighted"]))
    )
    return exploded.groupBy(
        row_type,
        F.when(row_type == "class", F.col("label")).otherwise("").alias("label"),
    ).agg(
        F.sum("support").alias("support"),
        *(
            F.when(row_type == "weighted", _support_weighted_mean(metric))
            .otherwise(F.avg(metric))
            .alias(metric)
            for metric in CLASS_METRICS
        ),
    )


def error_analysis(predictions: DataFrame) -> DataFrame:
    """Count errors per label pair, per true label and overall, and rank the most confused pairs."""
    is_error = F.col("label") != F.col("predicted")
    cells = predictions.groupBy(
        F.col("label").alias("true_label"), F.col("predicted").alias("predicted_label")
    )
    cells = cells.agg(
        F.count("*").alias("row_count"), F.count_if(is_error).alias("error_count")
    )
    global_window = Window.partitionBy()
    rank = F.row_number().over(
        global_window.orderBy(F.desc("error_count"), "true_label", "predicted_label")
    )
    return cells.select(
        "true_label",
        "predicted_label",
        "error_count",
        F.sum("error_count")
        .over(Window.partitionBy("true_label"))
        .alias("class_errors"),
        F.sum("error_count").over(global_window).alias("total_errors"),
        (
            F.sum("error_count").over(global_window)
            / F.sum("row_count").over(global_window)
        ).alias("error_rate"),
        F.when(rank <= MOST_CONFUSED_PAIRS, rank).alias("confused_rank"),
    ).filter(F.col("error_count") > 0)


def regression_metric_aggregates(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``mae``, ``rmse`` and ``r2``. R2 is null if all actual values are equal."""
    error = predicted - actual
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
    ]


def regression_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    metrics = regression_metric_aggregates(F.col("label"), F.col("prediction"))
    return predictions.groupBy(*by).agg(F.count("*").alias("row_count"), *metrics)


def _cumulative_counts_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = scores.groupBy(*by, "score").agg(
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
        F.lit(1).alias("points"),
    )
    return with_running_totals(
        counts, ["positives", "negatives", "points"], [F.desc("score")], by
    )


def _support_weighted_mean(metric: str) -> Column:
    return ratio_or_zero(F.sum(F.col(metric) * F.col("support")), F.sum("support"))


def _label_array(labels: Sequence[str]) -> Column:
    return F.lit(list(labels)).cast("array<string>")
