"""Error metrics for price predictions. Inputs must have ``actual_price`` and ``predicted_price`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import rank_key
from signalmill.operators.metrics import regression_metric_aggregates
from signalmill.operators.ordering import top_k
from signalmill.operators.quantiles import medians

MIN_PREDICTIONS_PER_STATE = 3


def with_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Add signed, absolute and percentage error columns. Percentage error is null when the actual price is 0."""
    error = F.col("predicted_price") - F.col("actual_price")
    return predictions.withColumns(
        {
            "prediction_error": error,
            "absolute_error": F.abs(error),
            "percentage_error": F.try_divide(100 * F.abs(error), "actual_price"),
        }
    )


def error_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with mean and median absolute error, MAPE, RMSE and R2."""
    errors = with_prediction_errors(predictions)
    mae, rmse, r2 = regression_metric_aggregates(
        F.col("actual_price"), F.col("predicted_price")
    )
    return errors.agg(
        F.count("*").alias("prediction_count"),
        mae,
        F.lit(medians(errors, ["absolute_error"])["absolute_error"])
        .cast("double")
        .alias("median_ae"),
        F.avg("percentage_error").alias("mean_pct_error"),
        rmse,
        r2,
    )


def most_accurate_states(predictions: DataFrame, count: int = 10) -> DataFrame:
    """Return the states with the lowest MAPE, among those meeting ``MIN_PREDICTIONS_PER_STATE``."""
    state_metrics = (
        with_prediction_errors(predictions)
        .groupBy("state")
        .agg(
            F.count("*").alias("num_predictions"),
            F.avg("percentage_error").alias("avg_pct_error"),
            F.avg("absolute_error").alias("avg_abs_error"),
        )
    )
    eligible_states = state_metrics.filter(
        F.col("num_predictions") >= MIN_PREDICTIONS_PER_STATE
    )
    ranked = top_k(
        eligible_states,
        [],
        [rank_key("avg_pct_error", 6).asc_nulls_last(), "state"],
        count,
        "state_rank",
    )
    return ranked.select("state", "state_rank", *state_metrics.columns[1:])


def best_and_worst(predictions: DataFrame, count: int = 5) -> DataFrame:
    """Return the predictions with the lowest and highest percentage errors."""
    errors = (
        with_prediction_errors(predictions)
        .filter(F.isnotnull("percentage_error"))
        .select(
            "listing_id",
            "city",
            "state",
            "actual_price",
            "predicted_price",
            F.col("percentage_error").alias("pct_error"),
        )
    )
    sort_key = rank_key("pct_error", 6)
    best, worst = (
        top_k(errors, [], [order, "listing_id"], count, "side_rank").withColumn(
            "side", F.lit(label)
        )
        for label, order in (("best", sort_key.asc()), ("worst", sort_key.desc()))
    )
    return best.union(worst).select("side", "side_rank", *errors.columns)
