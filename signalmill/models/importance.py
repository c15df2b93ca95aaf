"""Feature importance for classifiers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import ratio_or_zero
from signalmill.models.classifier import Classifier
from signalmill.operators.execution import (
    materialize,
    repartition_small_scan,
    run_concurrently,
)
from signalmill.operators.ordering import with_row_number
from signalmill.operators.sampling import SEED, random_sort_keys

NUM_PERMUTATIONS = 10


def permutation_importance(
    model: Classifier,
    df: DataFrame,
    feature_count: int,
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean and standard deviation of the accuracy drop from permuting each ``feature_index``.

    Each permutation joins two pseudo-random orderings of the rows on position. Each pair yields one permuted
    row per feature whose values differ, with that value taken from the paired row. All permuted rows are
    scored in one pass. Where the values are equal, the baseline prediction is reused.
    """
    values = vector_to_array("features").alias("values")
    replicated_df = df.select(
        "id", values, F.explode(F.sequence(F.lit(1), F.lit(shuffles))).alias("shuffle")
    )
    is_correct = (F.col("label") == F.col("predicted")).cast("int")
    baseline_df = materialize(
        model.score(df).select("id", "label", values, is_correct.alias("was_correct"))
    )
    target_df, source_df, (correct_count, row_count) = run_concurrently(
        df.sparkSession,
        lambda: with_row_number(baseline_df, random_sort_keys("id", seed)),
        lambda: with_row_number(
            replicated_df, random_sort_keys("id", F.col("shuffle") + seed), ["shuffle"]
        ),
        lambda: baseline_df.agg(
            F.count_if(F.col("was_correct") == 1), F.count("was_correct")
        ).first(),
    )
    pairs_df = target_df.join(
        source_df.select("shuffle", "position", F.col("values").alias("donated")),
        "position",
    )
    feature_index = F.col("feature_index")
    exploded_indices = F.explode(F.sequence(F.lit(0), F.lit(feature_count - 1)))
    permuted_values = F.transform(
        "values",
        lambda value, i: F.when(i == feature_index, F.col("donated")[i]).otherwise(
            value
        ),
    )
    permuted_df = (
        repartition_small_scan(materialize(pairs_df))
        .withColumn("feature_index", exploded_indices)
        .filter(F.col("values")[feature_index] != F.col("donated")[feature_index])
        .select(
            "shuffle",
            feature_index,
            "label",
            "was_correct",
            array_to_vector(permuted_values).alias("features"),
        )
    )
    deltas_df = model.score(permuted_df).select(
        feature_index, "shuffle", (is_correct - F.col("was_correct")).alias("gained")
    )
    zero_deltas_df = source_df.filter(F.col("position") == 1).select(
        exploded_indices, "shuffle", F.lit(0)
    )
    accuracy_drop = F.try_divide(F.lit(correct_count), F.lit(row_count)) - F.try_divide(
        correct_count + F.sum("gained"), F.lit(row_count)
    )
    accuracy_drops_df = (
        deltas_df.union(zero_deltas_df)
        .groupBy(feature_index, "shuffle")
        .agg(accuracy_drop.alias("fall"))
    )
    return accuracy_drops_df.groupBy(feature_index).agg(
        F.avg("fall").alias("permutation_importance"),
        F.stddev_pop("fall").alias("permutation_std"),
    )


def rank_features(
    model: Classifier,
    df: DataFrame,
    feature_names: Sequence[str],
    shuffles: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Rank features by the mean of their normalized built-in and permutation importances."""
    builtin_cols = F.posexplode(
        F.lit(model.importances(len(feature_names)).tolist())
    ).alias("feature_index", "builtin_importance")
    permutation_df = permutation_importance(model, df, len(feature_names), shuffles)
    importances_df = (
        df.sparkSession.range(1)
        .select(builtin_cols)
        .join(permutation_df, "feature_index", "left")
        .fillna(0.0)
    )
    global_window = Window.partitionBy()
    normalized_builtin, normalized_permutation = (
        ratio_or_zero(column, F.sum(column).over(global_window))
        for column in ("builtin_importance", "permutation_importance")
    )
    combined_df = importances_df.select(
        F.lit(list(feature_names))[F.col("feature_index")].alias("feature"),
        *importances_df.columns[1:],
        ((normalized_builtin + normalized_permutation) / 2).alias(
            "combined_importance"
        ),
    )
    rank = F.row_number().over(
        global_window.orderBy(F.desc("combined_importance"), "feature")
    )
    return combined_df.withColumn("importance_rank", rank)
