"""Deterministic, exact-size samples, splits and folds, based on row ids and a seed and independent of row order."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.operators.ordering import top_k, with_row_number

SEED = 42
FOLDS = 5


def random_sort_keys(id_column: str, seed: int | Column = SEED) -> list[Column]:
    """Return sort keys for a reproducible pseudo-random order. Row ids must be unique."""
    return [F.xxhash64(F.lit(seed), id_column), F.col(id_column)]


def random_sample(
    df: DataFrame, id_column: str, size: int, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows per group. Smaller groups are returned in full."""
    return top_k(df, by, random_sort_keys(id_column, seed), size, "_draw").drop("_draw")


def sample_fraction(
    df: DataFrame, id_column: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample approximately the first ``fraction`` of the rows in ``random_sort_keys`` order, without a sort."""
    id_hash, _ = random_sort_keys(id_column, seed)
    return df.filter(id_hash / 2.0**64 + 0.5 <= fraction)


def class_distribution(df: DataFrame, label_column: str) -> DataFrame:
    """Return the size, proportion and balanced class weight of each class."""
    window = Window.partitionBy()
    size = F.col("class_size")
    total = F.sum("class_size").over(window)
    sizes = df.groupBy(label_column).agg(F.count("*").alias("class_size"))
    return sizes.withColumns(
        {
            "share": size / total,
            "class_weight": total / (F.count("*").over(window) * size),
        }
    )


def undersample(
    df: DataFrame, id_column: str, label_column: str, seed: int = SEED
) -> DataFrame:
    """Undersample every class to the size of the minority class. ``class_size`` holds the original size."""
    ranked = with_row_number(
        df, random_sort_keys(id_column, seed), [label_column], "_draw", "class_size"
    )
    min_class_size = ranked.agg(F.min("class_size")).first()[0] or 0
    return ranked.filter(F.col("_draw") <= min_class_size).drop("_draw")


def stratified_split(
    df: DataFrame,
    id_column: str,
    label_column: str,
    test_fraction: float,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, ``fold`` and ``class_size``. Each class's 'test' row count is rounded to the nearest integer."""
    ranked = with_row_number(
        df, random_sort_keys(id_column, seed), [label_column], "_draw", "class_size"
    )
    return _assign_splits_and_folds(
        ranked, F.round(F.col("class_size") * _decimal_literal(test_fraction)), folds
    )


def random_split(
    df: DataFrame,
    id_column: str,
    test_fraction: float,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and ``fold``. The number of 'test' rows is rounded up."""
    ranked = with_row_number(
        df, random_sort_keys(id_column, seed), name="_draw", size="_size"
    )
    return _assign_splits_and_folds(
        ranked, F.ceil(F.col("_size") * _decimal_literal(test_fraction)), folds
    ).drop("_size")


def _decimal_literal(fraction: float) -> Column:
    if not 0 <= fraction < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {fraction}"
        )
    return F.lit(Decimal(str(fraction)))


def _assign_splits_and_folds(
    ranked: DataFrame, test_count: Column, folds: int
) -> DataFrame:
    """Assign the first ``test_count`` rows to the test split and the rest to training folds, round-robin."""
    train_position = F.col("_draw") - test_count.cast("bigint") - 1
    assignments = {
        "split": F.when(train_position < 0, "test").otherwise("train"),
        "fold": F.when(train_position >= 0, train_position % folds).cast("int"),
    }
    return ranked.withColumns(assignments).drop("_draw")
