"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize

# A hot key holds more than 1 / HOT_KEY_RATIO of the rows, so there are fewer than HOT_KEY_RATIO hot keys.
HOT_KEY_RATIO = 4096
MIN_HOT_ROWS = 256

MAX_BROADCAST_ROWS = 2_000_000


def hot_key_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, without shuffling rows that have a hot key.

    Hot keys are detected by row count and use a broadcast join; all others use a balanced shuffle join. Both
    sides are read more than once, so they should be materialized.
    """
    join_keys = list(on)
    key_counts_df = df.groupBy(
        *(F.col(key).alias(f"_hot_{key}") for key in join_keys)
    ).count()
    hot_counts_df = key_counts_df.filter(
        F.col("count") > max(df.count() / HOT_KEY_RATIO, MIN_HOT_ROWS)
    )
    if not hot_counts_df.count():
        return df.join(lookup_df, join_keys, how)
    hot_keys_df = F.broadcast(hot_counts_df.drop("count"))
    is_hot = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in join_keys]
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    return hot_joined_df.unionByName(
        df.join(hot_keys_df, is_hot, "left_anti").join(lookup_df, join_keys, how)
    )


def broadcast_if_small(
    lookup_df: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it has at most ``limit`` rows."""
    return F.broadcast(lookup_df) if lookup_df.count() <= limit else lookup_df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with the data, so it is shuffled instead of broadcast.

    Spark estimates size as a fraction of the compressed file size. It would collect a few columns of a large table
    on the driver, where their hash table takes several times the estimate and stays in memory after the join.
    """
    return df.hint("merge")


def dimension_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    limit: int = MAX_BROADCAST_ROWS,
    lookup_count: int | None = None,
) -> DataFrame:
    """Join a skewed, unmaterialized ``df`` to a narrow, materialized lookup table with one row per key.

    A lookup of at most ``limit`` rows is broadcast. Otherwise ``df`` is materialized and its hot keys are joined
    separately. Pass ``lookup_count`` to avoid counting the lookup.
    """
    if (lookup_df.count() if lookup_count is None else lookup_count) <= limit:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return hot_key_join(materialize(df), lookup_df, on, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table that was aggregated on the join key.

    Adaptive query execution (AQE) broadcasts a small lookup, and otherwise splits the skewed partitions of ``df``.
    It can only split them if both sides come directly from a shuffle, which an aggregated lookup does
    not: its partitioning would be reused. Null-safe equality hashes the key differently, which forces a
    separate shuffle of the lookup and keeps the skew join optimization available.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(on))
    key_aliases = {column: f"_lookup_{column}" for column in on}
    join_condition = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Join each group's summary to its rows. Without group columns, add the single summary row as literals."""
    if group_columns:
        return lookup_join(df, summary_df, group_columns, "inner", match_nulls=True)
    summary_row = summary_df.first()
    return df.withColumns(
        {
            field.name: F.lit(summary_row[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def with_exists_flag(
    df: DataFrame, column: str, reference_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, indicating whether the value of ``column`` exists in the single-column ``reference_df``."""
    lookup_df = (
        reference_df.toDF(column).distinct().withColumn(flag_column, F.lit(True))
    )
    return lookup_join(df, lookup_df, [column]).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )
