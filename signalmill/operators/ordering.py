"""Skew-resistant ranks, running totals and lags for groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the rows
into partitions of similar size, compute within each one, and propagate a small per-partition summary
across partition boundaries. ``order`` must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize
from signalmill.operators.joins import lookup_join

Order = Sequence[str | Column]

# Up to this k, Spark pushes the limit down so that each task shuffles only its top k rows per group.
MAX_PUSHED_DOWN_RANK = 1000

_PARTITION_ID_COLUMN = "_slice"
_ROW_INDEX_COLUMN = "_row"


def top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``by`` is empty, with a 1-based rank."""
    if k >= MAX_PUSHED_DOWN_RANK:
        ranked = with_row_number(df, order, by, rank_column).filter(
            F.col(rank_column) <= k
        )
        return ranked.withColumn(rank_column, F.col(rank_column).cast("int"))
    window = Window.partitionBy(*by).orderBy(*order)
    if not by:
        return (
            df.orderBy(*order)
            .limit(k)
            .withColumn(rank_column, F.row_number().over(window))
        )
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= k
    )


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group. Each task shuffles at most one row per group."""
    return top_k(df, by, order, 1, "_rank").drop("_rank")


def with_row_number(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``size`` names an optional column for the group's row count."""
    partitioned = _materialize_sorted_partitions(df, by, order)
    group_window = Window.partitionBy(*by)
    counts = partitioned.groupBy(*by, _PARTITION_ID_COLUMN).agg(
        F.count("*").alias("_rows"), F.max(_ROW_INDEX_COLUMN).alias("_last")
    )
    carry_columns = [
        (
            F.sum("_rows").over(group_window.orderBy(_PARTITION_ID_COLUMN))
            - F.col("_last")
        ).alias("_shift")
    ]
    if size:
        carry_columns.append(F.sum("_rows").over(group_window).alias(size))
    joined = _join_partition_carry(
        partitioned, counts.select(*by, _PARTITION_ID_COLUMN, *carry_columns), by
    )
    return joined.withColumn(name, F.col(_ROW_INDEX_COLUMN) + F.col("_shift")).drop(
        _PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN, "_shift"
    )


def with_running_totals(
    df: DataFrame, columns: Sequence[str], order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """For each column, add the inclusive cumulative sum ``running_<column>`` and the group sum ``total_<column>``."""
    partitioned = _materialize_sorted_partitions(df, by, order)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*by, _PARTITION_ID_COLUMN).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    carry = subtotals.select(
        *by,
        _PARTITION_ID_COLUMN,
        *(
            F.coalesce(F.sum(column).over(preceding_window), F.lit(0)).alias(
                f"running_{column}"
            )
            for column in columns
        ),
        *(
            F.sum(column).over(group_window).alias(f"total_{column}")
            for column in columns
        ),
    )
    running_window = (
        Window.partitionBy(*by, _PARTITION_ID_COLUMN)
        .orderBy(_ROW_INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{column}": F.col(f"running_{column}")
        + F.sum(column).over(running_window)
        for column in columns
    }
    return (
        _join_partition_carry(partitioned, carry, by)
        .withColumns(running_totals)
        .drop(_PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN)
    )


def with_lag(
    df: DataFrame, column: str, order: Order, by: Sequence[str], name: str
) -> DataFrame:
    """Add the value of ``column`` from the group's previous row, or null for its first row."""
    partitioned = _materialize_sorted_partitions(df, by, order)
    entry = F.struct(F.struct(*by).alias("group"), F.col(column).alias("value"))
    last_entries = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        F.max_by(entry, _ROW_INDEX_COLUMN).alias("_end")
    )
    carry = last_entries.select(
        _PARTITION_ID_COLUMN,
        F.lag("_end").over(Window.orderBy(_PARTITION_ID_COLUMN)).alias("_before"),
    )
    previous = F.coalesce(
        F.lag(entry).over(
            Window.partitionBy(*by, _PARTITION_ID_COLUMN).orderBy(_ROW_INDEX_COLUMN)
        ),
        "_before",
    )
    return (
        _join_partition_carry(partitioned, carry, ())
        .withColumn("_before", previous)
        .withColumn(
            name,
            F.when(F.col("_before.group") == F.struct(*by), F.col("_before.value")),
        )
        .drop(_PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN, "_before")
    )


def _materialize_sorted_partitions(
    df: DataFrame, by: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition id and row index.

    Spark samples the range boundaries, so the result is materialized to give every reader the same partitions.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    index_columns = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        _ROW_INDEX_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(index_columns))


def _join_partition_carry(
    partitioned: DataFrame, carry: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each partition's carry-over values to its rows.

    Without grouping keys, ``carry`` has one row per partition and is always broadcast. With them,
    Spark broadcasts it only if it is small enough.
    """
    lookup = materialize(carry) if by else F.broadcast(carry)
    return lookup_join(
        partitioned, lookup, [*by, _PARTITION_ID_COLUMN], "inner", match_nulls=True
    )
