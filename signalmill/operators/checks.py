"""Data quality checks. Each returns one row with ``checked_rows`` and ``violations``; nulls are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Check for duplicates, counting every occurrence of a value after the first as a violation."""
    return _build_check_result(
        _value_counts(df, column),
        table_name,
        column,
        "unique",
        F.sum("count"),
        F.sum(F.col("count") - 1),
    )


def check_foreign_key(
    table_name: str, df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Check that every value exists in the parent table's key column of the same name."""
    joined_df = _value_counts(df, column).join(
        parent_df.select(column, F.lit(True).alias("found")), column, "left"
    )
    orphan_count = F.sum(F.when(F.isnull("found"), F.col("count")))
    return _build_check_result(
        joined_df, table_name, column, "reference", F.sum("count"), orphan_count
    )


def check_range(
    table_name: str,
    df: DataFrame,
    column: str,
    lower_bound: Column | float | None,
    upper_bound: Column | float | None,
) -> DataFrame:
    """Check that every value is within the optional inclusive bounds. NaN is always a violation."""
    value = F.col(column)
    is_out_of_range = (value < F.lit(lower_bound)) | (value > F.lit(upper_bound))
    if dict(df.dtypes)[column] in ("float", "double"):
        is_out_of_range |= F.isnan(value)
    return _build_check_result(
        df, table_name, column, "range", F.count(value), F.count_if(is_out_of_range)
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.isnotnull(column)).groupBy(column).count()


def _build_check_result(
    df: DataFrame,
    table_name: str,
    column: str,
    rule: str,
    checked_count: Column,
    violation_count: Column,
) -> DataFrame:
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.zeroifnull(checked_count).alias("checked_rows"),
        F.zeroifnull(violation_count).alias("violations"),
    )
