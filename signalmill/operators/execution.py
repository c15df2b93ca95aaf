"""Helpers that control DataFrame execution: materialization, partitioning and concurrent jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.session import create_temp_dir
from signalmill.sources.tables import write_table

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def materialize(
    df: DataFrame,
    reader_session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared temp directory and read it back, so it is computed only once.

    The table survives executor loss. Unlike a checkpoint, it supports downstream column pruning, counts from
    metadata and join planning based on its actual size. Downstream steps run in ``reader_session`` if given.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    path = (create_temp_dir(df.sparkSession) / "rows").path
    materialized_df = write_table(df, path, partition_by)
    return (
        reader_session.read.schema(materialized_df.schema).parquet(path)
        if reader_session
        else materialized_df
    )


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Prevent the optimizer from inlining expensive column expressions into downstream filters and Python UDFs.

    Catalyst inlines through projections, but not through a generator. Nothing is shuffled or materialized.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are unchanged.

    Spark divides a small input into one split per core, but only splits that contain a row group produce rows.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        scan_df.rdd.getNumPartitions() <= parallelism
        and len(scan_df.inputFiles()) < parallelism
    )
    return scan_df.repartition(parallelism) if is_small else scan_df


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run unrelated zero-argument actions through ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. A balanced union tree keeps plan analysis fast with many inputs."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's classes. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per model. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
