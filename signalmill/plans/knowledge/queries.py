"""Knowledge base queries that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators.execution import repartition_small_scan
from signalmill.sources.store import Store
from signalmill.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
