"""Read large numbers of small files from a file system mounted on all executors.

Spark's file readers fetch every file's status sequentially and hold the results on the driver. This module
instead streams just the file names into a table and repartitions it across tasks that open the files.
"""

import math
import os
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2 << 20
_FILES_PER_TASK = 20_000

# Hadoop checksum files and in-progress copies.
_IGNORED_FILE_PATTERN = re.compile(rb"\..*\.crc|.*\._COPYING_", re.DOTALL)


def list_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized, non-recursive directory listing with columns ``name`` (binary) and ``is_folder``."""

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(folder.encode()) as listing:
            entries = (
                entry
                for entry in listing
                if (entry.is_file() or entry.is_dir())
                and not _IGNORED_FILE_PATTERN.fullmatch(entry.name)
            )
            while batch := list(islice(entries, _NAMES_PER_BATCH)):
                yield pa.record_batch(
                    {
                        "name": [entry.name for entry in batch],
                        "is_folder": [entry.is_dir() for entry in batch],
                    }
                )

    return materialize(
        spark.range(1, numPartitions=1).mapInArrow(
            list_entries, "name binary, is_folder boolean"
        )
    )


def read_files(folder: str, entries: DataFrame, file_count: int) -> DataFrame:
    """Read the ``file_count`` files listed in ``entries``, returning their ``source`` name and binary ``content``."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), start=1):
                with open(prefix + name, "rb", buffering=0) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    prefix = f"{folder}/".encode()
    cores = entries.sparkSession.sparkContext.defaultParallelism
    repartitioned = entries.select("name").repartition(
        cores * max(math.ceil(file_count / _FILES_PER_TASK / cores), 1)
    )
    return repartitioned.mapInArrow(
        read_contents, "name binary, content binary"
    ).select(source_name_column(), "content")


def source_name_column() -> Column:
    return F.make_valid_utf8(F.col("name").cast("string")).alias("source")
