"""Shared helpers for corpus operators: standard document columns and size-bounded Arrow text batches."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Tool = TypeVar("Tool")

# Vectorised operations use several times their input size in memory, so limit the text processed at once.
SLICE_BYTES = 2 << 20


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text(F.col("text")).alias("text"),
    )


def document_key() -> Column:
    """Build a composite key that identifies a document even if ``doc_id`` is null or reused. Duplicates share a key."""
    text_hash = F.xxhash64(sanitize_text(F.col("text")))
    # Materialized keys have nullable fields. Match that type to avoid an implicit cast and extra shuffle in joins.
    return F.struct("doc_id", text_hash).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def char_ngrams(text: Column, size: int) -> Column:
    """Extract all n-grams of ``size`` code points, in time linear in the text length."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result.

    Workers retain broadcast values across tasks, so the resource and its internal caches are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_resource() -> Tool:
        cache = broadcast_state.value
        if "tool" not in cache:
            # Resources from earlier jobs contain reference cycles, so only garbage collection frees their memory.
            gc.collect()
            cache["tool"] = cloudpickle.loads(cache["build"])()
        return cache["tool"]

    return get_resource


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group rows into contiguous slices totalling about ``target_size`` each. Oversized rows are never split."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_document_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def map_texts(
    text: Column, func: Callable[[pa.StringArray], pa.Array], result_type: str
) -> Column:
    """Apply the vectorised ``func`` to size-bounded slices of a text column. Nulls are treated as empty strings."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield func(texts[row_slice].cast(pa.string()))

    return F.arrow_udf(map_slices, result_type)(sanitize_text(text))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Split ``data`` at ascending byte offsets into a zero-copy Arrow array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)
