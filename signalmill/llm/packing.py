"""Build training sequences by power-of-two decomposition, without padding or crossing document boundaries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.llm.texts import slice_document_batches, select_id_and_text
from signalmill.llm.tokenizing import DocumentTokenizer, pack_token_ids
from signalmill.operators.execution import materialize
from signalmill.operators.joins import broadcast_if_small

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, place_in_task bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: Callable[[], DocumentTokenizer],
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Split each document's token ids into sequences of power-of-two length and bucket them by length.

    A document yields as many sequences of ``max_length`` as fit, then one for each set bit of the remainder,
    longest first. Returns one row per sequence: ``sequence_id`` (contiguous from 0, ordered by bucket,
    longest first), ``batch_id`` (equal-length sequences totalling ``batch_tokens`` tokens; only a bucket's
    last batch may have fewer), ``length``, ``doc_id``, ``start`` within the document, ``doc_tokens`` and ``ids``.

    Input order is preserved within each bucket. Token ids are written once and never shuffled: each task
    numbers its own sequences, and only the counts per task and bucket are exchanged.

    A null or empty text yields one sequence containing only the end token. Texts are never truncated. Every
    row is packed, including duplicates and rows with a null ``doc_id``. Empty input produces empty output.
    Other columns are ignored.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = dict.fromkeys(bucket_lengths.tolist(), 0)
        for batch in slice_document_batches(batches):
            token_ids, doc_tokens = tokenizer().encode(batch["text"])
            doc_idx, lengths = decompose(doc_tokens, bucket_lengths)
            offsets = np.append(0, np.cumsum(lengths))
            positions = np.empty(len(doc_idx), np.int64)
            for bucket in bucket_counts:
                bucket_rows = np.flatnonzero(lengths == bucket)
                positions[bucket_rows] = bucket_counts[bucket] + np.arange(
                    len(bucket_rows)
                )
                bucket_counts[bucket] += len(bucket_rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": offsets[:-1]
                    - (np.cumsum(doc_tokens) - doc_tokens)[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": pack_token_ids(token_ids, offsets),
                    "place_in_task": positions,
                }
            )

    sequences = (
        select_id_and_text(docs)
        .mapInArrow(split_documents, _PIECES_SCHEMA)
        .withColumn("task", F.spark_partition_id())
    )
    return _assign_sequence_ids(materialize(sequences), batch_tokens)


def decompose(
    doc_tokens: np.ndarray, bucket_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and length in input order, given powers of two descending to 1."""
    counts = doc_tokens[:, None] // bucket_lengths
    counts[:, 1:] &= 1
    doc_idx, bucket_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
    )
    return doc_idx, bucket_lengths[bucket_idx]


def _assign_sequence_ids(sequences: DataFrame, batch_tokens: int) -> DataFrame:
    counts = materialize(sequences.groupBy("length", "task").count())
    batches = F.ceil(F.col("count") * F.col("length") / batch_tokens)
    length_window = Window.orderBy(F.desc("length"))
    bucket_offsets = (
        counts.groupBy("length")
        .agg(F.sum("count").alias("count"))
        .select(
            "length",
            (F.sum("count").over(length_window) - F.col("count")).alias(
                "first_sequence"
            ),
            (F.sum(batches).over(length_window) - batches).alias("first_batch"),
        )
    )
    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    position_in_bucket = F.col("earlier") + F.col("place_in_task")
    return (
        sequences.join(
            broadcast_if_small(counts.withColumn("earlier", task_offset)),
            ["length", "task"],
        )
        .join(F.broadcast(bucket_offsets), "length")
        .select(
            (F.col("first_sequence") + position_in_bucket).alias("sequence_id"),
            (
                F.col("first_batch")
                + F.floor(position_in_bucket * F.col("length") / batch_tokens)
            ).alias("batch_id"),
            "length",
            "doc_id",
            "start",
            "doc_tokens",
            "ids",
        )
    )
