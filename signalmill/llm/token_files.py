"""Store a corpus as a single token stream in binary shards, with Elias-Fano encoded document boundaries.

Shards are written to ``<path>/shards``. ``<path>/manifest``, a Parquet table written last, records each shard's
offset in the stream. Shards are little-endian, can be memory-mapped and have the following layout:

    header       ``HEADER_FORMAT``: magic, bytes per id, number of ids, first doc_id, sizes of the two indexes
    ids          concatenated token ids of all documents, 2 bytes each if they all fit and 4 otherwise
    boundaries   Elias-Fano: the start offset of each document, then the end offset of the last
    doc_ids      Elias-Fano: each doc_id minus the first; any remaining documents have a null doc_id
    line feed
"""

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.elias_fano import EliasFano
from signalmill.llm.texts import (
    SLICE_BYTES,
    slice_by_size,
    slice_document_batches,
    select_id_and_text,
)
from signalmill.llm.tokenizing import DocumentTokenizer, pack_token_ids
from signalmill.operators.joins import broadcast_if_small
from signalmill.operators.ordering import with_running_totals
from signalmill.sources.location import Location
from signalmill.sources.tables import write_table

MAGIC = b"TOKENEF1"
HEADER_FORMAT = "<8sQQqQQ"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

_MANIFEST_SCHEMA = "shard string, start bigint, n_tokens bigint"


class TokenFile:
    """Random access to the documents in a token file, backed by bytes or a memory map."""

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content).cast("B")
        if len(content) < HEADER_BYTES or content[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a token file")
        _, id_bytes, id_count, self._first_doc_id, boundary_bytes, doc_id_bytes = (
            struct.unpack_from(HEADER_FORMAT, content)
        )
        indexes = content[HEADER_BYTES + id_bytes * id_count :]
        if len(indexes) < boundary_bytes + doc_id_bytes:
            raise ValueError("The token file is cut short")
        self.ids = np.frombuffer(content, f"<u{id_bytes}", id_count, HEADER_BYTES)
        self.boundaries = EliasFano.from_bytes(indexes)
        self._doc_ids = EliasFano.from_bytes(indexes[boundary_bytes:])

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at 0-based index ``number``."""
        start, end = self.boundaries.select([number, number + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Int64Array:
        non_null_doc_ids = (
            self._doc_ids.select(np.arange(self._doc_ids.count)).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_doc_ids),
                pa.nulls(len(self) - len(non_null_doc_ids), pa.int64()),
            ]
        )

    @staticmethod
    def encode(doc_ids: pa.Int64Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
        """Serialize documents to the token file format. ``doc_ids`` must be sorted ascending, nulls last."""
        non_null_doc_ids = doc_ids.drop_null().to_numpy()
        first_doc_id = int(non_null_doc_ids[0]) if len(non_null_doc_ids) else 0
        packed = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
        boundaries = EliasFano.encode(np.append(0, np.cumsum(lengths))).to_bytes()
        doc_id_index = EliasFano.encode(
            (non_null_doc_ids - first_doc_id).view(np.uint64)
        ).to_bytes()
        header = struct.pack(
            HEADER_FORMAT,
            MAGIC,
            packed.itemsize,
            len(packed),
            first_doc_id,
            len(boundaries),
            len(doc_id_index),
        )
        return b"".join([header, packed.data, boundaries, doc_id_index])


def write_token_files(
    docs: DataFrame,
    path: str,
    get_tokenizer: Callable[[], DocumentTokenizer],
    file_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents, write them to the new directory ``path`` in ``doc_id`` order and return the manifest.

    Files roll over at the first document boundary at or after ``file_tokens`` tokens, so documents are never
    split. Writes use Spark's commit protocol, so failed or retried tasks leave no partial or duplicate files.

    Null or empty text is encoded as just the end token. Every row is written, with ``doc_id`` ties broken by
    text hash and null ``doc_id`` values sorted last. Empty input produces an empty manifest. Other columns are
    ignored.
    """
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], *get_tokenizer().encode(batch["text"]))
            for batch in slice_document_batches(batches)
        )
        for file_index, (doc_ids, ids, lengths) in enumerate(
            _group_into_files(encoded, file_tokens)
        ):
            content = TokenFile.encode(
                pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)
            )
            yield pa.record_batch(
                {
                    "number": [file_index],
                    "n_tokens": [sum(map(len, ids))],
                    "content": [content],
                }
            )

    files = sorted_docs.mapInArrow(
        encode_files, "number bigint, n_tokens bigint, content binary"
    )
    # Shard names encode sort order and token count, so the manifest can be built from a file listing alone.
    shard_name = F.format_string(
        "%08d_%06d_%d", F.spark_partition_id(), "number", "n_tokens"
    )
    # Only Spark's text sink can write raw bytes: it writes each value unchanged and appends a line feed.
    shards = files.select(shard_name.alias("shard"), F.col("content").cast("string"))
    shards.write.partitionBy("shard").text(f"{path}/shards", compression="none")
    shard_sizes = _read_shard_files(docs.sparkSession, path).select(
        "shard", F.substring_index("shard", "_", -1).cast("bigint").alias("n_tokens")
    )
    start = F.col("running_n_tokens") - F.col("n_tokens")
    manifest = with_running_totals(shard_sizes, ["n_tokens"], ["shard"]).select(
        "shard", start.alias("start"), "n_tokens"
    )
    return write_table(manifest, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    Location(spark, f"{path}/manifest/_SUCCESS").require("A finished manifest")
    shard_offsets = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .select("shard", "start")
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                yield from _iter_document_batches(TokenFile(content.as_buffer()), start)

    shards = _read_shard_files(spark, path).join(
        broadcast_if_small(shard_offsets), "shard"
    )
    return shards.mapInArrow(
        decode_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        f"{path}/shards", recursiveFileLookup=True
    )
    return files.select(
        F.regexp_extract("path", "shard=([0-9_]+)/[^/]*$", 1).alias("shard"), "content"
    )


def _group_into_files(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], file_tokens: int
) -> Iterator[zip]:
    """Regroup (doc_ids, ids, lengths) batches into one group of chunks per output file."""
    chunks, remaining = [], file_tokens
    for doc_ids, ids, lengths in encoded:
        while len(lengths):
            n_docs = min(
                np.searchsorted(np.cumsum(lengths), remaining) + 1, len(lengths)
            )
            n_tokens = lengths[:n_docs].sum()
            chunks.append((doc_ids[:n_docs], ids[:n_tokens], lengths[:n_docs]))
            doc_ids = doc_ids[n_docs:]
            ids = ids[n_tokens:]
            lengths = lengths[n_docs:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield zip(*chunks)
                chunks, remaining = [], file_tokens
    if chunks:
        yield zip(*chunks)


def _iter_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = file.doc_ids()
    offsets = file.boundaries.select(np.arange(len(file) + 1)).astype(np.int64)
    for row_slice in slice_by_size(4 * np.diff(offsets), SLICE_BYTES):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pack_token_ids(
                    file.ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                ),
            }
        )
