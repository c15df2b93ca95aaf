"""Encode and decode text with a unigram or BPE SentencePiece model, using streaming Viterbi segmentation.

The ``sentencepiece`` library loads the model and normalises the text; segmentation and decoding are implemented
here. User-defined symbols are treated as ordinary pieces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from signalmill.llm.segment_cache import SegmentCache
from signalmill.llm.texts import SLICE_BYTES, slice_by_size, map_texts, cache_per_worker
from signalmill.llm.viterbi import StreamingViterbi, merge_weight, unigram_weight
from signalmill.sources.location import Location

SPACE_MARK = "\u2581"


class SentencePieceCodec:
    """Column functions that convert between text and token ids using the SentencePiece model in ``model_file``.

    Rows are processed independently, without a shuffle: duplicates are preserved, empty input produces empty
    output, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        serialized = (
            Location(spark, model_file).require("SentencePiece model").read_bytes()
        )
        self._model = cache_per_worker(spark, lambda: SentencePieceModel(serialized))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without truncation. Null or empty text produces an empty array.

        Out-of-vocabulary characters fall back to their UTF-8 bytes, or to one unknown id each if the model has
        no byte pieces. Ties between segmentations are broken in favour of the longer final piece.
        """
        get_model = self._model
        return map_texts(text, lambda texts: get_model().encode(texts), "array<int>")

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``round_trip`` (whether they decode to the input), computed in one UDF."""
        get_model = self._model

        def encode_and_verify(texts: pa.StringArray) -> pa.StructArray:
            ids = get_model().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(get_model().decode(ids), texts)], ["ids", "round_trip"]
            )

        return map_texts(
            text, encode_and_verify, "struct<ids: array<int>, round_trip: boolean>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to normalised text, replacing the whitespace marker U+2581 with a space.

        A null or empty array decodes to an empty string. Control ids are skipped, null and out-of-vocabulary
        ids are treated as the unknown id, and invalid UTF-8 is replaced with U+FFFD.
        """
        get_model = self._model

        def decode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(
                    4 * pc.list_value_length(id_lists).to_numpy(), SLICE_BYTES
                ):
                    yield get_model().decode(id_lists[row_slice])

        return F.arrow_udf(decode_slices, "string")(
            F.coalesce(ids, F.array()).try_cast("array<int>")
        )


class SentencePieceModel:
    """Per-worker SentencePiece encoder and decoder."""

    def __init__(self, serialized: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=serialized)
        self._piece_ids = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    self._piece_ids[piece] = (piece_id,)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        )
        scores = {
            piece: processor.get_score(piece_id)
            for piece, (piece_id,) in self._piece_ids.items()
        }
        self.viterbi = StreamingViterbi(
            scores, (unigram_weight if _is_unigram(processor) else merge_weight)(scores)
        )
        self._spanned = np.zeros(1 << 16, bool)
        for piece_bytes in map(str.encode, scores):
            self._spanned[
                [
                    first << 8 | second
                    for first, second in zip(piece_bytes, piece_bytes[1:])
                ]
            ] = True
        self._cache = SegmentCache(
            self._forced_boundaries, lambda segments: map(self._segment_ids, segments)
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        normalised = [
            self._library.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return self._cache.encode(pa.array(normalised, pa.string()))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        offsets = id_lists.offsets.to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets - offsets[0], self._surfaces.take(valid_ids)
            ),
            b"",
        )
        texts = (
            raw.decode(errors="replace").removeprefix(self._added_prefix)
            for raw in joined.to_pylist()
        )
        return pa.array(texts, pa.string())

    def _forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Mark character boundaries that no piece spans. Every segmentation splits there, so segments are cacheable."""
        is_boundary = (data & 0xC0) != 0x80
        is_boundary[1:] &= ~self._spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def _segment_ids(self, segment: str) -> list[int]:
        ids = []
        for piece in self.viterbi.segment(segment):
            ids += self._piece_ids.get(piece) or self._fallback_ids(piece)
        return ids

    def _fallback_ids(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._library.unk_id()]
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best encoding support, since the library does not expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
