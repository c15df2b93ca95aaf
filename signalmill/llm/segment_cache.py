"""Cache token ids so that each distinct word in a corpus is encoded once rather than at every occurrence."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalmill.llm.texts import split_at_offsets, utf8_bytes

MAX_CACHE_BYTES = 32 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())
_SEGMENTS_PER_CALL = 1024


class SegmentCache:
    """Splits texts at boundaries that do not affect the encoder's output and caches each segment's token ids.

    ``find_boundaries`` returns a mask of the UTF-8 bytes that can safely start a segment; ``encode_segments``
    encodes cache misses. When the cache exceeds ``max_bytes``, segments outside the latest batch are evicted.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._cut_before = find_boundaries
        self._encode_segments = encode_segments
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.append(self._cut_before(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split_at_offsets(data, boundaries).dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _ids_of(self, distinct_segments: pa.StringArray) -> pa.ListArray:
        batch_indices = (
            pc.index_in(self._segments, value_set=distinct_segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        encoded = (
            pa.array(
                self._encode_segments(
                    misses.slice(start, _SEGMENTS_PER_CALL).to_pylist()
                ),
                _ID_LIST_TYPE,
            )
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        )
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            self._segments, self._ids = distinct_segments, ids
        pa.default_memory_pool().release_unused()
        return ids
