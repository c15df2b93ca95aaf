"""Split text into overlapping chunks. Lengths are measured in code points."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.batches import map_values

CHUNK_SIZE = 800
CHUNK_OVERLAP = 100

# Separators to split on, in order of preference.
SEPARATORS = ("\n\n", "\n", " ")


def fixed_chunks(
    text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Split text into chunks of up to ``size`` characters with a stride of ``size - overlap``.

    Uses a single regex pass, because each substring call would rescan a long UTF-8 string from the start.
    """
    _validate_overlap(size, overlap)
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{size}}}+)).{{1,{size - overlap}}}+"), 1
    )


def natural_chunks(
    text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Split text into trimmed, non-empty chunks, preferring paragraph, then line, then word boundaries."""
    _validate_overlap(size, overlap)

    def split_document(document: str) -> list[str]:
        chunks = _iter_chunks(document, size, overlap)
        return [trimmed for chunk in chunks if (trimmed := chunk.strip(" \t\n\r"))]

    return map_values(text, split_document, "array<string>")


def _validate_overlap(size: int, overlap: int) -> None:
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap ({overlap}) must be at least 0 and less than the chunk size ({size})"
        )


def _get_split_lengths(text: str, separators: Sequence[str], size: int) -> list[int]:
    """Return the split lengths for the first separator, recursing on oversized splits with the remaining ones."""
    if not separators:
        return [1] * len(text)
    separator_length = len(separators[0])
    lengths = [
        length + separator_length for length in map(len, text.split(separators[0]))
    ]
    lengths[-1] -= separator_length
    if max(lengths) <= size:
        return lengths
    result = []
    for length, end in zip(lengths, accumulate(lengths)):
        result += (
            [length]
            if length <= size
            else _get_split_lengths(text[end - length : end], separators[1:], size)
        )
    return result


def _iter_chunks(text: str, size: int, overlap: int) -> Iterator[str]:
    """Greedily merge splits into chunks, reusing the trailing splits of each chunk as overlap for the next."""
    offsets = list(accumulate(_get_split_lengths(text, SEPARATORS, size), initial=0))
    start_idx = 0
    while (
        overflow_idx := bisect_right(offsets, offsets[start_idx] + size, start_idx)
    ) < len(offsets):
        end = offsets[overflow_idx - 1]
        yield text[offsets[start_idx] : end]
        start_idx = bisect_left(
            offsets, max(end - overlap, offsets[overflow_idx] - size), start_idx
        )
    yield text[offsets[start_idx] :]
