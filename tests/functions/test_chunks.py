import cProfile
import random

import pytest
from pyspark.sql import functions as F

from signalmill.functions import chunks as chunking
from signalmill.functions.chunks import fixed_chunks, natural_chunks

SIZE, OVERLAP = 20, 6


def generate_random_texts() -> list[str]:
    rng = random.Random(1)
    parts = ["a", "word", "\N{GRINNING FACE}", " ", " ", "\n", "\n\n", "\t\r", "x" * 23]
    return ["".join(rng.choices(parts, k=length)) for length in range(120)]


def reference_chunks(text: str, size: int, overlap: int) -> list[str]:
    """Chunk text with a naive reference implementation of ``natural_chunks``."""
    segments = [text]
    for level, separator in enumerate(["\n\n", "\n", " "]):
        delimited = (
            s.replace(separator, separator + "\0") if level == 0 or len(s) > size else s
            for s in segments
        )
        segments = [
            part for segment in delimited for part in segment.split("\0") if part
        ]
    segments = [
        part
        for segment in segments
        for part in (segment if len(segment) > size else [segment])
    ]
    chunks, start, end = [], 0, 0
    while end < len(segments):
        while (
            len("".join(segments[start:end])) > overlap
            or len("".join(segments[start : end + 1])) > size
        ):
            start += 1
        while end < len(segments) and len("".join(segments[start : end + 1])) <= size:
            end += 1
        chunks.append("".join(segments[start:end]).strip(" \t\n\r"))
    return [chunk for chunk in chunks if chunk]


def test_fixed_chunks_are_slices_by_code_point(apply):
    texts = generate_random_texts()
    expected = [
        [text[start : start + SIZE] for start in range(0, len(text), SIZE - OVERLAP)]
        for text in texts
    ]
    assert apply(lambda text: fixed_chunks(text, SIZE, OVERLAP), texts) == expected


def test_natural_chunks_match_reference(apply):
    texts = generate_random_texts()
    actual = apply(lambda text: natural_chunks(text, SIZE, OVERLAP), [*texts, None])
    assert actual == [*(reference_chunks(text, SIZE, OVERLAP) for text in texts), None]


@pytest.mark.parametrize("chunker", [fixed_chunks, natural_chunks])
def test_overlap_must_be_smaller_than_chunk_size(spark, chunker):
    with pytest.raises(ValueError, match="overlap"):
        chunker(F.col("text"), 10, 10)


def test_chunking_long_line_avoids_per_word_calls(monkeypatch):
    monkeypatch.setattr(
        chunking, "map_values", lambda text, function, _: function(text)
    )
    with cProfile.Profile() as profile:
        actual = natural_chunks("word " * 14_020)
    assert actual == [" ".join(["word"] * 160)] * 100
    assert sum(entry.callcount for entry in profile.getstats()) < 2000
