"""Tests for the peak memory usage of text operators on a single large batch of synthetic words."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalmill.operators import lexicon, near_duplicates
from signalmill.operators.tfidf import TermSettings, Vocabulary

WORDS = pa.array([f"word{i:04d}" for i in range(5000)])
VOCABULARY = Vocabulary(
    TermSettings(fold=False),
    10,
    pa.table({"term": WORDS, "idf": np.linspace(1, 3, 5000)}),
)


@pytest.fixture
def plain_functions(spark, monkeypatch):
    """Patch `arrow_udf` so that operators return the underlying Python function instead of a Column."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda *columns: func)


@pytest.fixture(scope="module")
def word_lists():
    words = WORDS.take(np.random.default_rng(1).integers(5000, size=1_500_000))
    return pa.ListArray.from_arrays(
        np.arange(0, len(words) + 1, 500, dtype=np.int32), words
    )


def measure_peak_memory(func, *args):
    """Call `func` and return its result and the peak memory allocated by NumPy and Python, in MB."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def assert_memory_bounded_and_row_wise(func, batch, limit_mb):
    single_row_results = [func(batch[i : i + 1])[0] for i in range(0, len(batch), 199)]
    result, peak_mb = measure_peak_memory(func, batch)
    assert len(result) == len(batch) and list(result[::199]) == single_row_results
    assert peak_mb < limit_mb


def test_tfidf_weights_have_low_memory_overhead(plain_functions, word_lists):
    assert_memory_bounded_and_row_wise(VOCABULARY.weights("text"), word_lists, 50)


def test_lemmatization_uses_bounded_memory(plain_functions, word_lists):
    entries = pa.table(
        {"word": WORDS[:100], "lemma": WORDS[100:200], "is_stop": np.arange(100) < 50}
    )
    assert_memory_bounded_and_row_wise(
        lexicon._lemmatize_with_udf(F.col("tokens"), entries), word_lists, 8
    )


def test_tfidf_vectors_have_low_memory_overhead(plain_functions, word_lists):
    assert_memory_bounded_and_row_wise(VOCABULARY.vector("text"), word_lists, 40)


def test_preserves_row_order_for_empty_null_and_very_long_texts(
    plain_functions, word_lists
):
    edge_cases = pa.array([None, WORDS.to_pylist() * 30, [], None], word_lists.type)
    vectors, peak_mb = measure_peak_memory(
        VOCABULARY.vector("text"),
        pa.concat_arrays([edge_cases, word_lists, edge_cases]),
    )
    for edge_case_vectors in (vectors[:4], vectors[-4:]):
        assert [len(vector["indices"]) for vector in edge_case_vectors] == [
            0,
            5000,
            0,
            0,
        ]
    assert len(vectors) == len(word_lists) + 8 and peak_mb < 50


def test_bucket_key_hashing_uses_bounded_memory(plain_functions, word_lists):
    vectors = VOCABULARY.vector("text")(word_lists)
    assert_memory_bounded_and_row_wise(
        near_duplicates._bucket_keys("vector", 2, 3, seed=1), vectors, 15
    )


def test_tile_with_many_distinct_terms_is_not_fully_densified():
    term_indices = [list(range(i * 100, i * 100 + 100)) for i in [*range(399), 7]]
    vectors = [{"indices": indices, "values": [0.1] * 100} for indices in term_indices]
    tile = pa.record_batch(
        {"id": np.arange(400), "seeks": np.arange(400) >= 200, "vector": vectors}
    )
    matches, peak_mb = measure_peak_memory(
        near_duplicates._find_tile_matches, tile, [0, 400], 0.85
    )
    assert (
        matches.to_pylist() == [{"id": 399, "match": 7, "similarity": pytest.approx(1)}]
        and peak_mb < 30
    )
