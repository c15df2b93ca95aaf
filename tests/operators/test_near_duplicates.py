import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from signalmill.operators import near_duplicates
from signalmill.operators.execution import materialize
from signalmill.operators.near_duplicates import (
    band_shape,
    build_bucket_index,
    find_earliest_matches,
)

NUM_TERMS = 2000


def build_index(spark, matrix: np.ndarray):
    rows = [
        (doc_id, SparseVector(NUM_TERMS, np.flatnonzero(row), row[row > 0]))
        for doc_id, row in enumerate(matrix)
    ]
    shape = near_duplicates.band_shape(len(rows), 0.85)
    return materialize(
        build_bucket_index(spark.createDataFrame(rows, ["id", "features"]), shape)
    )


def l2_normalize(vectors) -> np.ndarray:
    return np.array(vectors) / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
    )


def text(rng, length: int) -> np.ndarray:
    return np.bincount(
        rng.choice(NUM_TERMS, length, replace=False),
        rng.uniform(1, 2, length),
        NUM_TERMS,
    )


def assert_matches_brute_force(spark, matrix: np.ndarray) -> None:
    similarities = np.tril(matrix @ matrix.T, -1)
    expected = {
        doc_id: int(np.argmax(row >= 0.85))
        for doc_id, row in enumerate(similarities)
        if row.max() >= 0.85
    }
    matches = find_earliest_matches(
        build_index(spark, matrix), 0.85, block_size=10
    ).collect()
    assert len({row.id for row in matches}) == len(matches)
    assert all(row.similarity >= 0.85 for row in matches)
    assert [row.similarity for row in matches] == pytest.approx(
        [similarities[row.id, row.match] for row in matches]
    )
    assert (
        sum(expected[row.id] == row.match for row in matches)
        >= 0.98 * len(expected)
        > 0
    )


def test_finds_near_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    originals = [text(rng, 60) for _ in range(100)]
    variants = [
        originals[rng.integers(100)] + text(rng, rng.integers(40)) for _ in range(200)
    ]
    assert_matches_brute_force(
        spark,
        l2_normalize(
            rng.permutation([*originals, *variants, *np.zeros((2, NUM_TERMS))])
        ),
    )


def test_finds_matches_in_hot_bucket_when_tiles_span_arrow_batches(
    spark, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(near_duplicates, "band_shape", lambda *_: (1, 1))
    rng = np.random.default_rng(2)
    template = text(rng, 40)
    variants = [template + text(rng, 15) for _ in range(250)]
    assert_matches_brute_force(spark, l2_normalize([*variants, *variants[-40:]]))


def test_large_duplicate_group_needs_one_pass_of_small_tiles(spark, monkeypatch):
    calls = []
    compare = near_duplicates._compared
    monkeypatch.setattr(
        near_duplicates,
        "_compared",
        lambda df, *args: calls.append(df) or compare(df, *args),
    )
    duplicates = l2_normalize([text(np.random.default_rng(3), 30)] * 1000)
    matches_df = find_earliest_matches(
        build_index(spark, duplicates), 0.85, block_size=10
    )
    assert matches_df.filter("match = 0").count() == 999
    (tiles_df,) = calls
    assert [
        row["count"]
        for row in tiles_df.groupBy("seeker_block", "partner_block").count().collect()
    ] == [20] * 100


def test_band_size_and_count_grow_with_corpus_size():
    (small_size, small_count), (large_size, large_count) = band_shape(
        10_000, 0.85
    ), band_shape(10**10, 0.85)
    assert small_size < large_size and small_count < large_count
