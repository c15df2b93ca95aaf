from collections import Counter

import pytest
from pyspark.sql import functions as F

from signalmill.operators.sampling import (
    random_sample,
    random_split,
    stratified_split,
    undersample,
)
from tests.compare import assert_rows_equal, collect_column

GROUP_SIZES = {"large": 1000, "medium": 13, "tiny": 2}


@pytest.fixture(scope="module")
def rows(spark):
    labels = [label for label, size in GROUP_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(labels)), "id bigint, label string")


def test_stratified_split_has_exact_sizes_and_ignores_row_order(rows, as_if_large):
    split = stratified_split(rows, "id", "label", 0.2).collect()
    assert Counter(row.label for row in split if row.split == "test") == {
        "large": 200,
        "medium": 3,
    }
    assert all(
        (row.fold is None) == (row.split == "test")
        and row.class_size == GROUP_SIZES[row.label]
        for row in split
    )
    for label in GROUP_SIZES:
        fold_sizes = [
            sum(row.label == label and row.fold == fold for row in split)
            for fold in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert_rows_equal(
        stratified_split(rows.orderBy(F.desc("id")), "id", "label", 0.2), split
    )


def test_random_split_rounds_test_size_up_exactly(rows):
    assert (
        random_split(rows.filter("id < 15"), "id", 0.2).filter("split = 'test'").count()
        == 3
    )
    assert (
        random_split(rows.filter("id < 16"), "id", 0.2).filter("split = 'test'").count()
        == 4
    )


def test_random_sample_is_deterministic_uniform_and_seed_dependent(rows):
    sampled_ids = set(collect_column(random_sample(rows, "id", 400), "id"))
    assert len(sampled_ids) == 400
    assert 160 < sum(row_id < 507 for row_id in sampled_ids) < 240
    assert sampled_ids == set(
        collect_column(random_sample(rows.repartition(3), "id", 400), "id")
    )
    assert (
        120
        < len(
            sampled_ids
            & set(collect_column(random_sample(rows, "id", 400, seed=1), "id"))
        )
        < 200
    )


def test_undersample_reduces_each_class_to_minority_class_size(rows):
    class_counts_df = (
        undersample(rows, "id", "label").groupBy("label", "class_size").count()
    )
    assert_rows_equal(
        class_counts_df, [(label, size, 2) for label, size in GROUP_SIZES.items()]
    )
