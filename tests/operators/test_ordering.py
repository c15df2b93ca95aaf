import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize
from signalmill.operators.ordering import (
    top_k,
    with_row_number,
    with_lag,
    with_running_totals,
)
from tests.compare import assert_rows_equal, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: one group holds most rows and so spans several partitions. Group keys and values may be null."""
    choice = random.Random(7).choice
    groups = ["hot"] * 8 + ["a", "z", None]
    values = [None, *range(20)]
    records = [
        (row_id, choice(groups), choice(values), choice(range(5)))
        for row_id in range(1500)
    ]
    return materialize(
        spark.createDataFrame(records, "id int, team string, value int, amount int")
    )


@pytest.fixture
def order(spark):
    return [F.desc_nulls_last("value"), F.col("id")]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function(rows, order, by):
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "id", F.row_number().over(window.orderBy(*order)), F.count("*").over(window)
    )
    assert_rows_equal(
        with_row_number(rows, order, by, size="size").select("id", "position", "size"),
        expected_df,
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_function(rows, order, by):
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "id", F.sum("amount").over(window.orderBy(*order)), F.sum("amount").over(window)
    )
    totals_df = with_running_totals(rows, ["amount"], order, by)
    assert_rows_equal(
        totals_df.select("id", "running_amount", "total_amount"), expected_df
    )


def test_lag_matches_window_function(rows):
    expected_df = rows.select(
        "id", F.lag("value").over(Window.partitionBy("team").orderBy("id"))
    )
    assert_rows_equal(
        with_lag(rows, "value", ["id"], ["team"], "before").select("id", "before"),
        expected_df,
    )


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_for_small_and_large_k(rows, order, by, k):
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert_rows_equal(top_k(rows, by, order, k), ranked_df.filter(F.col("rank") <= k))


def test_top_k_limits_each_group_before_shuffle(rows, order):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k(rows, ["team"], order, 3)
    )


def test_row_number_handles_empty_input(rows, order):
    assert with_row_number(rows.filter("id < 0"), order).collect() == []
