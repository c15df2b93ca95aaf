import pytest

from signalmill.operators import profiling
from tests.compare import assert_rows_equal


def test_approximate_profile_is_within_error_bounds(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 80000, id, double('nan')) AS number",
        "if(id % 2 = 0, '', string(id % 1000)) AS text",
        "int(null) AS gap",
    )
    stats = {
        row.column_name: row for row in profiling.approximate_profile(df).collect()
    }
    assert stats["number"].value_count == 80_000
    assert stats["number"].distinct_estimate == pytest.approx(80_000, rel=0.03)
    for name, fraction in profiling.PERCENTILES.items():
        assert stats["number"][name] == pytest.approx(80_000 * fraction, abs=20)
    assert (stats["text"].distinct_estimate, stats["text"].p50) == (501, None)
    assert tuple(stats["gap"]) == ("gap", 0, 0, None, None, None, None, None)


def test_correlation_is_null_for_constant_columns(spark):
    df = spark.range(30, numPartitions=4).selectExpr("id AS rising", "0.1d AS flat")
    expected = [
        ("rising", "rising", 1.0),
        ("rising", "flat", None),
        ("flat", "rising", None),
        ("flat", "flat", None),
    ]
    assert_rows_equal(
        profiling.correlations(df, df.columns).drop("pair_count"), expected
    )


def test_histogram_puts_constant_values_in_first_bin(spark):
    df = spark.range(3).selectExpr("string(null) AS kind", "2.5d AS value")
    assert_rows_equal(
        profiling.histogram(df, "value", ["kind"], bins=2),
        [(None, 0, 2.5, 2.5, 3), (None, 1, 2.5, 2.5, 0)],
    )


def test_profiling_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], "number double, text string")
    expected = [
        ("number", "double", 0, 0, None, None, None),
        ("text", "string", 0, 0, None, 0, None),
    ]
    assert_rows_equal(profiling.profile(empty_df), expected)
    assert_rows_equal(
        profiling.box_plot(empty_df, "number"),
        [(0, None, None, None, None, None, 0, 0)],
    )
    assert_rows_equal(
        profiling.correlations(empty_df, ["number"]), [("number", "number", 0, None)]
    )
