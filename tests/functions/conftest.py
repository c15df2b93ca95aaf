import pytest
from pyspark.sql import functions as F

from signalmill.operators.execution import create_small_dataframe
from tests.compare import collect_column


@pytest.fixture
def apply(spark):
    """Apply a column function to a list of values and collect the results."""

    def apply_function(function, values, value_type="string") -> list:
        df = create_small_dataframe(
            spark, ({"value": value} for value in values), f"value {value_type}"
        )
        return collect_column(df, function(F.col("value")))

    return apply_function


@pytest.fixture
def check(apply):
    """Assert that a column function maps each key of a dictionary to its value."""

    def assert_cases(function, cases: dict, value_type="string") -> None:
        assert dict(zip(cases, apply(function, cases, value_type))) == cases

    return assert_cases
