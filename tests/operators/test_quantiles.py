import numpy as np
import pandas as pd
import pytest

from signalmill.operators.execution import materialize
from signalmill.operators.quantiles import MAX_DISTINCT_VALUES, exact_quantiles, medians

FRACTIONS = (0.0, 0.01, 0.5, 0.75, 1.0)
QUANTILE_SPECS = {
    f"q{index}": ("value", fraction) for index, fraction in enumerate(FRACTIONS)
}


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        "spread": rng.lognormal(0, 3, 60_000) - 1,
        "mostly equal": np.concatenate(
            [np.full(20_000, 5.0), rng.normal(5, 1, 10_001)]
        ),
        "two values": np.repeat([1.0, 2.0], 5_000),
        None: np.array([7.0]),
    }


@pytest.fixture(scope="module")
def rows(spark, samples):
    pandas_df = pd.concat(
        pd.DataFrame({"kind": kind, "value": values})
        for kind, values in samples.items()
    )
    nulls_df = spark.sql(
        "SELECT 'all null', double(null) UNION ALL SELECT 'spread', null"
    )
    return materialize(spark.createDataFrame(pandas_df).union(nulls_df).repartition(5))


@pytest.mark.parametrize(
    "max_values",
    [MAX_DISTINCT_VALUES, 1000, 10],
    ids=["direct", "one pass", "two passes"],
)
def test_grouped_quantiles_are_exact_regardless_of_refinement_passes(
    rows, samples, max_values
):
    actual = {
        row.kind: list(row[1:])
        for row in exact_quantiles(rows, QUANTILE_SPECS, ["kind"], max_values).collect()
    }
    assert actual.pop("all null") == [None] * len(FRACTIONS)
    assert actual == {
        kind: pytest.approx(np.quantile(values, FRACTIONS), rel=1e-12)
        for kind, values in samples.items()
    }


def test_global_quantiles_are_exact_after_refinement(rows, samples):
    expected = np.quantile(np.concatenate(list(samples.values())), FRACTIONS)
    assert list(
        exact_quantiles(rows, QUANTILE_SPECS, max_values=10).first()
    ) == pytest.approx(expected, rel=1e-12)


def test_median_is_null_for_empty_input(rows):
    assert medians(rows.limit(0), ["value"]) == {"value": None}
