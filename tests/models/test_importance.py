from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from signalmill.models.importance import permutation_importance


def test_rescores_only_rows_changed_by_permutation(spark):
    parity = (F.col("id") % 2).cast("double")
    features = array_to_vector(F.array(parity, F.lit(1.0)))
    df = spark.range(200).withColumns(
        {"label": parity.cast("string"), "features": features}
    )
    scored_counts = []

    def score(input_df):
        scored_counts.append(input_df.count())
        return input_df.withColumn(
            "predicted", vector_to_array("features")[0].cast("string")
        )

    informative, constant = sorted(
        permutation_importance(
            SimpleNamespace(score=score), df, 2, shuffles=3
        ).collect()
    )

    assert tuple(constant) == (1, 0.0, 0.0)
    assert informative.permutation_importance == pytest.approx(0.5, abs=0.1)
    assert scored_counts == [200, round(informative.permutation_importance * 3 * 200)]
