"""Exact quantiles in bounded memory.

Spark's ``percentile`` collects a group's distinct values in one task. Clamping values to an interval
that brackets a quantile does not change that quantile. This module uses sketches to find a narrow bracket
guaranteed to contain it, then clamps all values to the bracket, so ``percentile`` handles only a few
distinct values. Each pass is a scan with map-side aggregation; the input is never sorted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize
from signalmill.operators.joins import join_group_summary

MAX_DISTINCT_VALUES = 500_000

# Each sketch is queried at 1,000 steps, with a rank error of at most a quarter of a step. A bracket spans
# at most four steps, so each pass leaves less than 1/200 of the values strictly inside it.
_STEPS = 1000
_SKETCH_ACCURACY = 4 * _STEPS
_SHRINK_PER_PASS = 200

# A single task merges all of a group's sketches, so cap the number per scan regardless of cluster size.
_MAX_SKETCHES = 16_384


def exact_quantiles(
    df: DataFrame,
    quantiles: Mapping[str, tuple[str, float]],
    by: Sequence[str] = (),
    max_values: int = MAX_DISTINCT_VALUES,
) -> DataFrame:
    """Return one row per group, with an exact quantile for each ``name: (column, fraction)`` in ``quantiles``.

    Quantiles ignore nulls and use linear interpolation. Values must be finite.
    """
    values = df.select(
        *by,
        *(
            F.col(column).cast("double").alias(name)
            for name, (column, _) in quantiles.items()
        ),
    )
    candidate_count = values.count()
    values = values.coalesce(_MAX_SKETCHES)
    bracketed = values.withColumns(
        {_bracket_column_name(name): F.lit([-math.inf, math.inf]) for name in quantiles}
    )
    while candidate_count > max_values:
        bracket_exprs = [
            _narrow_bracket(name, fraction).alias(_bracket_column_name(name))
            for name, (_, fraction) in quantiles.items()
        ]
        brackets = bracketed.groupBy(*by).agg(*bracket_exprs)
        bracketed = join_group_summary(
            values, materialize(brackets) if by else brackets, by
        )
        candidate_count //= _SHRINK_PER_PASS
    return bracketed.groupBy(*by).agg(
        *(
            F.percentile(_clamp_to_bracket(name), fraction).alias(name)
            for name, (_, fraction) in quantiles.items()
        )
    )


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    return (
        exact_quantiles(df, {column: (column, 0.5) for column in columns})
        .first()
        .asDict()
    )


def _bracket_column_name(name: str) -> str:
    return f"_bracket_{name}"


def _clamp_to_bracket(name: str) -> Column:
    value = F.col(name)
    low = F.col(_bracket_column_name(name))[0]
    high = F.col(_bracket_column_name(name))[1]
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _narrow_bracket(name: str, fraction: float) -> Column:
    """Return an aggregate expression that narrows the bracket using a sketch of the values strictly inside it."""
    value = F.col(name)
    low = F.col(_bracket_column_name(name))[0]
    high = F.col(_bracket_column_name(name))[1]
    interior_value = F.when((value > low) & (value < high), value)
    fractions = F.expr(
        f"array({', '.join(f'{step / _STEPS}d' for step in range(_STEPS + 1))})"
    )
    sketch = F.percentile_approx(interior_value, fractions, _SKETCH_ACCURACY)
    rank = (F.count(value) - 1) * fraction + 1 - F.count_if(value <= low)
    lower_step = F.floor(F.try_divide((rank - 2) * _STEPS, F.count(interior_value))) - 1
    upper_step = F.ceil(F.try_divide((rank + 2) * _STEPS, F.count(interior_value))) + 1

    def get_sketch_value(step: Column, min_step: int, max_step: int) -> Column:
        return F.get(
            sketch,
            F.greatest(F.least(step, F.lit(max_step)), F.lit(min_step)).cast("int"),
        )

    return F.array(
        F.coalesce(get_sketch_value(lower_step, -1, _STEPS), F.min(low)),
        F.coalesce(get_sketch_value(upper_step, 0, _STEPS + 1), F.max(high)),
    )
