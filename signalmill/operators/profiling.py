"""Column profiling and summary statistics for any DataFrame."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from signalmill.functions.numbers import finite
from signalmill.operators.execution import materialize
from signalmill.operators.joins import lookup_join
from signalmill.operators.quantiles import exact_quantiles

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
WHISKER_IQR_MULTIPLIER = 1.5

# A HyperLogLog sketch with 2^15 registers estimates a distinct count with a standard error of about 0.6%.
_SKETCH_BITS = 15


def numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type, missing count (null or NaN) and, for strings, exact distinct count."""
    numeric_names = numeric_columns(rows)

    def build_column_stats(name: str, data_type: str) -> Column:
        is_missing = (
            F.isnull(name) | F.isnan(name) if name in numeric_names else F.isnull(name)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("missing_count"),
        )

    string_names = [name for name, data_type in rows.dtypes if data_type == "string"]
    values = F.create_map(
        *(part for name in string_names for part in (F.lit(name), name))
    ).cast("map<string,string>")
    distinct_counts = rows.select(
        F.explode(values).alias("column_name", "value")
    ).groupBy("column_name")
    distinct_counts = distinct_counts.agg(
        F.count_distinct("value").alias("distinct_count")
    )
    stats = rows.agg(
        F.array(*(build_column_stats(*column) for column in rows.dtypes)).alias("cells")
    ).select(F.inline("cells"))
    missing_count = F.col("missing_count")
    rank = F.row_number().over(Window.orderBy(missing_count.desc(), "column_name"))
    return stats.join(distinct_counts, "column_name", "left").select(
        *stats.columns,
        F.try_divide(100 * missing_count, "row_count").alias("missing_pct"),
        F.when(F.col("data_type") == "string", F.zeroifnull("distinct_count")).alias(
            "distinct_count"
        ),
        F.when(missing_count > 0, rank).alias("missing_rank"),
    )


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Return each column's value count, with sketch-based distinct count and percentiles, in a single scan."""
    numeric_names = numeric_columns(rows)

    def build_column_stats(name: str) -> Column:
        value = finite(name) if name in numeric_names else F.col(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        percentiles = (
            F.percentile_approx(value, list(PERCENTILES.values()))
            if name in numeric_names
            else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            percentiles.cast("array<double>").alias("cuts"),
        )

    stats = rows.agg(
        F.array(*map(build_column_stats, rows.columns)).alias("cells")
    ).select(F.inline("cells"))
    return stats.withColumns(
        {name: F.col("cuts")[index] for index, name in enumerate(PERCENTILES)}
    ).drop("cuts")


def histogram(
    rows: DataFrame, column: str, by: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count each group's finite values in equal-width bins over that group's range, including empty bins."""
    values = rows.select(*by, finite(column).alias("value")).filter(
        F.col("value").isNotNull()
    )
    ranges = materialize(
        values.groupBy(*by).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.zeroifnull(F.floor(F.try_divide(bins * (F.col("value") - low), span)))
    joined = lookup_join(values, ranges, by, "inner", match_nulls=True)
    counts = joined.groupBy(
        *by, F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin")
    ).count()
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return lookup_join(all_bins, counts, [*by, "bin"], match_nulls=True).select(
        *by,
        "bin",
        (low + F.col("bin") * span / bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * span / bins).alias("bin_high"),
        F.zeroifnull("count").alias("row_count"),
    )


def box_plot(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the exact quartiles, whiskers and outlier counts of the column's finite values."""
    value = F.col("value")
    values = rows.select(finite(column).alias("value"))
    fractions = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = exact_quantiles(
        values, {name: ("value", fraction) for name, fraction in fractions.items()}
    ).first()
    q1, median, q3 = (F.lit(quartile).cast("double") for quartile in quartiles)
    lower_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    upper_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return values.agg(
        F.count(value).alias("row_count"),
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.min(F.when(value >= lower_fence, value)).alias("whisker_low"),
        F.max(F.when(value <= upper_fence, value)).alias("whisker_high"),
        F.count_if(value < lower_fence).alias("outliers_low"),
        F.count_if(value > upper_fence).alias("outliers_high"),
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are finite."""
    pair_structs = ", ".join(
        f"named_struct('a', {a}, 'b', {b}, 'x', nvl2(v{b}, v{a}, null), 'y', nvl2(v{a}, v{b}, null))"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    values = rows.select(
        *(finite(column).alias(f"v{index}") for index, column in enumerate(columns))
    )
    # Add an all-null row so that every pair appears even for empty input. The aggregates ignore it.
    values = values.unionByName(
        rows.sparkSession.sql("SELECT double(null) AS v0"), allowMissingColumns=True
    )
    a, b, x, y = map(F.col, "abxy")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = (
        F.when(a == b, 1.0)
        .when(F.abs(coefficient) > 1, F.signum(coefficient))
        .otherwise(coefficient)
    )
    pair_stats = values.selectExpr(f"inline(array({pair_structs}))").groupBy(a, b)
    pair_stats = pair_stats.agg(
        F.count(x).alias("pair_count"),
        F.when(has_variance, clamped).alias("correlation"),
    )
    names = F.lit(list(columns))
    symmetric_pairs = F.array_distinct(
        F.array(F.array(names[a], names[b]), F.array(names[b], names[a]))
    )
    return pair_stats.withColumn("pair", F.explode(symmetric_pairs)).select(
        F.col("pair")[0].alias("column_a"),
        F.col("pair")[1].alias("column_b"),
        "pair_count",
        "correlation",
    )
