"""Exploratory analysis of raw listings: price distribution, correlations, market breakdowns and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import finite
from signalmill.operators import profiling
from signalmill.operators.execution import materialize, run_concurrently
from signalmill.operators.ordering import top_k, with_row_number
from signalmill.operators.quantiles import exact_quantiles
from signalmill.operators.sampling import SEED, random_sample
from signalmill.plans.housing.ingest import NUMERIC_COLUMNS


def price_histogram(listings: DataFrame, bins: int = 30) -> DataFrame:
    """Count listings per price bin on the 'raw' and 'log1p' scales."""
    prices = listings.select(
        F.col("price").alias("raw"), F.log1p("price").alias("log1p")
    )
    unpivoted = prices.unpivot([], prices.columns, "price_scale", "value")
    return profiling.histogram(
        unpivoted, "value", ["price_scale"], bins
    ).withColumnRenamed("row_count", "listing_count")


def price_box_plot(listings: DataFrame) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts."""
    column_renames = {"row_count": "listing_count", "median": "median_price"}
    return profiling.box_plot(listings, "price").withColumnsRenamed(column_renames)


def price_correlations(listings: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric columns and rank their correlations with price."""
    rank = F.row_number().over(
        Window.partitionBy("column_a").orderBy(
            F.desc_nulls_last("correlation"), "column_b"
        )
    )
    is_price_correlation = (F.col("column_a") == "price") & F.isnotnull("correlation")
    return profiling.correlations(listings, NUMERIC_COLUMNS).withColumn(
        "price_rank", F.when(is_price_correlation, rank)
    )


def market_breakdown(listings: DataFrame, states: int = 20) -> DataFrame:
    """Compute listing count and median price for the states with the most listings and for each bedroom count."""
    cleaned = listings.select(
        "state", finite("bed").alias("bed"), finite("price").alias("price")
    )

    def count_by(column: str) -> DataFrame:
        return (
            cleaned.filter(F.isnotnull(column))
            .groupBy(column)
            .agg(F.count("*").alias("listing_count"))
        )

    def with_median_price(column: str, groups: DataFrame) -> DataFrame:
        groups = materialize(groups)
        medians = exact_quantiles(
            cleaned.join(groups, column, "left_semi"),
            {"median_price": ("price", 0.5)},
            [column],
        )
        return groups.join(medians, column).withColumn("breakdown", F.lit(column))

    by_state, by_bed = run_concurrently(
        listings.sparkSession,
        lambda: with_median_price(
            "state",
            top_k(
                count_by("state"),
                [],
                [F.desc("listing_count"), "state"],
                states,
                "row_no",
            ),
        ),
        lambda: with_median_price(
            "bed", with_row_number(count_by("bed"), ["bed"], name="row_no")
        ),
    )
    return by_state.unionByName(by_bed, allowMissingColumns=True).select(
        "breakdown",
        F.col("row_no").cast("int"),
        "state",
        "bed",
        "listing_count",
        "median_price",
    )


def sample_listings(
    listings: DataFrame, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of listings with a non-null price, numbered in listing ID order."""
    candidates = listings.filter(F.isnotnull("price"))
    sample = top_k(
        random_sample(candidates, "listing_id", size, seed),
        [],
        ["listing_id"],
        size,
        "sample_no",
    )
    return sample.select(
        F.col("sample_no").cast("int"),
        F.lit(candidates.count()).cast("bigint").alias("candidate_count"),
        *("listing_id", "city", "state", "price", "bed", "bath", "house_size"),
    )
