"""Housing queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.models.catalog import ModelSpec
from signalmill.operators import profiling
from signalmill.plans.housing import audit, exploration
from signalmill.sources.store import Store
from signalmill.sources.tables import read_table


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data types, missing value counts and distinct counts for the listing columns."""
    return profiling.profile(_read_listings(spark, data_dir).drop("listing_id"))


def property_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and percentiles for the listing columns."""
    return profiling.approximate_profile(
        _read_listings(spark, data_dir).drop("listing_id")
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per price bin on the raw and logarithmic scales."""
    return exploration.price_histogram(_read_listings(spark, data_dir))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts."""
    return exploration.price_box_plot(_read_listings(spark, data_dir))


def property_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric listing columns, including price."""
    return exploration.price_correlations(_read_listings(spark, data_dir))


def property_market_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median prices for the states with the most listings and for each bedroom count."""
    return exploration.market_breakdown(_read_listings(spark, data_dir))


def property_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of listings with a non-null price."""
    return exploration.sample_listings(_read_listings(spark, data_dir))


def price_prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most accurate stored predictions for each of the three models."""
    return audit.audit_prices(Store.temporary(spark), _read_listings(spark, data_dir))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_listings")
