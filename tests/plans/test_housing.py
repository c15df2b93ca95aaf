import json

import pytest

from signalmill.models.catalog import ModelSpec
from signalmill.plans.housing import audit, errors, expected_sql, exploration, queries
from signalmill.sources.tables import read_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    parametrize_queries,
)


@parametrize_queries(
    {
        queries.property_profile: expected_sql.COLUMN_PROFILE,
        queries.price_histogram: expected_sql.PRICE_HISTOGRAM,
        queries.price_box_stats: expected_sql.PRICE_BOX_PLOT,
        queries.property_correlations: expected_sql.CORRELATIONS,
        queries.property_market_breakdown: expected_sql.MARKET_BREAKDOWN,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_sample_is_numbered_in_listing_id_order(table):
    listings = table("property_listings")
    sample = exploration.sample_listings(listings, size=10).orderBy("listing_id")
    assert collect_column(sample, "sample_no") == list(range(1, 11))
    assert set(collect_column(sample, "candidate_count")) == {
        listings.filter("price IS NOT NULL").count()
    }


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [
        (1, "A", 100.0, 110.0),
        (2, "A", 100.0, 90.0),
        (3, "A", 200.0, 280.0),
        (4, "B", 0.0, 20.0),
    ]
    df = spark.createDataFrame(
        rows, ["listing_id", "state", "actual_price", "predicted_price"]
    )
    return df.withColumn("city", df.state)


class TestErrors:
    def test_overall_metrics(self, predictions):
        assert_rows_equal(
            errors.error_metrics(predictions),
            [(4, 30.0, 15.0, 20.0, 1750**0.5, 1 - 7000 / 20000)],
        )

    def test_excludes_states_with_too_few_listings(self, predictions):
        assert_rows_equal(
            errors.most_accurate_states(predictions), [("A", 1, 3, 20.0, 100 / 3)]
        )

    def test_breaks_ties_by_lowest_listing_id(self, predictions):
        ranked_df = errors.best_and_worst(predictions, count=2).select(
            "side", "side_rank", "listing_id"
        )
        assert_rows_equal(
            ranked_df,
            [("best", 1, 1), ("best", 2, 2), ("worst", 1, 3), ("worst", 2, 1)],
        )


def test_audit_does_not_broadcast_property_tables(store, table, broadcast_keys):
    report = store.replace(
        "report",
        audit.audit_prices(store, table("property_listings"), [ModelSpec("ridge")]),
    )
    assert report.count() and broadcast_keys and "property_id" not in broadcast_keys
