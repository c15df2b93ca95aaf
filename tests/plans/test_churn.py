from datetime import date, datetime

import pytest

from signalmill.plans.churn import dataset, expected_sql, queries
from signalmill.sources.store import Store
from tests.compare import assert_matches_sql, parametrize_queries
from tests.odd_rows import NOW


@parametrize_queries(
    {
        queries.churn_labels: expected_sql.CUSTOMER_LABELS,
        queries.churned_accounts: expected_sql.CHURNED_ACCOUNTS,
        queries.churn_rate_by_split: expected_sql.CHURN_RATES,
        queries.churn_training_dataset: expected_sql.TRAINING_TABLE,
        queries.churn_feature_matrix: expected_sql.FEATURE_MATRIX,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_refresh_resumes_after_load_failure(store, csv_dir, data_dir, monkeypatch):
    original_append = Store.append

    def fail_on_usage_events(self, name, df):
        if name == "crm/usage_events":
            raise ConnectionError("stopped on purpose")
        return original_append(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "append", fail_on_usage_events)
        dataset.refresh_dataset(store, csv_dir, NOW)
    training_df = dataset.refresh_dataset(store, csv_dir, NOW)
    assert_matches_sql(
        training_df, expected_sql.TRAINING_TABLE_OF_LOADED_ROWS, data_dir
    )
    assert (
        store.load_json(dataset.CHURN_RATES)["all"]["customer_count"]
        == training_df.count()
    )


def test_label_updates_are_append_only(store, crm):
    initial_count = dataset.update_labels(store, crm, NOW)
    assert initial_count > 0 == dataset.update_labels(store, crm, NOW)
    added_count = dataset.update_labels(store, crm, datetime(2030, 1, 1))
    assert (
        added_count > 0
        and store.read(dataset.LABELS).select("customer_id").distinct().count()
        == initial_count + added_count
    )


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("a", 0.0, False, 10.0),
        ("b", 0.5, True, 20.0),
        ("c", 0.8, False, None),
        ("d", 0.8, True, 50.0),
    ]
    return spark.createDataFrame(
        rows, ["customer_id", "churn_probability", "churned", "mrr"]
    )
