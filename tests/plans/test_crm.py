from datetime import datetime

import pytest
from pyspark.sql import functions as F

from signalmill.operators.execution import create_small_dataframe
from signalmill.plans.crm import accounts, expected_sql, load, maintenance, queries
from signalmill.plans.crm.tables import CONSTRAINTS, CrmTables, crm_table_path
from signalmill.sources.csv import read_csv
from signalmill.sources.tables import SCHEMAS
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    parametrize_queries,
)


@parametrize_queries(
    {
        queries.crm_quality_report: expected_sql.QUALITY_REPORT,
        queries.account_search: expected_sql.ACCOUNT_SEARCH,
        queries.accounts_newest_page: expected_sql.NEWEST_ACCOUNTS,
        queries.account_service_summary: expected_sql.SERVICE_SUMMARY,
        queries.account_attention_list: expected_sql.ATTENTION_LIST,
        queries.account_tier_update: expected_sql.TIER_CHANGES,
        queries.customer_masked_export: expected_sql.MASKED_CUSTOMERS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_load_is_idempotent(store, csv_dir, data_dir, crm):
    for _ in range(2):
        assert_matches_sql(
            load.load_extracts(store, csv_dir), expected_sql.LOAD_OUTCOMES, data_dir
        )
    for name, extract_df in crm.by_name().items():
        quarantined_count = sum(
            collect_column(store.read(load.quarantine_path(name)), "row_count")
        )
        assert (
            store.read(crm_table_path(name)).count() + quarantined_count
            == extract_df.count()
        )


def test_missing_extract_fails_load_before_writing(store, tmp_path):
    (tmp_path / "crm_accounts.csv").write_text("account_id\n")
    with pytest.raises(FileNotFoundError, match="crm_customers.csv"):
        load.load_extracts(store, str(tmp_path))
    assert not store.root.exists()


def test_email_conflict_prefers_existing_customer_over_lower_id(spark, crm):
    def make_customers(*ids):
        # The email address is synthetic.
        shared_fields = {
            "email": "shared@made-up.example",
            "signup_date": datetime(2025, 1, 1),
        }
        return create_small_dataframe(
            spark,
            ({"customer_id": customer_id, **shared_fields} for customer_id in ids),
            SCHEMAS["crm_customers"],
        )

    outcomes_df = load.with_load_outcomes(
        make_customers("a", "b"),
        CONSTRAINTS["crm_customers"],
        crm.accounts,
        make_customers("b"),
    )
    assert_rows_equal(
        outcomes_df.select("customer_id", "outcome"),
        [("a", "email_taken"), ("b", "loaded")],
    )


def test_pagination_has_no_overlaps_or_gaps(crm):
    pages = [
        accounts.newest_accounts(crm, limit=10, offset=offset).collect()
        for offset in (0, 10, 20)
    ]
    assert_rows_equal(sum(pages, []), accounts.newest_accounts(crm, limit=30))
    second_page = accounts.search_accounts(crm, "LABS", page_size=3, page=2)
    assert sorted(collect_column(second_page, "row_no")) == [4, 5, 6]


def test_tier_alignment_is_idempotent(store, crm):
    maintenance.align_tiers(store, crm)
    aligned = crm._replace(
        accounts=store.read(crm_table_path("crm_accounts")),
        customers=store.read(crm_table_path("crm_customers")),
    )
    assert maintenance.align_tiers(store, aligned).isEmpty()
    assert_rows_equal(
        aligned.accounts.drop("account_tier"), crm.accounts.drop("account_tier")
    )
    assert_rows_equal(
        aligned.customers.drop("customer_segment"),
        crm.customers.drop("customer_segment"),
    )


def test_account_deletion_cascades_and_is_idempotent(spark, store, crm):
    ids_to_delete = spark.createDataFrame(
        [("a-edge",), ("a-edge",), ("a-lost",), (None,)], ["account_id"]
    )
    deleted_counts = maintenance.delete_accounts(store, crm, ids_to_delete).select(
        "table_name", "rows_deleted"
    )
    assert_rows_equal(deleted_counts, zip(CONSTRAINTS, [1, 3, 2, 403, 1, 1]))
    rerun_counts = maintenance.delete_accounts(
        store, CrmTables.from_store(store), ids_to_delete
    )
    assert set(collect_column(rerun_counts, "rows_deleted")) == {0}


def test_export_masks_specified_columns(spark, store, crm):
    maintenance.export_masked_customers(store, crm, ["last_name", "shoe_size"])
    exported_df = read_csv(
        spark, store.latest(maintenance.MASKED_EXPORT).path, SCHEMAS["crm_customers"]
    )
    assert_rows_equal(
        exported_df, crm.customers.withColumn("last_name", F.sha2("last_name", 256))
    )
