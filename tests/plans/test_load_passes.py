"""Tests for CRM load scan counts and outcomes. All extracts, including names and email addresses, are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from signalmill.operators.execution import create_small_dataframe
from signalmill.plans.crm import load
from signalmill.plans.crm.tables import CONSTRAINTS, crm_table_path
from signalmill.sources.csv import read_csv
from signalmill.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal, collect_column
from tests.work import recorded_stages

DAY = "2025-01-01T00:00:00"
NUM_EVENTS = 1000
CSV_LINES = {
    "crm_accounts": [f"a1,Acme,,5,annual,gold,{DAY}", f"a2,Bent,,5,annual,tin,{DAY}"],
    "crm_customers": [
        *[f"c1,a1,,,one@made-up.example,,{DAY},,"] * 3,
        f"c1,a1,Other,,one@made-up.example,,{DAY},,",
        *[f"c2,a1,,,one@made-up.example,,{DAY},,"] * 2,
        f"c3,a2,,,two@made-up.example,,{DAY},,",
        f"c4,,,,two@made-up.example,,{DAY},,",
        f'c5,a1,,,"",,{DAY},,',
        f",a1,,,three@made-up.example,,{DAY},,",
    ],
    "subscriptions": [],
    "usage_events": [f"e{i},c{i % 2 + 3},login,,{DAY}" for i in range(NUM_EVENTS)],
    "billing_invoices": [f"i1,a1,{DAY},true,0"],
    "support_tickets": [",,,,,,"],
}


@pytest.fixture
def extracts_dir(spark, tmp_path) -> str:
    for table, lines in CSV_LINES.items():
        header = ",".join(StructType.fromDDL(SCHEMAS[table]).names)
        (tmp_path / f"{table}.csv").write_text("\n".join([header, *lines, ""]))
    return str(tmp_path)


def test_table_and_quarantine_writes_scan_only_their_own_rows(
    spark, store, extracts_dir
):
    with recorded_stages(spark) as stages:
        load.load_extracts(store, extracts_dir)

    # Each row is read twice: once from the extract and once when it is written to the store.
    assert 2 * NUM_EVENTS < sum(stage.rows_read for stage in stages) < 2.1 * NUM_EVENTS
    assert_rows_equal(
        store.read(crm_table_path("crm_customers")).select("customer_id"),
        [("c1",), ("c1",), ("c4",)],
    )
    rejected_df = store.read(load.quarantine_path("crm_customers"))
    expected = [
        ("c1", "repeated", 2),
        ("c2", "email_taken", 1),
        ("c2", "repeated", 1),
        ("c3", "orphan", 1),
        ("c5", "missing", 1),
        (None, "missing", 1),
    ]
    assert_rows_equal(
        rejected_df.select("customer_id", "outcome", "row_count"), expected
    )
    for table in CSV_LINES:
        columns = StructType.fromDDL(SCHEMAS[table]).names
        assert store.read(crm_table_path(table)).columns == columns
        assert store.read(load.quarantine_path(table)).columns == [
            *columns,
            "outcome",
            "row_count",
        ]


def test_outcomes_are_counted_without_extra_scan(spark, store, extracts_dir):
    counts = load.load_extracts(store, extracts_dir)

    assert counts.inputFiles() == []
    assert counts.dtypes == [
        ("table_name", "string"),
        ("outcome", "string"),
        ("row_count", "bigint"),
    ]
    expected = {
        "crm_accounts": {"loaded": 1, "invalid": 1},
        "crm_customers": {
            "loaded": 3,
            "repeated": 3,
            "missing": 2,
            "orphan": 1,
            "email_taken": 1,
        },
        "usage_events": {"loaded": NUM_EVENTS // 2, "orphan": NUM_EVENTS // 2},
        "billing_invoices": {"loaded": 1},
        "support_tickets": {"missing": 1},
    }
    assert_rows_equal(
        counts,
        [
            (table, *item)
            for table, outcomes in expected.items()
            for item in outcomes.items()
        ],
    )


def test_initial_load_does_not_call_count_on_parent_tables(
    spark, store, extracts_dir, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: pytest.fail(f"Counted {df.columns}")
    )
    load.load_extracts(store, extracts_dir)


def test_email_conflict_resolution_scans_customers_once(spark, extracts_dir):
    customers = read_csv(
        spark, f"{extracts_dir}/crm_customers.csv", SCHEMAS["crm_customers"]
    )
    with recorded_stages(spark) as stages:
        load.with_load_outcomes(
            customers, replace(CONSTRAINTS["crm_customers"], parent=None), None
        ).collect()
    assert sum(stage.rows_read for stage in stages) == len(CSV_LINES["crm_customers"])


def test_nullable_unique_column_allows_multiple_nulls(spark):
    records = (
        {"customer_id": customer_id, "signup_date": datetime(2025, 1, 1)}
        for customer_id in "ab"
    )
    constraints = replace(
        CONSTRAINTS["crm_customers"], parent=None, required=("signup_date",)
    )
    outcomes_df = load.with_load_outcomes(
        create_small_dataframe(spark, records, SCHEMAS["crm_customers"]),
        constraints,
        None,
    )
    assert collect_column(outcomes_df, "outcome") == ["loaded", "loaded"]
