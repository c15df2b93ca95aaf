"""CRM table maintenance: tier corrections, cascading deletes and masked exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import bucket_above
from signalmill.operators.execution import (
    map_concurrently,
    materialize,
    create_small_dataframe,
    union_all,
)
from signalmill.operators.joins import hot_key_join
from signalmill.plans.crm.tables import CONSTRAINTS, CrmTables, crm_table_path
from signalmill.sources.store import Store

# Exclusive lower bound on company size for each tier and segment.
TIER_THRESHOLDS = {"gold": 1000, "silver": 200, "bronze": float("-inf")}
SEGMENT_THRESHOLDS = {"Enterprise": 1000, "Midmarket": 200, "SMB": float("-inf")}

PII_COLUMNS = ("email", "phone_number")
MASKED_EXPORT = "crm/exports/masked_customers"


def align_tiers(store: Store, crm: CrmTables) -> DataFrame:
    """Update stored account tiers and customer segments to match company size, and return the changes."""
    segments = crm.accounts.select(
        "account_id",
        bucket_above("company_size", SEGMENT_THRESHOLDS).alias("new_value"),
    )
    updates = {
        "crm_accounts": (
            "account_tier",
            crm.accounts.withColumn(
                "new_value", bucket_above("company_size", TIER_THRESHOLDS)
            ),
        ),
        "crm_customers": (
            "customer_segment",
            hot_key_join(crm.customers, segments, ["account_id"]),
        ),
    }

    def update_table(table: str) -> DataFrame:
        column, df = updates[table]
        updated_value = F.coalesce("new_value", column)
        store.replace(
            crm_table_path(table),
            df.withColumn(column, updated_value).select(*crm.by_name()[table].columns),
        )
        return df.filter(~updated_value.eqNullSafe(F.col(column))).select(
            F.lit(table).alias("table_name"),
            F.col(CONSTRAINTS[table].key).alias("row_id"),
            F.col(column).alias("old_value"),
            "new_value",
        )

    return union_all(map_concurrently(store.spark, update_table, updates))


def delete_accounts(store: Store, crm: CrmTables, account_ids: DataFrame) -> DataFrame:
    """Delete the given accounts and cascade to all dependent rows, overwriting the six tables.

    Child tables are rewritten before their parents, so an interrupted run leaves no orphaned
    rows and a rerun completes the deletion.
    """
    tables = crm.by_name()
    account_keys = materialize(
        crm.accounts.join(account_ids, "account_id", "left_semi").select("account_id")
    )
    customer_keys = materialize(
        crm.customers.join(account_keys, "account_id", "left_semi").select(
            "customer_id"
        )
    )

    def delete_from(table: str) -> dict[str, str | int]:
        keys_to_delete = (
            customer_keys
            if CONSTRAINTS[table].parent == "crm_customers"
            else account_keys
        )
        rows_before = tables[table].count()
        remaining_df = hot_key_join(
            tables[table], keys_to_delete, keys_to_delete.columns, "left_anti"
        ).select(*tables[table].columns)
        rows_after = store.replace(crm_table_path(table), remaining_df).count()
        return {
            "table_name": table,
            "rows_before": rows_before,
            "rows_deleted": rows_before - rows_after,
            "rows_after": rows_after,
        }

    leaf_tables = [
        "usage_events",
        "support_tickets",
        "subscriptions",
        "billing_invoices",
    ]
    counts = [
        *map_concurrently(store.spark, delete_from, leaf_tables),
        delete_from("crm_customers"),
        delete_from("crm_accounts"),
    ]
    return create_small_dataframe(
        store.spark,
        counts,
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def export_masked_customers(
    store: Store, crm: CrmTables, personal_columns: Sequence[str] = PII_COLUMNS
) -> DataFrame:
    """Export customers as CSV, hashing PII columns with SHA-256 so they remain usable as join keys."""
    columns_to_mask = [
        column for column in personal_columns if column in crm.customers.columns
    ]
    masked_df = crm.customers.withColumns(
        {
            column: F.sha2(F.col(column).cast("string"), 256)
            for column in columns_to_mask
        }
    )
    store.export(MASKED_EXPORT, masked_df)
    return masked_df
