"""CRM queries that run directly against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.plans.crm import accounts, maintenance, quality
from signalmill.plans.crm.tables import CrmTables
from signalmill.sources.store import Store
from signalmill.sources.tables import SNAPSHOT_TIME


def crm_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniqueness, foreign key and range violations in the raw extracts."""
    return quality.quality_report(CrmTables.from_folder(spark, data_dir), SNAPSHOT_TIME)


def account_search(spark: SparkSession, data_dir: str, text: str = "labs") -> DataFrame:
    """Return all pages of customers whose company name contains ``text``."""
    return accounts.search_accounts(CrmTables.from_folder(spark, data_dir), text)


def accounts_newest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of accounts, ranked by creation time descending."""
    return accounts.newest_accounts(CrmTables.from_folder(spark, data_dir))


def account_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, event, ticket and invoice counts and the average ticket resolution time per account."""
    return accounts.service_summary(CrmTables.from_folder(spark, data_dir))


def account_attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid invoices and high-priority tickets for accounts with an active subscription."""
    return accounts.attention_list(CrmTables.from_folder(spark, data_dir))


def account_tier_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier and segment changes needed to match company size."""
    return maintenance.align_tiers(
        Store.temporary(spark), CrmTables.from_folder(spark, data_dir)
    )


def customer_masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported customer rows, with PII columns hashed."""
    return maintenance.export_masked_customers(
        Store.temporary(spark), CrmTables.from_folder(spark, data_dir)
    )
