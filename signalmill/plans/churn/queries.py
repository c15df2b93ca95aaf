"""Churn queries that run directly against a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.execution import run_concurrently, union_all
from signalmill.plans.churn import dataset
from signalmill.plans.crm.tables import CrmTables
from signalmill.sources.store import Store
from signalmill.sources.tables import SNAPSHOT_TIME, read_table

BACKFILL_VERSIONS = (
    date(2025, 10, 1),
    date(2025, 11, 1),
    date(2025, 12, 1),
    date(2026, 1, 1),
)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label table, with one row for each customer of a churned account."""
    store = Store.temporary(spark)
    dataset.update_labels(store, CrmTables.from_folder(spark, data_dir), SNAPSHOT_TIME)
    return store.read(dataset.LABELS)


def churned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose subscriptions are all inactive or expired, with the latest end date."""
    return dataset.churned_accounts(
        read_table(spark, data_dir, "subscriptions"), SNAPSHOT_TIME
    ).drop("churned")


def churn_rate_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate per split, to detect drift between older and newer customers."""
    crm = CrmTables.from_folder(spark, data_dir)
    labels = dataset.customer_labels(crm, SNAPSHOT_TIME)
    labelled = dataset.time_split(crm.customers).join(labels, "customer_id", "left")
    return dataset.churn_rates(labelled.fillna(False, "churned"))


def churn_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with each customer's features, label and split."""
    return _store_with_training_table(spark, data_dir).read(dataset.TRAINING_TABLE)


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with encoded, imputed and standardised features, plus class weights."""
    return dataset.build_feature_matrix(_store_with_training_table(spark, data_dir))


def _store_with_training_table(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    dataset.build_training_table(
        store, CrmTables.from_folder(spark, data_dir), SNAPSHOT_TIME
    )
    return store
