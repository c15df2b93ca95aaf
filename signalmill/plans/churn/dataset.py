"""Churn labels and the training table that joins them with the features."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.times import timestamp_literal
from signalmill.operators.encoding import Preparation
from signalmill.operators.execution import materialize, run_concurrently
from signalmill.operators.joins import lookup_join, prevent_broadcast
from signalmill.operators.ordering import with_row_number
from signalmill.operators.sampling import class_distribution
from signalmill.plans.churn.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    build_features,
)
from signalmill.plans.crm.load import load_extracts
from signalmill.plans.crm.tables import CrmTables
from signalmill.sources.store import Store

log = logging.getLogger(__name__)

LABELS = "churn/labels"
TRAINING_TABLE = "churn/training"
CHURN_RATES = "churn/reports/churn_rates"
PREPROCESSOR = "churn/preparation"

CHURN_REASON = "Account subscription ended"

# Upper bound of each split as a cumulative percentage of customers ordered by signup date; the rest are 'test'.
SPLIT_UPPER_BOUNDS = {"train": 70, "validation": 85}


def has_churned(as_of: datetime) -> Column:
    """Return an aggregate expression that is true when an account has no active, unexpired subscription."""
    return (
        F.count_if(
            (F.col("status") == "active")
            & (F.col("end_date") >= timestamp_literal(as_of))
        )
        == 0
    )


def churned_accounts(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Return accounts whose subscriptions are all inactive or expired at ``as_of``, with the latest end date."""
    by_account = subscriptions.filter(F.isnotnull("account_id")).groupBy("account_id")
    return by_account.agg(
        has_churned(as_of).alias("churned"), F.max("end_date").alias("churn_date")
    ).filter("churned")


def customer_labels(crm: CrmTables, as_of: datetime) -> DataFrame:
    """Return one churn label for each customer of a churned account."""
    customers = lookup_join(
        crm.customers,
        churned_accounts(crm.subscriptions, as_of),
        ["account_id"],
        "inner",
    )
    return customers.select(
        "customer_id",
        "churned",
        "churn_date",
        F.lit(CHURN_REASON).alias("churn_reason"),
    )


def update_labels(store: Store, crm: CrmTables, as_of: datetime) -> int:
    """Insert labels for churned customers that have none yet and return the inserted row count."""
    inserted_count = store.append_new(
        LABELS, customer_labels(crm, as_of), ["customer_id"]
    ).count()
    log.info("Inserted %d churn labels", inserted_count)
    return inserted_count


def time_split(customers: DataFrame) -> DataFrame:
    """Split customers by signup date, so a model is evaluated on newer customers than it was trained on."""
    order_by = [F.asc_nulls_last("signup_date"), "customer_id"]
    ranked = with_row_number(
        customers.select("customer_id", "signup_date"), order_by, size="customers"
    )
    split_cases = (
        F.when(F.col("position") * 100 <= F.col("customers") * bound, name)
        for name, bound in SPLIT_UPPER_BOUNDS.items()
    )
    return ranked.select(
        "customer_id", F.coalesce(*split_cases, F.lit("test")).alias("split")
    )


def build_training_rows(
    features: DataFrame, labels: DataFrame, splits: DataFrame
) -> DataFrame:
    """Join customer features with labels and splits. Customers without a label are treated as not churned."""
    joined = features.join(prevent_broadcast(labels), "customer_id", "left").join(
        prevent_broadcast(splits), "customer_id"
    )
    churned = F.coalesce("churned", F.lit(False)).alias("churned")
    return joined.select("customer_id", *FEATURES, churned, "churn_date", "split")


def churn_rates(training_df: DataFrame) -> DataFrame:
    """Return the customer count and churn rate per split, plus a grand total row labelled 'all'."""
    rates = training_df.rollup("split").agg(
        F.count("*").alias("customer_count"),
        F.avg(F.col("churned").cast("int")).alias("churn_rate"),
    )
    return rates.fillna("all", "split")


def build_training_table(store: Store, crm: CrmTables, as_of: datetime) -> DataFrame:
    """Refresh labels and features, overwrite the training table and report its churn rates."""
    _, features, splits = run_concurrently(
        store.spark,
        lambda: update_labels(store, crm, as_of),
        lambda: build_features(store, crm, as_of),
        lambda: time_split(crm.customers),
    )
    training_df = store.replace(
        TRAINING_TABLE, build_training_rows(features, store.read(LABELS), splits)
    )
    rates = {row.split: row.asDict() for row in churn_rates(training_df).collect()}
    store.save_json(CHURN_RATES, rates)
    log.info("Training table: %s", list(rates.values()))
    return training_df


def refresh_dataset(store: Store, extracts_dir: str, as_of: datetime) -> DataFrame:
    """Run the pipeline from CSV extracts to training table. Every stage is idempotent and resumable."""
    load_extracts(store, extracts_dir)
    return build_training_table(store, CrmTables.from_store(store), as_of)


def fit_preprocessor(training_df: DataFrame) -> Preparation:
    return Preparation.fit(training_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES)


def build_feature_matrix(store: Store) -> DataFrame:
    """Return the training table as standardised numeric features, with class weights on the train split.

    The category encodings, medians, means and standard deviations are saved to preprocess new rows consistently.
    """
    training_df = store.read(TRAINING_TABLE)
    is_train = F.col("split") == "train"
    preprocessor, class_weights = run_concurrently(
        store.spark,
        lambda: fit_preprocessor(training_df),
        lambda: materialize(
            class_distribution(training_df.filter(is_train), "churned")
        ),
    )
    with store.publish(PREPROCESSOR) as output_dir:
        preprocessor.save(output_dir)
    weighted = preprocessor.apply(training_df).join(class_weights, "churned", "left")
    weight = F.when(is_train, F.col("class_weight")).alias("class_weight")
    return weighted.select("customer_id", *FEATURES, "churned", "split", weight)
