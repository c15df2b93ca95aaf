"""Daily usage per customer from the event stream."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.times import to_zoned_timestamp, timestamp_literal
from signalmill.plans.churn.features import USAGE_COUNTS, usage_counts, usage_decline
from signalmill.sources.store import Store
from signalmill.streaming.inbox import Inbox

DAILY_USAGE = "streams/daily_usage"


def stream_usage(
    store: Store, inbox: Inbox, as_of: datetime, max_lateness: str | None = None
) -> DataFrame:
    """Maintain daily event counts per customer and return the usage features derived from them.

    By default late events always count, so the deduplication state retains every event ID. Setting
    ``max_lateness`` (e.g. '30 days') adds a watermark that evicts old state and drops events behind it.
    Each micro-batch emits the updated totals for the affected days, so writes are idempotent.
    """
    events = (
        inbox.read(store.spark, "usage_events")
        .select("event_id", "customer_id", "event_time")
        .dropna()
    )
    events = events.withColumn("instant", to_zoned_timestamp("event_time"))
    if max_lateness:
        events = events.withWatermark("instant", max_lateness)
    grouped_events = events.dropDuplicates(["event_id", "instant"]).groupBy(
        "customer_id", F.window("instant", "1 day")
    )
    daily_usage = grouped_events.agg(
        F.count("*").alias("event_count"), F.max("event_time").alias("last_event_time")
    ).select(
        "customer_id",
        F.col("last_event_time").cast("date").alias("day"),
        "event_count",
        "last_event_time",
    )
    inbox.upsert_into(store, DAILY_USAGE, daily_usage, ["customer_id", "day"])
    return compute_usage_windows(store.read(DAILY_USAGE), as_of)


def compute_usage_windows(daily_usage: DataFrame, as_of: datetime) -> DataFrame:
    """Compute trailing-window usage features for each customer from daily counts."""
    if as_of.time() != time() or as_of.utcoffset():
        raise ValueError("Daily counts give exact windows only as of midnight UTC")
    customer_usage = daily_usage.groupBy("customer_id").agg(
        *usage_counts(
            F.col("last_event_time"), timestamp_literal(as_of), F.col("event_count")
        ),
        F.count("*").alias("active_days"),
        F.max("last_event_time").alias("last_event_time"),
    )
    decline = usage_decline().alias("usage_decline_30d_vs_60d")
    return customer_usage.select(
        "customer_id", *USAGE_COUNTS, decline, "active_days", "last_event_time"
    )
