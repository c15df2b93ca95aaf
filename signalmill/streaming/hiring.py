"""Streaming jobs for scraped job posting sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.times import period_start
from signalmill.plans.hiring.postings import POSTINGS, merge_sightings, posting_key
from signalmill.plans.hiring.skills import find_skill_mentions
from signalmill.sources.store import Store
from signalmill.streaming.inbox import Inbox

WEEKLY_SKILL_COUNTS = "streams/weekly_skill_counts"


def stream_postings(store: Store, inbox: Inbox) -> DataFrame:
    """Merge incoming sightings into the postings table shared with the batch jobs."""
    inbox.merge_into(
        store, POSTINGS, inbox.read(store.spark, "job_postings"), merge_sightings
    )
    return store.read(POSTINGS)


def stream_skill_counts(store: Store, inbox: Inbox, taxonomy: DataFrame) -> DataFrame:
    """Maintain distinct posting counts per skill and week. There is no watermark, so late data always counts."""
    sightings = inbox.read(store.spark, "job_postings").filter(F.isnotnull("posted_at"))
    postings = sightings.select(
        posting_key().alias("posting_key"),
        period_start("posted_at", "week").alias("week_start"),
        "description",
    )
    distinct_mentions = (
        find_skill_mentions(postings, taxonomy)
        .select("skill_id", "week_start", "posting_key")
        .dropDuplicates()
    )
    counts = distinct_mentions.groupBy("skill_id", "week_start").agg(
        F.count("*").alias("job_count")
    )
    inbox.upsert_into(store, WEEKLY_SKILL_COUNTS, counts, ["skill_id", "week_start"])
    return store.read(WEEKLY_SKILL_COUNTS)
