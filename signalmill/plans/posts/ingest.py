"""Ingest labelled posts and preprocess their text."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.text import (
    clean_text,
    extract_alpha_tokens,
    normal_form,
    word_count,
)
from signalmill.operators.execution import repartition_small_scan, run_concurrently
from signalmill.operators.lexicon import lemmatize_tokens
from signalmill.operators.ordering import first_per_group, with_row_number
from signalmill.operators.sampling import SEED, class_distribution, undersample
from signalmill.sources.csv import read_csv
from signalmill.sources.store import Store
from signalmill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

POSTS = "posts/posts"
PROCESSED = "posts/processed"
LOAD_REPORT = "posts/reports/sentiment_counts"

TOKEN_LENGTHS = (3, 25)
LANGUAGE = "english"


def hash_posts(tweets: DataFrame) -> DataFrame:
    """Drop incomplete rows and add text statistics and a content hash that normalizes case and whitespace."""
    text = F.col("text")
    is_complete = (
        F.isnotnull("user_id")
        & (F.col("topic") != "")
        & (F.col("sentiment") != "")
        & (text != "")
    )
    return tweets.filter(is_complete).select(
        "tweet_id",
        F.sha2(normal_form(text), 256).alias("content_hash"),
        "topic",
        "sentiment",
        "text",
        F.length(text).alias("char_count"),
        word_count(text).alias("token_count"),
    )


def deduplicate_posts(tweets: DataFrame) -> DataFrame:
    """Of all posts with the same content, the one with the smallest id."""
    return first_per_group(hash_posts(tweets), ["content_hash"], ["tweet_id"])


def with_provenance(posts: DataFrame, source: str) -> DataFrame:
    tagged = posts.withColumns(
        {"source": F.lit(source), "loaded_at": F.current_timestamp()}
    )
    return tagged.withColumn(
        "metadata",
        F.struct("source", "topic", "sentiment", "char_count", "token_count"),
    )


def append_new_posts(
    store: Store, tweets: DataFrame, source: str = "archive"
) -> DataFrame:
    """Append posts whose content hash is not yet stored, and return the appended rows."""
    return store.append_new(
        POSTS, with_provenance(deduplicate_posts(tweets), source), ["content_hash"]
    )


def load_posts(
    store: Store, csv_path: str, source: str = "archive", multiline: bool | None = None
) -> DataFrame:
    """Load and deduplicate a CSV of labelled posts, then report stored post counts by sentiment."""
    tweets = read_csv(
        store.spark, csv_path, SCHEMAS["tweets"], multiline, check_header=False
    )
    new_posts = append_new_posts(store, tweets, source)
    log.info("Stored %d new posts", new_posts.count())
    counts = sentiment_distribution(store.read(POSTS))
    store.export(LOAD_REPORT, counts)
    return counts


def with_processed_text(
    posts: DataFrame, lexicon: DataFrame, id_column: str = "tweet_id"
) -> DataFrame:
    """Clean and lemmatize ``text``, adding ``processed_text`` and ``token_count``."""
    tokens = extract_alpha_tokens(clean_text(F.col("text")), *TOKEN_LENGTHS)
    return lemmatize_tokens(
        posts.withColumn("tokens", tokens), id_column, lexicon, "stop_tweet"
    )


def process_new_posts(store: Store, lexicon: DataFrame) -> dict[str, int]:
    """Incrementally preprocess stored posts. Only posts with null text are skipped and counted as failed."""
    posts = store.read(POSTS).select("tweet_id", "content_hash", "sentiment", "text")
    pending = store.not_stored(
        PROCESSED,
        repartition_small_scan(posts.filter(F.isnotnull("text"))),
        ["content_hash"],
    )
    processed = with_processed_text(pending, lexicon, "content_hash").drop("text")
    output_df = processed.withColumns(
        {"language": F.lit(LANGUAGE), "processed_at": F.current_timestamp()}
    )
    counts = run_concurrently(
        store.spark,
        lambda: store.append(PROCESSED, output_df).count(),
        posts.filter("text IS NULL").count,
    )
    report = dict(zip(("processed", "failed"), counts))
    log.info("Posts: %s", report)
    return report


def sentiment_distribution(posts: DataFrame) -> DataFrame:
    """Return the count, proportion and balanced class weight of each sentiment."""
    return class_distribution(posts, "sentiment").withColumnRenamed(
        "class_size", "tweet_count"
    )


def balanced_sample(posts: DataFrame, seed: int = SEED) -> DataFrame:
    """Undersample each sentiment to the minority class size and number the rows by ID within each class."""
    sampled = undersample(
        posts.select("tweet_id", "sentiment", "text"), "tweet_id", "sentiment", seed
    )
    numbered = with_row_number(sampled, ["tweet_id"], ["sentiment"], "sample_no")
    return numbered.select("sentiment", "sample_no", "class_size", "tweet_id", "text")
