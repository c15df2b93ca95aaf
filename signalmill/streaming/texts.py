"""Streaming jobs for posts and articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.models.classifier import label_or_uncertain
from signalmill.models.text import CONFIDENCE_THRESHOLD, TextClassifier
from signalmill.plans.news.ingest import (
    ARTICLES,
    parse_archive_articles,
    article_key,
    append_articles,
)
from signalmill.plans.news.preprocess import (
    process_new_articles,
    read_processed_articles,
)
from signalmill.plans.posts import sentiment
from signalmill.plans.posts.ingest import POSTS, append_new_posts
from signalmill.sources.store import Store
from signalmill.streaming.inbox import Inbox

SENTIMENT_SCORES = "streams/sentiment_scores"


def stream_posts(store: Store, inbox: Inbox, source: str = "stream") -> DataFrame:
    """Append incoming posts to the posts table, deduplicating by content against all streamed or loaded posts."""
    stream = inbox.read(store.spark, "tweets")
    inbox.merge_into(
        store,
        POSTS,
        stream,
        lambda batch_store, tweets: append_new_posts(batch_store, tweets, source),
    )
    return store.read(POSTS)


def stream_articles(
    store: Store, inbox: Inbox, lexicon: DataFrame, source: str = "stream"
) -> DataFrame:
    """Append incoming archive records to the articles table and preprocess them.

    Each record becomes a separate article, unless its URL was already ingested from another source.
    """

    def ingest_batch(batch_store: Store, batch_df: DataFrame) -> None:
        new_articles = batch_store.not_stored(
            ARTICLES,
            batch_df.withColumn("article_key", article_key(source)),
            ["article_key"],
        )
        if batch_store.has(ARTICLES):
            new_articles = new_articles.join(
                batch_store.read(ARTICLES).filter(F.col("source") != source),
                "url",
                "left_anti",
            )
        append_articles(batch_store, new_articles, source)
        process_new_articles(batch_store, lexicon)

    inbox.merge_into(
        store,
        ARTICLES,
        parse_archive_articles(inbox.read(store.spark, "news_articles")),
        ingest_batch,
    )
    return read_processed_articles(store)


def stream_sentiment(
    store: Store,
    inbox: Inbox,
    lexicon: DataFrame,
    model_name: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Score incoming posts with the saved sentiment model; label those below the confidence threshold 'uncertain'."""
    model = TextClassifier.load(store, sentiment.TASK_NAME, model_name)

    def score_posts(posts: DataFrame) -> DataFrame:
        label_columns = F.col("predicted").alias("best_label"), label_or_uncertain(
            threshold
        ).alias("label")
        return sentiment.with_sentiment(posts, model, lexicon).select(
            "tweet_id", "topic", *label_columns, "confidence"
        )

    valid_posts = inbox.read(store.spark, "tweets").filter(
        sentiment.reject_reason(F.col("text")).isNull()
    )
    inbox.append_to(store, SENTIMENT_SCORES, valid_posts, score_posts)
    return store.read(SENTIMENT_SCORES)
