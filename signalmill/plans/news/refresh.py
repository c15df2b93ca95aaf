"""Recurring news pipelines. Each stage reads the stored output of upstream stages, so reruns are safe."""

from pyspark.sql import DataFrame

from signalmill.models.text import TrainingOptions
from signalmill.plans.news import duplicates, ingest, terms, topics
from signalmill.plans.news.preprocess import process_new_articles
from signalmill.sources.store import Store


def refresh_corpus(
    store: Store,
    lexicon: DataFrame,
    archive: DataFrame | None = None,
    pages: DataFrame | None = None,
) -> dict:
    """Ingest new articles from archive records, fetched pages or both, then preprocess all pending articles.

    Returns the read, dropped and stored row counts per source, and the number of articles processed.
    """
    report = {}
    if archive is not None:
        report["archive"] = ingest.ingest_archive(store, archive)
    if pages is not None:
        report["pages"] = ingest.ingest_pages(store, pages)
    return {**report, "processed": process_new_articles(store, lexicon)}


def refresh_topics(
    store: Store,
    lexicon: DataFrame,
    archive: DataFrame | None = None,
    pages: DataFrame | None = None,
    options: TrainingOptions = topics.DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest and preprocess new articles, flag near-duplicates, train without them and classify every article.

    Returns each article's duplicate flag, its label and split (if eligible for training), and its predicted topic.
    """
    refresh_corpus(store, lexicon, archive, pages)
    terms.build_vocabulary(store, lexicon)
    duplicate_flags = duplicates.flag_near_duplicates(store).drop("similarity")
    split = topics.training_split(store, options)
    topics.train_on_split(store, lexicon, split, options)
    split_assignments = split.select("id", "label", "split").withColumnRenamed(
        "id", "article_id"
    )
    predictions = topics.classify_articles(store).select(
        "article_id", "best_topic", "predicted_topic", "confidence_score"
    )
    return duplicate_flags.join(split_assignments, "article_id", "left").join(
        predictions, "article_id"
    )
