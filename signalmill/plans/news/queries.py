"""News queries that run directly on a directory of raw tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.execution import repartition_small_scan
from signalmill.plans.news import (
    categories,
    duplicates,
    editorial,
    ingest,
    preprocess,
    refresh,
    terms,
    topics,
)
from signalmill.session import SMALL_BATCH_SETTINGS, clone_session
from signalmill.sources.store import Store
from signalmill.sources.tables import SNAPSHOT_TIME, read_table


def news_url_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each article's category from its URL."""
    return categories.address_categories(read_table(spark, data_dir, "news_articles"))


def news_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw article's URL, title, text length and date."""
    return editorial.validate_articles(
        read_table(spark, data_dir, "news_articles"), SNAPSHOT_TIME.date()
    )


def news_preview_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's headline, preview, display time and file name."""
    return editorial.export_previews(read_table(spark, data_dir, "news_articles"))


def news_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid links on the fetched pages, flagging those that have already been fetched."""
    return ingest.discover_links(_read_pages(spark, data_dir))


def news_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched pages and return the stored articles."""
    store = Store.temporary(spark)
    ingest.ingest_pages(store, _read_pages(spark, data_dir))
    return store.read(ingest.ARTICLES).select(
        F.col("source_id").alias("page_id"),
        "url",
        "title",
        "body",
        "content_hash",
        "published_date",
    )


def news_page_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh pipeline once on the fetched pages and return the processed articles."""
    store = Store.temporary(spark)
    refresh.refresh_corpus(
        store, _read_lexicon(spark, data_dir), pages=_read_pages(spark, data_dir)
    )
    return preprocess.read_processed_articles(store).select(
        F.col("source_id").alias("page_id"),
        *(
            "url",
            "content_hash",
            "cleaned_title",
            "processed_text",
            "token_count",
            "category",
        ),
    )


def news_corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive and then the pages into one table, and return the processed articles."""
    store = Store.temporary(spark)
    lexicon = _read_lexicon(spark, data_dir)
    refresh.refresh_corpus(
        store, lexicon, archive=read_table(spark, data_dir, "news_articles")
    )
    refresh.refresh_corpus(store, lexicon, pages=_read_pages(spark, data_dir))
    return preprocess.read_processed_articles(store).select(
        *("url", "article_key", "source", "source_id", "title", "content_hash"),
        *("processed_text", "token_count", "category"),
    )


def news_topic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive article's duplicate flag and topic, using a model trained without near-duplicates."""
    archive = read_table(spark, data_dir, "news_articles")
    return refresh.refresh_topics(
        Store.temporary(spark), _read_lexicon(spark, data_dir), archive
    )


def news_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and lemmatize the archive articles."""
    store = Store.temporary(spark)
    ingest.append_articles(store, _read_articles(spark, data_dir), "archive")
    preprocess.process_new_articles(store, _read_lexicon(spark, data_dir))
    return store.read(preprocess.PROCESSED)


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the vocabulary of unigrams and bigrams."""
    return terms.build_vocabulary(
        _store_with_processed_articles(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def news_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of every term in every article."""
    return terms.article_weights(_store_with_vocabulary(spark, data_dir))


def news_article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top terms by TF-IDF weight."""
    return terms.article_keywords(_store_with_vocabulary(spark, data_dir))


def news_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag articles that are near-duplicates of an earlier article."""
    return duplicates.flag_near_duplicates(_store_with_vocabulary(spark, data_dir))


def news_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms per topic, the highest-IDF terms and vocabulary statistics."""
    return topics.write_term_report(
        _store_with_processed_articles(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def news_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles eligible for topic training, with their train/test split and fold."""
    split = topics.training_split(_store_with_processed_articles(spark, data_dir))
    return split.select(
        F.col("id").alias("article_id"), "label", "class_size", "split", "fold"
    )


def topic_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four topic classifiers and compare them on held-out articles."""
    options = replace(topics.DEFAULT_OPTIONS, models=topics.CANDIDATE_MODELS)
    comparison = topics.train_topic_models(
        _store_with_processed_articles(spark, data_dir),
        _read_lexicon(spark, data_dir),
        options,
    )
    return comparison.drop("class_names", "cv_f1_mean", "cv_f1_std")


def topic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes cross-validation scores for each smoothing value."""
    search = topics.tune_topic_model(
        _store_with_processed_articles(spark, data_dir), _read_lexicon(spark, data_dir)
    )
    return search.withColumn("alpha", F.col("alpha").cast("decimal(2,1)"))


def topic_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-topic metrics for the saved logistic regression model."""
    return topics.evaluate_topic_model(_store_with_topic_model(spark, data_dir))


def topic_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-vs-rest ROC and precision-recall curves for each topic."""
    return topics.topic_curves(_store_with_topic_model(spark, data_dir))


def topic_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's predicted topic and confidence score."""
    return topics.classify_articles(_store_with_topic_model(spark, data_dir)).drop(
        "trained_as", "classified_at"
    )


def topic_class_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with the strongest model coefficients for each topic."""
    return topics.topic_terms(_store_with_topic_model(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "pages"))


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.deduplicate_by_url(
        ingest.parse_archive_articles(read_table(spark, data_dir, "news_articles"))
    )


def _store_with_processed_articles(spark: SparkSession, data_dir: str) -> Store:
    """Build a temporary store with only the columns needed downstream, in a single pass over the archive."""
    spark = clone_session(spark, SMALL_BATCH_SETTINGS)
    store = Store.temporary(spark)
    processed = preprocess.preprocess_articles(
        _read_articles(spark, data_dir), _read_lexicon(spark, data_dir)
    )
    store.append(
        preprocess.PROCESSED,
        processed.select("article_id", "processed_text", "token_count", "category"),
    )
    return store


def _store_with_vocabulary(spark: SparkSession, data_dir: str) -> Store:
    store = _store_with_processed_articles(spark, data_dir)
    terms.build_vocabulary(store, _read_lexicon(spark, data_dir))
    return store


def _store_with_topic_model(spark: SparkSession, data_dir: str) -> Store:
    store = _store_with_processed_articles(spark, data_dir)
    topics.train_topic_models(store, _read_lexicon(spark, data_dir))
    return store
