"""Queries on short posts that run directly against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.models.catalog import ModelSpec
from signalmill.models.text import TrainingOptions
from signalmill.operators.execution import repartition_small_scan
from signalmill.plans.posts import ingest, sentiment
from signalmill.sources.store import Store
from signalmill.sources.tables import read_table


def tweet_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated post counts and balanced class weights by sentiment."""
    return ingest.sentiment_distribution(
        ingest.deduplicate_posts(read_table(spark, data_dir, "tweets"))
    )


def tweet_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an equal number of deduplicated posts from each sentiment."""
    return ingest.balanced_sample(
        ingest.deduplicate_posts(read_table(spark, data_dir, "tweets"))
    )


def tweet_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, clean and lemmatize posts."""
    store = Store.temporary(spark)
    ingest.append_new_posts(store, read_table(spark, data_dir, "tweets"))
    ingest.process_new_posts(store, read_table(spark, data_dir, "lexicon"))
    return store.read(ingest.PROCESSED).drop("content_hash", "processed_at")


def tweet_tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for unlabelled posts using a vocabulary fitted on labelled posts."""
    return sentiment.weigh_unlabelled(
        Store.temporary(spark), *_read_tweets_and_lexicon(spark, data_dir)
    )


def sentiment_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sentiment probabilities for each post using multinomial naive Bayes."""
    scores = sentiment.label_scores(
        *_read_tweets_and_lexicon(spark, data_dir), ModelSpec("naive_bayes")
    )
    return scores.select("tweet_id", "label", "probability")


def sentiment_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sentiment margins and probabilities for each post using one-vs-rest linear SVMs."""
    return sentiment.label_scores(
        *_read_tweets_and_lexicon(spark, data_dir), ModelSpec("svm")
    )


def sentiment_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the sentiment model at ten training set sizes."""
    return sentiment.learning_curve(*_read_tweets_and_lexicon(spark, data_dir))


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model and return its test and cross-validation metrics."""
    store = _create_training_store(spark, data_dir)
    comparison = sentiment.train_sentiment_models(
        store, read_table(spark, data_dir, "lexicon")
    )
    return comparison.drop("num_classes", "model_rank", "error")


def sentiment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three linear sentiment models and rank them on the same holdout set."""
    options = TrainingOptions(
        models=[
            ModelSpec(family)
            for family in ("logistic_regression", "naive_bayes", "svm")
        ]
    )
    store = _create_training_store(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    return sentiment.train_sentiment_models(
        store, lexicon, options, evaluate=False
    ).drop("cv_f1_mean", "cv_f1_std")


def sentiment_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with the saved model, returning a sentiment or a reject reason for each."""
    return sentiment.score_posts(
        store_with_sentiment_model(spark, data_dir),
        *_read_tweets_and_lexicon(spark, data_dir)
    )


def store_with_sentiment_model(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store with a sentiment model trained on the posts in ``data_dir``."""
    store = _create_training_store(spark, data_dir)
    sentiment.train_sentiment_models(
        store, read_table(spark, data_dir, "lexicon"), TrainingOptions(), evaluate=False
    )
    return store


def _read_tweets_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_small_scan(read_table(spark, data_dir, "tweets")), read_table(
        spark, data_dir, "lexicon"
    )


def _create_training_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store with only the training columns, written in a single pass over the posts."""
    store = Store.temporary(spark)
    tweets, lexicon = _read_tweets_and_lexicon(spark, data_dir)
    processed = ingest.with_processed_text(ingest.deduplicate_posts(tweets), lexicon)
    store.append(
        ingest.PROCESSED,
        processed.select("content_hash", "sentiment", "processed_text"),
    )
    return store
