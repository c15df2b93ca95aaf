"""Train sentiment models and score new posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.text import is_blank
from signalmill.models import selection, text
from signalmill.models.catalog import ModelSpec
from signalmill.models.classifier import fit_many
from signalmill.models.text import TextClassifier, TrainingOptions
from signalmill.operators.execution import materialize, create_small_dataframe
from signalmill.operators.tfidf import TermSettings, Vocabulary, collect_stop_words
from signalmill.plans.posts.ingest import PROCESSED, with_processed_text
from signalmill.sources.store import Store

TASK_NAME = "posts/sentiment"
RAW_VOCABULARY = "posts/raw_text_vocabulary"

MAX_TEXT_LENGTH = 1000
DEFAULT_OPTIONS = TrainingOptions(cross_validate=True)

_LABEL_SCORES_SCHEMA = "tweet_id bigint, label string, margin double, probability double, is_predicted boolean"


def train_sentiment_models(
    store: Store,
    lexicon: DataFrame,
    options: TrainingOptions = DEFAULT_OPTIONS,
    evaluate: bool = True,
) -> DataFrame:
    """Train and compare sentiment classifiers on processed posts; save the best and optionally evaluate it."""
    documents = (
        store.read(PROCESSED)
        .select("content_hash", "sentiment", "processed_text")
        .toDF("id", "label", "text")
    )
    split_df = text.split_documents(documents, options)
    comparison = text.train_text_classifiers(
        store, TASK_NAME, split_df, _build_term_settings(lexicon), options
    )
    if evaluate:
        text.evaluate_text_classifier(
            store,
            TASK_NAME,
            TextClassifier.load(store, TASK_NAME),
            split_df.filter("split = 'test'"),
        )
    return comparison


def reject_reason(post_text: Column) -> Column:
    """Return the reason a text cannot be scored, or null if it is valid."""
    return F.when(is_blank(post_text), "empty").when(
        F.length(post_text) > MAX_TEXT_LENGTH, "too_long"
    )


def with_sentiment(
    posts: DataFrame, model: TextClassifier, lexicon: DataFrame
) -> DataFrame:
    """Apply the training preprocessing to ``text`` and add the model's scores."""
    return model.score(with_processed_text(posts, lexicon), "processed_text")


def score_posts(
    store: Store, tweets: DataFrame, lexicon: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Return the saved model's sentiment and confidence for valid posts, and a reject reason for invalid ones."""
    model = TextClassifier.load(store, TASK_NAME, model_name)
    validated = tweets.select(
        "tweet_id", "text", reject_reason(F.col("text")).alias("reject_reason")
    )
    is_valid = F.isnull("reject_reason")
    return with_sentiment(
        validated.withColumn("text", F.when(is_valid, F.col("text"))), model, lexicon
    ).select(
        "tweet_id",
        "reject_reason",
        F.lit(model.name).alias("model_name"),
        F.when(is_valid, F.col("predicted")).alias("label"),
        F.when(is_valid, F.col("confidence")).alias("confidence"),
    )


def weigh_unlabelled(store: Store, tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Fit and save a TF-IDF vocabulary on raw labelled posts, then reload it to transform unlabelled posts."""
    with store.publish(RAW_VOCABULARY) as folder:
        _fit_raw_vocabulary(tweets, lexicon).save(folder)
    weights = Vocabulary.load(folder).weights("text")
    return (
        tweets.filter(F.isnull("sentiment"))
        .select("tweet_id", F.inline(weights))
        .drop("tf")
    )


def label_scores(tweets: DataFrame, lexicon: DataFrame, model: ModelSpec) -> DataFrame:
    """Fit a model on the raw text of labelled posts and return each post's margin and probability per sentiment."""
    examples = _build_raw_examples(tweets, lexicon)
    (classifier,) = fit_many(examples, [(model, F.lit(True))])
    if classifier is None:
        return create_small_dataframe(tweets.sparkSession, [], _LABEL_SCORES_SCHEMA)
    per_label = F.arrays_zip(F.lit(classifier.labels), "margins", "probabilities")
    scores = classifier.score(examples).select(
        F.col("id").alias("tweet_id"),
        "predicted",
        F.inline(per_label).alias("label", "margin", "probability"),
    )
    return scores.withColumn("is_predicted", F.col("label") == F.col("predicted")).drop(
        "predicted"
    )


def learning_curve(
    tweets: DataFrame, lexicon: DataFrame, model: ModelSpec = text.LOGISTIC_REGRESSION
) -> DataFrame:
    """Evaluate a model on the raw text of labelled posts at increasing training set sizes."""
    return selection.learning_curve(
        model, _build_raw_examples(tweets.filter(F.isnotnull("sentiment")), lexicon)
    )


def _build_term_settings(lexicon: DataFrame) -> TermSettings:
    return TermSettings(stop_words=collect_stop_words(lexicon))


def _fit_raw_vocabulary(tweets: DataFrame, lexicon: DataFrame) -> Vocabulary:
    return Vocabulary.fit(
        tweets.dropna(subset=["text", "sentiment"]),
        "text",
        _build_term_settings(lexicon),
    )


def _build_raw_examples(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    examples = tweets.filter(F.isnotnull("text")).select(
        "tweet_id", "sentiment", _fit_raw_vocabulary(tweets, lexicon).vector("text")
    )
    return materialize(examples.toDF("id", "label", "features"))
