"""Train topic classifiers on editor-labelled article text and predict topics for all articles."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.models import selection, text
from signalmill.models.catalog import ParamGrid, ModelSpec
from signalmill.models.classifier import label_or_uncertain
from signalmill.models.text import TextClassifier, TrainingOptions
from signalmill.operators import metrics
from signalmill.operators.execution import materialize
from signalmill.plans.news.duplicates import read_flagged_articles
from signalmill.plans.news.preprocess import PROCESSED
from signalmill.plans.news.terms import article_term_settings, term_report
from signalmill.sources.store import Store

TASK = "news/topics"
CLASSIFICATIONS = "news/classifications"
TERM_REPORT = "news/reports/terms"

MIN_TOKENS = 51
MODEL_VERSION = "v1.0.0"

NAIVE_BAYES = ModelSpec("naive_bayes")
CANDIDATE_MODELS = (
    text.LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    ModelSpec("svm"),
    ModelSpec("random_forest"),
)
DEFAULT_OPTIONS = TrainingOptions(min_class_size=10)


def read_labelled_articles(
    store: Store, min_class_size: int = DEFAULT_OPTIONS.min_class_size
) -> DataFrame:
    """Read labelled articles as (id, label, text), excluding near-duplicates, short articles and rare classes."""
    is_eligible = (
        ~F.col("is_duplicate")
        & (F.col("token_count") >= MIN_TOKENS)
        & (F.col("category") != "")
    )
    documents = (
        read_flagged_articles(store)
        .filter(is_eligible)
        .select(
            F.col("article_id").alias("id"),
            F.substring_index("category", "|", 1).alias("label"),
            F.col("processed_text").alias("text"),
        )
    )
    return text.drop_rare_classes(documents, min_class_size)


def write_term_report(store: Store, lexicon: DataFrame) -> DataFrame:
    """Write the top terms per topic and vocabulary statistics to a text file, and return the report rows."""
    report = materialize(
        term_report(read_labelled_articles(store), article_term_settings(lexicon))
    )
    line = F.format_string("%-10s  %-20s  %3d. %-40s %14.6f", *report.columns)
    store.export(
        TERM_REPORT,
        report.orderBy("section", "label", "item_rank").select(line),
        "text",
    )
    return report


def training_split(
    store: Store, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the articles eligible for training, with stratified ``split`` and ``fold`` assignments."""
    return text.split_documents(
        read_labelled_articles(store, min_class_size=1), options
    )


def train_topic_models(
    store: Store, lexicon: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Train and compare topic classifiers, and save the best with its vocabulary."""
    return train_on_split(store, lexicon, training_split(store, options), options)


def train_on_split(
    store: Store, lexicon: DataFrame, split: DataFrame, options: TrainingOptions
) -> DataFrame:
    """Train topic classifiers as in ``train_topic_models``, using a precomputed training split."""
    return text.train_text_classifiers(
        store, TASK, split, article_term_settings(lexicon), options
    )


def tune_topic_model(
    store: Store,
    lexicon: DataFrame,
    model: ModelSpec = NAIVE_BAYES,
    grid: ParamGrid | None = None,
) -> DataFrame:
    """Grid search by cross-validated weighted F1 on the training set, then refit and save the best model."""
    train = training_split(store).filter("split = 'train'")
    vocabulary, examples = text.vectorize_documents(
        train, article_term_settings(lexicon)
    )
    search = selection.grid_search(
        model, grid or text.PARAM_GRIDS[model.family], examples, selection.weighted_f1
    )
    TextClassifier(vocabulary, search.best).save(store, TASK)
    return search.table(store.spark)


def evaluate_topic_model(
    store: Store, model_path: str | None = None, vocabulary_path: str | None = None
) -> DataFrame:
    """Evaluate a saved topic model on all labelled articles, defaulting to the latest training run's best model."""
    if (model_path is None) != (vocabulary_path is None):
        raise ValueError("Give both the model path and the vocabulary path, or neither")
    if model_path is None:
        model = TextClassifier.load(store, TASK)
    else:
        model = TextClassifier.from_paths(store.spark, model_path, vocabulary_path)
    return text.evaluate_text_classifier(
        store, TASK, model, read_labelled_articles(store)
    )


def topic_curves(store: Store, model_name: str | None = None) -> DataFrame:
    """Compute one-vs-rest ROC and precision-recall curves for each topic over all labelled articles."""
    model = TextClassifier.load(store, TASK, model_name)
    predictions = model.score(read_labelled_articles(store), "text")
    return metrics.roc_pr_curve(
        metrics.one_vs_rest_scores(predictions, model.classifier.labels), ["label"]
    )


def classify_articles(
    store: Store,
    model_name: str | None = None,
    version: str = MODEL_VERSION,
    threshold: float = text.CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Store topic predictions for processed articles this model has not yet scored, and return all its predictions.

    ``trained_as`` identifies the training run, so a retrained model reclassifies every article.
    """
    model_dir = text.get_model_location(store, TASK, model_name)
    model = TextClassifier.load(store, TASK, model_name)
    model_key = {
        "model_name": model.name,
        "model_version": version,
        "trained_as": model_dir.name,
    }
    articles = store.read(PROCESSED).withColumns(
        {column: F.lit(value) for column, value in model_key.items()}
    )
    pending = store.not_stored(CLASSIFICATIONS, articles, ["article_id", *model_key])
    predictions = model.score(pending, "processed_text").select(
        "article_id",
        F.col("predicted").alias("best_topic"),
        label_or_uncertain(threshold).alias("predicted_topic"),
        F.col("confidence").alias("confidence_score"),
        *model_key,
        F.current_timestamp().alias("classified_at"),
    )
    store.append(CLASSIFICATIONS, predictions)
    return store.read(CLASSIFICATIONS).filter(
        reduce(and_, (F.col(name) == value for name, value in model_key.items()))
    )


def topic_terms(
    store: Store, model_name: str | None = None, count: int = 20
) -> DataFrame:
    """Return the terms with the strongest positive or negative coefficients per topic in a saved linear model."""
    return TextClassifier.load(store, TASK, model_name).leading_terms(
        store.spark, count
    )
