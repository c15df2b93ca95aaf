"""Text classifiers that combine a TF-IDF vocabulary with a model. Shared by the topic and sentiment tasks."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.models import selection
from signalmill.models.catalog import CLASSIFIERS, ModelSpec
from signalmill.models.classifier import Classifier, class_sizes
from signalmill.operators import metrics
from signalmill.operators.execution import (
    materialize,
    create_small_dataframe,
    run_concurrently,
)
from signalmill.operators.sampling import (
    SEED,
    random_sample,
    stratified_split,
    undersample,
)
from signalmill.operators.tfidf import TermSettings, Vocabulary
from signalmill.sources.location import Location
from signalmill.sources.store import Store

LOGISTIC_REGRESSION = ModelSpec("logistic_regression")
CONFIDENCE_THRESHOLD = 0.5

# Hyperparameter search grid for each model family.
PARAM_GRIDS = {
    "logistic_regression": {"c": (0.1, 1.0, 10.0), "penalty": ("l1", "l2")},
    "naive_bayes": {"alpha": (0.1, 0.5, 1.0, 2.0)},
    "svm": {"c": (0.1, 1.0, 10.0)},
    "random_forest": {"trees": (50, 100, 200), "depth": (10, 20, 30)},
    "gradient_boosting": {"trees": (50, 100, 200), "depth": (3, 5, 10)},
}

_COMPARISON_SCHEMA = """
    model_name string, train_rows bigint, test_rows bigint, class_names array<string>, num_classes int,
    vocabulary_size int, accuracy double, precision_weighted double, recall_weighted double,
    f1_weighted double, cv_f1_mean double, cv_f1_std double, model_rank int, error string"""


@dataclass(frozen=True)
class TrainingOptions:
    """Model selection and sampling options. If several ``models`` are given, they are compared."""

    models: Sequence[ModelSpec] = (LOGISTIC_REGRESSION,)
    tune: bool = False
    cross_validate: bool = False
    test_share: float = 0.2
    min_class_size: int = 1
    max_rows: int | None = None
    balance: bool = False
    seed: int = SEED


@dataclass(frozen=True)
class TextClassifier:
    """A fitted vocabulary and the classifier trained on its TF-IDF features."""

    vocabulary: Vocabulary
    classifier: Classifier

    @property
    def name(self) -> str:
        return self.classifier.spec.family

    def score(self, documents: DataFrame, text_column: str) -> DataFrame:
        """Add the ``Classifier.score`` columns. Needs no shuffle, so it also works on streaming DataFrames."""
        return self.classifier.score(
            documents.withColumn("features", self.vocabulary.vector(text_column))
        ).drop("features")

    def leading_terms(self, spark: SparkSession, top_n: int) -> DataFrame:
        """Return the terms with the largest absolute coefficients for each label of a linear model."""
        terms = self.vocabulary.terms["term"].to_pylist()
        records = (
            {
                "label": label,
                "term_rank": rank,
                "term": terms[index],
                "coefficient": coefficients[index],
            }
            for label, coefficients in zip(
                self.classifier.labels, self.classifier.coefficients()[:, : len(terms)]
            )
            for rank, index in enumerate(
                np.argsort(-np.abs(coefficients), kind="stable")[:top_n], start=1
            )
        )
        return create_small_dataframe(
            spark,
            records,
            "label string, term_rank int, term string, coefficient double",
        )

    def save(self, store: Store, task: str) -> None:
        with store.publish(f"{task}/models/{self.name}") as model_dir:
            run_concurrently(
                store.spark,
                lambda: self.vocabulary.save(model_dir / "vocabulary"),
                lambda: self.classifier.save(model_dir / "classifier"),
            )

    @classmethod
    def load(cls, store: Store, task: str, name: str | None = None) -> "TextClassifier":
        """Load the task's model by family name, defaulting to the best model of the latest training run."""
        model_dir = get_model_location(store, task, name)
        return cls.from_paths(
            store.spark,
            (model_dir / "classifier").path,
            (model_dir / "vocabulary").path,
        )

    @classmethod
    def from_paths(
        cls, spark: SparkSession, model_path: str, vocabulary_path: str
    ) -> "TextClassifier":
        return cls(
            *run_concurrently(
                spark,
                lambda: Vocabulary.load(Location(spark, vocabulary_path)),
                lambda: Classifier.load(Location(spark, model_path)),
            )
        )


def get_model_location(store: Store, task: str, name: str | None = None) -> Location:
    """Return the directory of the task's latest model in the given family. Each training run creates a new one."""
    if not (name or store.has(training_report_path(task))):
        raise FileNotFoundError(
            f"No model for '{task}' has been trained in the store at {store.root.path}"
        )
    return store.latest(
        f"{task}/models/{name or store.load_json(training_report_path(task))['best_model']}"
    )


def training_report_path(task: str) -> str:
    return f"{task}/reports/training"


def evaluation_report_path(task: str) -> str:
    return f"{task}/reports/evaluation"


def drop_rare_classes(documents: DataFrame, min_class_size: int) -> DataFrame:
    if min_class_size <= 1:
        return documents
    frequent_labels_df = (
        documents.groupBy("label").count().filter(F.col("count") >= min_class_size)
    )
    return documents.join(materialize(frequent_labels_df), "label", "left_semi").select(
        *documents.columns
    )


def split_documents(documents: DataFrame, options: TrainingOptions) -> DataFrame:
    """Filter and sample the (id, label, text) documents, then assign each a ``split`` and ``fold``."""
    documents = drop_rare_classes(documents, options.min_class_size)
    if options.balance:
        documents = undersample(documents, "id", "label", options.seed + 1).drop(
            "class_size"
        )
    if options.max_rows is not None:
        documents = random_sample(documents, "id", options.max_rows, options.seed + 2)
    return stratified_split(
        documents, "id", "label", options.test_share, seed=options.seed
    )


def vectorize_documents(
    split_df: DataFrame, settings: TermSettings
) -> tuple[Vocabulary, DataFrame]:
    """Fit a vocabulary on the training set only, and return it along with all rows vectorized as ``features``."""
    vocabulary = Vocabulary.fit(split_df.filter("split = 'train'"), "text", settings)
    features = vocabulary.vector("text").alias("features")
    return vocabulary, materialize(
        split_df.select("id", "label", "split", "fold", features)
    )


def train_text_classifiers(
    store: Store,
    task: str,
    split_df: DataFrame,
    settings: TermSettings,
    options: TrainingOptions,
) -> DataFrame:
    """Fit the models on the training set, rank them by weighted F1 on the test set, and save the best."""
    vocabulary, features_df = vectorize_documents(split_df, settings)
    if not vocabulary.document_count:
        raise ValueError(
            f"Nothing to learn from: no class has {options.min_class_size} or more documents"
        )
    train_df = features_df.filter("split = 'train'")
    test_df = features_df.filter("split = 'test'")

    def fit_and_test(spec: ModelSpec) -> tuple[Classifier, dict]:
        if options.tune:
            search = selection.grid_search(
                spec, PARAM_GRIDS[spec.family], train_df, selection.weighted_f1
            )
            classifier = search.best
            cv_scores = _summarize_cv_scores(search.best_result)
        else:
            classifier = Classifier.fit(spec, train_df)
            cv_scores = {}
        return classifier, {
            **metrics.weighted_scores(classifier.score(test_df)).first().asDict(),
            **cv_scores,
        }

    def compute_cv_scores(spec: ModelSpec) -> dict:
        if options.tune or not options.cross_validate:
            return {}
        return _summarize_cv_scores(
            *selection.cross_validate([spec], train_df, selection.weighted_f1)
        )

    def evaluate_candidate(spec: ModelSpec) -> tuple[Classifier, dict]:
        (classifier, scores), cv_scores = run_concurrently(
            store.spark, lambda: fit_and_test(spec), lambda: compute_cv_scores(spec)
        )
        return classifier, {**scores, **cv_scores}

    candidates, class_counts = run_concurrently(
        store.spark,
        lambda: selection.compare_candidates(
            store.spark, options.models, evaluate_candidate, by="f1_weighted"
        ),
        lambda: class_sizes(
            features_df, max(spec.max_classes for spec in options.models)
        ),
    )
    dataset_stats = {
        "train_rows": vocabulary.document_count,
        "test_rows": sum(class_counts.values()) - vocabulary.document_count,
        "class_names": list(class_counts),
        "num_classes": len(class_counts),
        "vocabulary_size": len(vocabulary),
    }
    records = selection.comparison_records(candidates)
    if best_model := candidates[0].model:
        TextClassifier(vocabulary, best_model).save(store, task)
        metadata = {
            "best_model": best_model.spec.family,
            "model_settings": best_model.spec.resolved(CLASSIFIERS),
            "trained_at": datetime.now(timezone.utc).isoformat(),
            "options": asdict(options),
            "term_settings": asdict(settings),
        }
        store.save_json(
            training_report_path(task),
            {**metadata, **dataset_stats, "comparison": records},
        )
    return create_small_dataframe(
        store.spark,
        ({**record, **dataset_stats} for record in records),
        _COMPARISON_SCHEMA,
    )


def evaluate_text_classifier(
    store: Store, task: str, model: TextClassifier, documents: DataFrame
) -> DataFrame:
    """Evaluate a model on (label, text) documents, write the full report and return the per-class metrics.

    The report's confusion matrix is sparse: it lists only the label pairs that occur.
    """
    predictions_df = materialize(
        model.score(documents, "text").select("label", "predicted", "probabilities")
    )

    def collect_sorted_records(df: DataFrame) -> list[dict]:
        return (
            df.toArrow()
            .sort_by([(column, "ascending") for column in df.columns[:2]])
            .to_pylist()
        )

    per_class_df, (overall,), confusion, errors = run_concurrently(
        store.spark,
        lambda: materialize(
            metrics.classification_report(predictions_df, model.classifier.labels)
        ),
        lambda: collect_sorted_records(metrics.weighted_scores(predictions_df)),
        lambda: collect_sorted_records(metrics.confusion_matrix(predictions_df)),
        lambda: collect_sorted_records(metrics.error_analysis(predictions_df)),
    )
    report = {
        "model_name": model.name,
        "overall": overall,
        "averages": collect_sorted_records(
            metrics.with_averages(per_class_df)
            .filter("row_type != 'class'")
            .drop("label")
        ),
        "per_class": collect_sorted_records(per_class_df),
        "confusion_matrix": confusion,
        "errors": errors,
    }
    store.save_json(evaluation_report_path(task), report)
    return per_class_df


def _summarize_cv_scores(fold_scores: selection.FoldScores) -> dict[str, float | None]:
    return {"cv_f1_mean": fold_scores.mean, "cv_f1_std": fold_scores.deviation}
