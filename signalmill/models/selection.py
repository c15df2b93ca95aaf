"""Model selection for classifiers: cross-validation, grid search and learning curves.

All fits in a search run concurrently, and each fold's predictions are scored in one query. Input DataFrames
use the ``Classifier`` training schema, plus a zero-based ``fold`` column.
"""

import logging
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.models import multinomial
from signalmill.models.catalog import CLASSIFIERS, ParamGrid, ModelSpec
from signalmill.models.classifier import Classifier, fit_many
from signalmill.operators import metrics
from signalmill.operators.execution import (
    map_concurrently,
    materialize,
    create_small_dataframe,
    union_all,
)
from signalmill.operators.ordering import with_row_number
from signalmill.operators.sampling import FOLDS, SEED, random_sort_keys

log = logging.getLogger(__name__)

LEARNING_CURVE_PERCENTS = tuple(range(10, 101, 10))

# A scorer returns one score per (model, evaluation DataFrame) pair, or None where the metric is undefined.
Trial = tuple[Classifier, DataFrame]
Scorer = Callable[[Sequence[Trial]], list[float | None]]

_TRIALS_PER_QUERY = 20
_SQL_TYPES = {str: "string", int: "int", float: "double"}
_SEARCH_SCHEMA = "train_rows bigint, fold_scores array<double>, mean_score double, std_score double, is_best boolean"


def weighted_f1(trials: Sequence[Trial]) -> list[float | None]:
    predictions_df = union_all(
        model.score(df).select(F.lit(i).alias("trial"), "label", "predicted")
        for i, (model, df) in enumerate(trials)
    )
    scores = dict(
        metrics.weighted_scores(predictions_df, ["trial"])
        .select("trial", "f1_weighted")
        .collect()
    )
    return [scores.get(i) for i in range(len(trials))]


def make_auc_scorer(label: str) -> Scorer:
    """Return a scorer that computes ROC AUC from the predicted probability of ``label``."""

    def score_trials(trials: Sequence[Trial]) -> list[float | None]:
        scores_df = union_all(
            model.score(df).select(
                F.lit(i).alias("trial"),
                (F.col("label") == label).alias("positive"),
                model.probability_of(label).alias("score"),
            )
            for i, (model, df) in enumerate(trials)
        )
        auc_by_trial = dict(metrics.roc_auc(scores_df, ["trial"]).collect())
        return [auc_by_trial.get(i) for i in range(len(trials))]

    return score_trials


@dataclass(frozen=True)
class FoldScores:
    """The score of one spec on each held-out fold."""

    spec: ModelSpec
    scores: Sequence[float | None]

    @property
    def mean(self) -> float | None:
        return statistics.fmean(self._defined) if self._defined else None

    @property
    def deviation(self) -> float | None:
        return statistics.pstdev(self._defined) if self._defined else None

    @property
    def _defined(self) -> list[float]:
        return [score for score in self.scores if score is not None]


@dataclass(frozen=True)
class GridSearchResult:
    """The results of a grid search, with the best model refitted on all rows."""

    results: Sequence[FoldScores]
    best_result: FoldScores
    best: Classifier

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per hyperparameter combination evaluated."""
        records = [
            {
                **result.spec.settings,
                "train_rows": sum(self.best.class_sizes.values()),
                "fold_scores": list(result.scores),
                "mean_score": result.mean,
                "std_score": result.deviation,
                "is_best": result is self.best_result,
            }
            for result in self.results
        ]
        defaults = CLASSIFIERS[self.best.spec.family]
        param_fields = [
            f"{name} {_SQL_TYPES[type(defaults[name])]}"
            for name in self.best.spec.settings
        ]
        return create_small_dataframe(
            spark, records, ", ".join([*param_fields, _SEARCH_SCHEMA])
        )


def cross_validate(
    specs: Sequence[ModelSpec], df: DataFrame, scorer: Scorer, folds: int = FOLDS
) -> list[FoldScores]:
    """Score every spec on each fold after training it on the remaining folds.

    Specs that resolve to the same hyperparameters share their fits. Gradient boosting adds trees sequentially,
    so smaller ensembles are obtained by truncating the largest one.
    """
    covering_specs = [_find_covering_spec(spec, specs) for spec in specs]
    fits = list(
        product(
            [
                spec
                for i, spec in enumerate(covering_specs)
                if spec not in covering_specs[:i]
            ],
            range(folds),
        )
    )
    models = fit_many(df, [(spec, F.col("fold") != fold) for spec, fold in fits])
    if not all(models):
        raise ValueError("There are too few rows to cross-validate")

    def build_trial(spec: ModelSpec, covering_spec: ModelSpec, fold: int) -> Trial:
        model = models[fits.index((covering_spec, fold))]
        if spec.family == "gradient_boosting":
            model = model.with_first_trees(spec)
        return model, df.filter(F.col("fold") == fold)

    def score_fold(fold: int) -> list[float | None]:
        return scorer(
            [
                build_trial(spec, covering_spec, fold)
                for spec, covering_spec in zip(specs, covering_specs)
            ]
        )

    scores_by_fold = map_concurrently(df.sparkSession, score_fold, range(folds))
    return [
        FoldScores(spec, scores) for spec, scores in zip(specs, zip(*scores_by_fold))
    ]


def grid_search(
    spec: ModelSpec, grid: ParamGrid, df: DataFrame, scorer: Scorer, folds: int = FOLDS
) -> GridSearchResult:
    """Cross-validate every combination in the grid and refit the best. Ties go to the earliest combination."""
    results = cross_validate(spec.variants(grid), df, scorer, folds)
    best_result = max(
        results, key=lambda result: (result.mean is not None, result.mean or 0.0)
    )
    return GridSearchResult(results, best_result, Classifier.fit(best_result.spec, df))


def learning_curve(
    spec: ModelSpec,
    df: DataFrame,
    percents: Sequence[int] = LEARNING_CURVE_PERCENTS,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute training and validation weighted F1 for each training set size. Assigns its own folds.

    Folds and training subsets come from the same random ordering within each class, so both are stratified.
    """
    ranked_df = with_row_number(
        df, random_sort_keys("id", seed), ["label"], "draw", "class_size"
    )
    row_index = F.col("draw") - 1
    ranked_df = materialize(
        ranked_df.withColumns(
            {
                "fold": row_index % folds,
                "percent": 100 * row_index / F.col("class_size"),
            }
        )
    )
    train_filters = {
        (percent, fold): (F.col("fold") != fold) & (F.col("percent") < percent)
        for percent, fold in product(percents, range(folds))
    }
    models = dict(
        zip(
            train_filters,
            fit_many(
                ranked_df, [(spec, condition) for condition in train_filters.values()]
            ),
        )
    )
    fitted_models = {key: model for key, model in models.items() if model}
    eval_filters = [
        (train_filters[percent, fold], F.col("fold") == fold)
        for percent, fold in fitted_models
    ]
    scores = _weighted_f1_by_subset(
        ranked_df, list(fitted_models.values()), eval_filters
    )
    records = [
        {"size_pct": percent, "train_rows": 0}
        for percent, fold in train_filters
        if not models[percent, fold]
    ] + [
        {
            "size_pct": percent,
            "train_rows": sum(model.class_sizes.values()),
            "train": train_f1,
            "val": val_f1,
        }
        for ((percent, _), model), train_f1, val_f1 in zip(
            fitted_models.items(), scores[::2], scores[1::2]
        )
    ]
    scores_df = create_small_dataframe(
        df.sparkSession,
        records,
        "size_pct int, train_rows bigint, train double, val double",
    )
    return scores_df.groupBy("size_pct").agg(
        F.lit(ranked_df.count()).cast("bigint").alias("total_rows"),
        F.avg("train_rows").alias("train_rows"),
        F.avg("train").alias("train_f1_mean"),
        F.stddev_pop("train").alias("train_f1_std"),
        F.avg("val").alias("val_f1_mean"),
        F.stddev_pop("val").alias("val_f1_std"),
    )


@dataclass(frozen=True)
class Candidate:
    """A model in a comparison with its scores, or the error if fitting failed."""

    name: str
    model: Classifier | None
    scores: dict[str, float | None]
    error: str | None = None


def compare_candidates(
    spark: SparkSession,
    specs: Sequence[ModelSpec],
    evaluate: Callable[[ModelSpec], tuple[Classifier, dict[str, float | None]]],
    by: str,
) -> list[Candidate]:
    """Evaluate all specs concurrently and sort them by the metric ``by``, best first, then by name.

    A model that fails is recorded and ranks last; it does not stop the others.
    """

    def try_evaluate(spec: ModelSpec) -> Candidate:
        try:
            return Candidate(spec.family, *evaluate(spec))
        except Exception as error:
            log.exception("Could not fit %s", spec.family)
            return Candidate(
                spec.family,
                None,
                {},
                f"{type(error).__name__}: {error}".splitlines()[0],
            )

    def sort_key(candidate: Candidate) -> tuple:
        score = candidate.scores.get(by)
        return candidate.model is None, score is None, -(score or 0.0), candidate.name

    return sorted(map_concurrently(spark, try_evaluate, specs), key=sort_key)


def comparison_records(candidates: Sequence[Candidate]) -> list[dict]:
    return [
        {
            "model_name": candidate.name,
            **candidate.scores,
            "model_rank": rank,
            "error": candidate.error,
        }
        for rank, candidate in enumerate(candidates, start=1)
    ]


def _weighted_f1_by_subset(
    df: DataFrame, models: Sequence[Classifier], conditions: Sequence[Sequence[Column]]
) -> list[float | None]:
    """Return weighted F1 for each model on each of its subsets, in order. Multinomial regressions share one pass."""
    trials = [
        (i, condition)
        for i, model_conditions in enumerate(conditions)
        for condition in model_conditions
    ]
    if not _can_batch_score(models):
        model_trials = [(models[i], df.filter(condition)) for i, condition in trials]
        batches = [
            model_trials[i : i + _TRIALS_PER_QUERY]
            for i in range(0, len(model_trials), _TRIALS_PER_QUERY)
        ]
        return list(
            chain.from_iterable(map_concurrently(df.sparkSession, weighted_f1, batches))
        )
    mllib_models = [model.machines[0] for model in models]
    class_index = (
        F.zeroifnull(F.array_position(F.lit(models[0].labels), F.col("label"))) - 1
    )
    metrics_df = metrics.weighted_scores(
        multinomial.count_predictions(df, class_index, mllib_models, trials),
        ["trial"],
        "times",
    )
    scores = dict(metrics_df.select("trial", "f1_weighted").collect())
    return [scores.get(i) for i in range(len(trials))]


def _can_batch_score(models: Sequence[Classifier]) -> bool:
    compatible = all(
        model.spec.family == "logistic_regression" and model.labels == models[0].labels
        for model in models
    )
    if not (models and compatible and len(models[0].labels) > 2):
        return False
    return (
        len(models) * len(models[0].labels) * models[0].machines[0].numFeatures
        <= multinomial.MAX_COEFFICIENTS
    )


def _find_covering_spec(spec: ModelSpec, specs: Sequence[ModelSpec]) -> ModelSpec:
    """Return the fully resolved spec whose fitted model can be reused for ``spec``."""
    settings = spec.resolved(CLASSIFIERS)
    if spec.family == "gradient_boosting":
        family_settings = (
            other.resolved(CLASSIFIERS)
            for other in specs
            if other.family == spec.family
        )
        settings["trees"] = max(
            other["trees"]
            for other in family_settings
            if other | {"trees": 0} == settings | {"trees": 0}
        )
    return replace(spec, settings=settings)
