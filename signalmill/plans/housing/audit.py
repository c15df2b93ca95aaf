"""End-to-end price pipeline, from raw listings to an accuracy report on the stored predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.models.catalog import ModelSpec
from signalmill.operators.execution import union_all
from signalmill.operators.joins import prevent_broadcast
from signalmill.plans.housing import errors, features, ingest, model
from signalmill.sources.store import Store

AUDITED_MODELS = (
    ModelSpec("random_forest"),
    ModelSpec("gradient_boosting"),
    ModelSpec("ridge"),
)


def audit_prices(
    store: Store, listings: DataFrame, models: Sequence[ModelSpec] = AUDITED_MODELS
) -> DataFrame:
    """Ingest the listings, train the models, predict all prices and return each model's most accurate states."""
    ingest.store_properties(store, listings)
    features.build_property_features(store)
    model.train_price_models(store, models, cross_validate=False)
    for spec in models:
        model.predict_prices(store, spec.family)
    return union_all(accuracy_by_state(store, spec.family) for spec in models)


def accuracy_by_state(
    store: Store, model_name: str, version: str = model.DEFAULT_VERSION, count: int = 10
) -> DataFrame:
    """Return the states where a model's latest stored predictions are most accurate."""
    predictions = store.read(model.PREDICTIONS).filter(
        (F.col("model_name") == model_name) & (F.col("model_version") == version)
    )
    run_timestamp = F.unix_micros("predicted_at")
    if (latest_timestamp := predictions.agg(F.max(run_timestamp)).first()[0]) is None:
        raise FileNotFoundError(
            f"The store holds no predictions of '{model_name}' in version '{version}'"
        )
    states = ingest.read_properties(store).select("property_id", "state")
    with_state = (
        predictions.filter(run_timestamp == latest_timestamp)
        .drop("state")
        .join(prevent_broadcast(states), "property_id")
    )
    return errors.most_accurate_states(with_state, count).select(
        F.lit(model_name).alias("model_name"), "*"
    )
