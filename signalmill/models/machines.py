"""Save and load the MLlib and custom models that underlie classifiers and regressors."""

from types import ModuleType

from pyspark.ml import Model

from signalmill.models.boosting import BoostedTrees
from signalmill.models.forest import StoredForest
from signalmill.sources.location import Location

FittedModel = Model | StoredForest | BoostedTrees

_CUSTOM_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (StoredForest, BoostedTrees)
}


def save_fitted_model(model: FittedModel, folder: Location) -> None:
    model.save(folder if isinstance(model, BoostedTrees) else folder.path)


def load_fitted_model(
    module: ModuleType, class_name: str, folder: Location
) -> FittedModel:
    """Load a saved model by class name: either a custom tree ensemble or a model from the given MLlib module."""
    return (
        _CUSTOM_MODEL_CLASSES[class_name].load(folder)
        if class_name in _CUSTOM_MODEL_CLASSES
        else getattr(module, class_name).load(folder.path)
    )
