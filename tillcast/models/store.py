"""Save and load versioned classifiers.

Each save creates a ``version=<n>`` directory with the MLlib model and a JSON model card. The card
is written last as a commit marker, so a scoring job never loads a partially written model.
"""

import json
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from tillcast.models.classifiers import (
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
    Classifier,
)
from tillcast.models.perceptron import PERCEPTRON
from tillcast.settings import Settings
from tillcast.sources import files

_MODEL_CARD_FILE = "card.json"
_MODEL_CLASSES = {
    LOGISTIC_REGRESSION: LogisticRegressionModel,
    NAIVE_BAYES: NaiveBayesModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    PERCEPTRON: MultilayerPerceptronClassificationModel,
}


class SavedModel(NamedTuple):
    """A classifier and its training settings, including the cutoff."""

    classifier: Classifier
    settings: Settings


def save_model(
    spark: SparkSession, path: str, classifier: Classifier, settings: Settings
) -> None:
    """Save a classifier as a new version under ``path``."""
    version_dir = f"{path}/version={files.get_latest_version(spark, path) + 1}"
    if classifier.model:
        classifier.model.save(f"{version_dir}/model")
    model_card = {
        "name": classifier.name,
        "features": classifier.features,
        "base_rate": classifier.base_rate,
        "scaling": classifier.scaling,
        "has_model": classifier.model is not None,
        "settings": asdict(settings),
    }
    card_json = json.dumps(model_card, indent=2, default=date.isoformat)
    files.create_text_atomically(spark, f"{version_dir}/{_MODEL_CARD_FILE}", card_json)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the latest committed model version under ``path``."""
    version = files.get_latest_version(spark, path, holding=_MODEL_CARD_FILE)
    if not version:
        raise FileNotFoundError(f"There is no trained model at {path}; train one first")
    version_dir = f"{path}/version={version}"
    model_card = json.loads(files.read_text(spark, f"{version_dir}/{_MODEL_CARD_FILE}"))
    model = (
        _MODEL_CLASSES[model_card["name"]].load(f"{version_dir}/model")
        if model_card["has_model"]
        else None
    )
    features = tuple(model_card["features"])
    settings = model_card["settings"] | {
        "cutoff": date.fromisoformat(model_card["settings"]["cutoff"])
    }
    return SavedModel(
        Classifier(
            model_card["name"],
            features,
            model_card["base_rate"],
            model,
            model_card["scaling"],
        ),
        Settings(**settings),
    )
