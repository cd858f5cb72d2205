"""Save and load trained models, so that later crawls are scored with the same model.

A model is stored as a small Parquet table with one JSON-encoded row per field. Unlike a pickle,
it can be stored on any file system Spark supports, and loading it executes no code.
"""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from priceloupe.llm.licenses import LicenseModel
from priceloupe.llm.main_text.extraction import ContentModel
from priceloupe.llm.toxicity import ToxicityModel

Model = ContentModel | LicenseModel | ToxicityModel

_MODEL_CLASSES = {
    "main_text": ContentModel,
    "licenses": LicenseModel,
    "toxicity": ToxicityModel,
}
_SCHEMA = "kind string, field string, value string"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new directory. Fails if the path exists, to avoid overwriting a model."""
    model_type = {model_class: name for name, model_class in _MODEL_CLASSES.items()}[
        type(model)
    ]
    rows = [
        (model_type, field, json.dumps(_serialise(value)))
        for field, value in vars(model).items()
    ]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`, restoring its weights exactly."""
    df = spark.read.schema(_SCHEMA).parquet(path)
    rows = df.filter(df.kind.isin(*_MODEL_CLASSES)).collect()
    if not rows:
        raise ValueError(f"{path} holds no saved model")
    return _MODEL_CLASSES[rows[0].kind](
        **{row.field: _deserialise(json.loads(row.value)) for row in rows}
    )


def _serialise(value: object) -> dict:
    if isinstance(value, np.ndarray):
        return {
            "array": value.ravel().tolist(),
            "dtype": value.dtype.name,
            "shape": value.shape,
        }
    return (
        {"pairs": list(value.items())}
        if isinstance(value, Mapping)
        else {"plain": value}
    )


def _deserialise(payload: dict) -> object:
    if "array" in payload:
        return np.array(payload["array"], payload["dtype"]).reshape(payload["shape"])
    return (
        dict(_as_tuples(payload["pairs"])) if "pairs" in payload else payload["plain"]
    )


def _as_tuples(value: object) -> object:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value
