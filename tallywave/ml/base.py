"""Shared persistence and prediction helpers for fitted models."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.functions.codes import threshold_flag
from tallywave.operators.metrics import (
    CUTOFF,
    PREDICTION_COL,
    PROBABILITY_COL,
    LABEL_COL,
)
from tallywave.sources.files import read_json, write_json

# PipelineModel reads a stage's class from this path, so using it lets these models be saved as pipeline stages.
_METADATA_PATH = "metadata/part-00000"


class SavableModel(Model, MLReadable, MLWritable):
    """Base class providing `save(path)` and `load(path)` for models with JSON-serializable parameters."""

    @abstractmethod
    def dump(self, path: str) -> dict:
        """Return the parameters as a JSON-serializable dict. Larger artifacts may be written under `path`."""

    @classmethod
    @abstractmethod
    def restore(cls, state: dict, path: str) -> SavableModel:
        """Rebuild the model from the state returned by `dump`."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: SavableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model_cls = type(self.model)
        metadata = {
            "class": f"{model_cls.__module__}.{model_cls.__name__}",
            "state": self.model.dump(path),
        }
        write_json(self.sparkSession, f"{path}/{_METADATA_PATH}", metadata, indent=None)


class _ModelReader(MLReader):
    def __init__(self, kind: type[SavableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavableModel:
        return self.kind.restore(
            read_json(self.sparkSession, f"{path}/{_METADATA_PATH}")["state"], path
        )


def with_prediction(
    df: DataFrame, probability: Column, cutoff: float = CUTOFF
) -> DataFrame:
    """Add the probability y_prob and the predicted class y_pred, thresholded at `cutoff`."""
    return df.withColumn(PROBABILITY_COL, probability).withColumn(
        PREDICTION_COL, threshold_flag(PROBABILITY_COL, cutoff)
    )


def score(model: Model, df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Score each row with any classifier from this package, returning the key, y_true, y_prob and y_pred."""
    return model.transform(df).select(
        key_col, F.col(label_col).alias(LABEL_COL), PROBABILITY_COL, PREDICTION_COL
    )
