"""Helpers for representing features as Spark array columns and as NumPy matrices on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywave.functions.sqltext import quote

Predictor = Callable[[np.ndarray], np.ndarray]


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'double({quote(name)})' for name in feature_cols)})"
    )


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, mapping nulls to NaN."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), len(arrays[0]))
    )


def predicted(predict: Predictor, inputs: Column) -> Column:
    """Apply `predict` to an array column in batches. Requires no shuffle and supports streaming DataFrames."""

    def probability(batch: pa.Array) -> pa.Array:
        return pa.array(predict(as_matrix(batch)).astype(float))

    return F.arrow_udf(probability, "double")(inputs)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
