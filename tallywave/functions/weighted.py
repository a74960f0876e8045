"""Aggregate expressions for weighted estimates. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywave.functions.codes import column


def non_null_weight_sum(value: str | Column, weight: str | Column) -> Column:
    """Sum the weights of rows where `value` is not null."""
    return F.sum(F.when(column(value).isNotNull(), column(weight)))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Return the weighted mean over rows with a non-null value and weight, or null if their weights sum to 0."""
    return F.try_divide(
        F.sum(column(value) * column(weight)), non_null_weight_sum(value, weight)
    )


def weighted_share_of_all(flag: str | Column, weight: str | Column) -> Column:
    """Return the weighted proportion of rows where `flag` is 1, including null flags in the denominator."""
    positive_weight = F.coalesce(F.sum(column(flag) * column(weight)), F.lit(0.0))
    return F.try_divide(positive_weight, F.sum(column(weight)))


def adjusted_skewness(value: str | Column) -> Column:
    """Return skewness with the small-sample correction that `F.skewness` omits, or 0 for a constant column."""
    value = column(value)
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
    return (
        F.when(n < 3, None).when(F.min(value) == F.max(value), 0.0).otherwise(corrected)
    )
