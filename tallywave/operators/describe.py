"""Exact unweighted summary statistics, densities and histograms for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.functions.codes import column
from tallywave.functions.sqltext import quote, text
from tallywave.operators.cumulative import cumulative_by_value
from tallywave.runtime import broadcast_if_small

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name: str = "var_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot numeric columns into (name, value) rows, casting values to double and replacing NaN with null."""
    stack_args = ", ".join(
        f"{text(col_name)}, nanvl(double({quote(col_name)}), NULL)"
        for col_name in columns
    )
    return df.selectExpr(
        *map(quote, id_cols),
        f"stack({len(columns)}, {stack_args}) AS ({quote(name)}, {quote(value)})",
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return var_name and mode_value (smallest on a tie) per column, ignoring nulls and omitting all-null columns."""
    counts_df = melt(df, [], columns).dropna().groupBy("var_name", "value").count()
    return counts_df.groupBy("var_name").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("mode_value")
    )


def _quantile(value: str, probability: float) -> Column:
    """Build an aggregate expression that interpolates a quantile from distinct values and their cumulative counts."""
    position = (F.col("total_n") - 1) * probability
    lower = F.min(F.when(F.col("cum_n") > F.floor(position), F.col(value)))
    upper = F.min(F.when(F.col("cum_n") > F.ceil(position), F.col(value)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of a numeric column, one column per entry in `probabilities`.

    Unlike the built-in `percentile`, this does not buffer all of a group's distinct values in a single task.
    """
    counts_df = cumulative_by_value(
        df.dropna(subset=value), by, value, {"n": F.count("*")}
    )
    return counts_df.groupBy(*by).agg(
        *(_quantile(value, p).alias(name) for name, p in probabilities.items())
    )


def _value_distribution(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return cumulative_by_value(
        df, by, value, {"rows": F.count("*"), "n": F.count(value), "sum": F.sum(value)}
    )


def _summarize_distribution(
    distribution_df: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    deviation = F.col(value) - F.try_divide("total_sum", "total_n")
    sum_of_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(F.col("n") * deviation * deviation)
    )
    return distribution_df.groupBy(*by).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("n").alias("n_values"),
        F.try_divide(F.sum("sum"), F.sum("n")).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(_quantile(value, p).alias(name) for name, p in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's n_rows and non-null count, mean, sample standard deviation, min, max and exact quartiles."""
    return _summarize_distribution(
        _value_distribution(melt(df, [], columns), ["var_name"], "value"),
        ["var_name"],
        "value",
    )


def group_density(
    df: DataFrame, by: Sequence[str], value: str, grid: Sequence[float]
) -> DataFrame:
    """Compute violin plot data: each group's quartiles and Gaussian kernel density estimate at every grid_point.

    The bandwidth follows Scott's rule. Kernels are evaluated once per distinct value, not per row.
    """
    distribution_df = _value_distribution(df.dropna(subset=[*by, value]), by, value)
    bandwidth = F.col("std_value") * F.pow("n_rows", -0.2)
    stats_df = _summarize_distribution(distribution_df, by, value).select(
        *by, "n_rows", *QUARTILES, bandwidth.alias("bandwidth")
    )
    distance = F.try_divide(F.col("grid_point") - F.col(value), F.col("bandwidth"))
    kernel_sum = F.sum(F.col("n") * F.exp(-distance * distance / 2))
    return (
        distribution_df.join(broadcast_if_small(stats_df), list(by))
        .withColumn("grid_point", F.explode(F.lit(list(grid))))
        .groupBy(*by, "grid_point", "n_rows", *QUARTILES, "bandwidth")
        .agg(
            F.try_divide(
                kernel_sum,
                F.col("n_rows") * F.col("bandwidth") * math.sqrt(2 * math.pi),
            ).alias("density")
        )
    )


def log_histogram(
    df: DataFrame, weight_col: str, bins_per_decade: int = 10
) -> DataFrame:
    """Return the row count and total weight per logarithmic bin of the positive weights. Lower edges are inclusive."""
    bin_no = (
        F.floor(bins_per_decade * F.log10(column(weight_col)))
        .cast("int")
        .alias("bin_no")
    )
    bins_df = (
        df.filter(column(weight_col) > 0)
        .groupBy(bin_no)
        .agg(
            F.count("*").alias("n_rows"), F.sum(column(weight_col)).alias("weight_sum")
        )
    )
    return bins_df.select(
        "bin_no",
        F.pow(10.0, F.col("bin_no") / bins_per_decade).alias("lower_edge"),
        F.pow(10.0, (F.col("bin_no") + 1) / bins_per_decade).alias("upper_edge"),
        "n_rows",
        "weight_sum",
        (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias(
            "row_share"
        ),
    )
