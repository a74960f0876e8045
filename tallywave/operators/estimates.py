"""Weighted and unweighted estimates by group. Each is a single aggregation with a map-side combine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.functions.codes import column
from tallywave.functions.sqltext import number, quote, text
from tallywave.functions.weighted import weighted_mean, weighted_share_of_all
from tallywave.operators.cleaning import complete_cases


def weighted_rates(
    df: DataFrame, by: Sequence[str], flags: Sequence[str], weight: str
) -> DataFrame:
    """Compute n_rows and each flag's weighted rate over its non-null values, per group. Null keys are dropped."""
    rates = (weighted_mean(flag, weight).alias(flag) for flag in flags)
    return complete_cases(df, by).groupBy(*by).agg(F.count("*").alias("n_rows"), *rates)


def group_shares(df: DataFrame, by: Sequence[str], flag: str, weight: str) -> DataFrame:
    """Compute a flag's share per group: unweighted, weighted over non-null answers, and weighted over all rows."""
    grouped = complete_cases(df, by).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count(flag).alias("n_answered"),
        F.avg(flag).alias("plain_mean"),
        weighted_mean(flag, weight).alias("share_of_answered"),
        weighted_share_of_all(flag, weight).alias("share_of_all"),
    )


def group_means(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str = "mean_value"
) -> DataFrame:
    """Compute n_rows and the unweighted mean of a column per group. Null keys are dropped."""
    return (
        complete_cases(df, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), F.avg(value_col).alias(output_col))
    )


def weighted_crosstab(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    levels: Mapping[str, float],
    value_col: str,
    weight: str | None,
) -> DataFrame:
    """Pivot means into one row per group and one named column per level; unweighted if `weight` is None.

    Rows with an unlisted level or a null key, value or weight are excluded; n_rows counts the rest.
    """
    weight_expr = F.lit(1.0) if weight is None else column(weight)
    valid_df = complete_cases(df, [*by, value_col]).filter(
        column(pivot_col).isin(*levels.values()) & weight_expr.isNotNull()
    )
    level_means = (
        weighted_mean(
            F.when(column(pivot_col) == level, column(value_col)), weight_expr
        ).alias(name)
        for name, level in levels.items()
    )
    return valid_df.groupBy(*by).agg(F.count("*").alias("n_rows"), *level_means)


def answer_shares(
    df: DataFrame, by: Sequence[str], value_col: str, answers: Mapping[str, float]
) -> DataFrame:
    """Compute `n_<answer>` and `share_<answer>` over each group's non-null answers. A zero count has a null share."""
    counts = {
        name: F.count_if(column(value_col) == code) for name, code in answers.items()
    }
    shares = (
        F.when(count > 0, count / F.count("*")).alias(f"share_{name}")
        for name, count in counts.items()
    )
    grouped = complete_cases(df, [*by, value_col]).groupBy(*by)
    return grouped.agg(
        *(count.alias(f"n_{name}") for name, count in counts.items()), *shares
    )


def weighting_effect(df: DataFrame, flags: Sequence[str], weight: str) -> DataFrame:
    """Compute each flag's unweighted and weighted rate as a percentage."""
    flag_structs = (
        F.struct(
            F.lit(flag).alias("flag_name"),
            F.count("*").alias("n_rows"),
            (100 * F.avg(flag)).alias("unweighted_pct"),
            (100 * weighted_mean(flag, weight)).alias("weighted_pct"),
        )
        for flag in flags
    )
    return df.agg(F.array(*flag_structs).alias("flags")).select(F.inline("flags"))


def summarize_flags(df: DataFrame, flags: Sequence[str], weight: str) -> DataFrame:
    """Compute the counts of 1, 0 and null and the weighted rate for each flag present in `df`."""
    flag_structs = (
        F.struct(
            F.lit(flag).alias("flag_name"),
            F.expr(f"count_if({quote(flag)} = 1) AS n_one"),
            F.expr(f"count_if({quote(flag)} = 0) AS n_zero"),
            F.expr(f"count(*) - count({quote(flag)}) AS n_null"),
            weighted_mean(flag, weight).alias("rate"),
        )
        for flag in flags
        if flag in df.columns
    )
    return df.agg(F.array(*flag_structs).alias("flags")).select(F.inline("flags"))


def weighted_correlations(
    df: DataFrame, names: Sequence[str], weight: str
) -> DataFrame:
    """Compute the weighted population covariance and Pearson correlation of every ordered pair of columns.

    Only complete cases are used. The first pass computes the means and the second sums the centred products.
    This avoids the precision loss of a one-pass formula and gives constant columns exactly zero variance.
    """
    complete_df = complete_cases(df, [*names, weight])
    means = complete_df.agg(
        *(
            F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
                weighted_mean(name, weight)
            )
            for name in names
        )
    ).first()
    centred = [f"({quote(name)} - {number(mean)})" for name, mean in zip(names, means)]
    moments_df = complete_df.selectExpr(
        "count(*) AS n_rows",
        *(
            f"try_divide(sum({quote(weight)} * {centred[i]} * {centred[j]}), sum({quote(weight)})) AS c_{i}_{j}"
            for i, j in combinations_with_replacement(range(len(names)), 2)
        ),
    )
    stack_rows = []
    for (i, x_name), (j, y_name) in product(enumerate(names), repeat=2):
        covariance = f"c_{min(i, j)}_{max(i, j)}"
        correlation = f"IF(c_{i}_{i} > 0 AND c_{j}_{j} > 0, {covariance} / sqrt(c_{i}_{i} * c_{j}_{j}), NULL)"
        stack_rows.append(
            f"{text(x_name)}, {text(y_name)}, n_rows, {covariance}, {'1D' if i == j else correlation}"
        )
    return moments_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (x_name, y_name, n_rows, covariance, correlation)"
    )
