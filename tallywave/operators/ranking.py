"""Rankings of aggregated results, such as regions by rate or features by importance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.functions.codes import column
from tallywave.operators.describe import melt

# Floating-point sums depend on summation order, so scores are compared at this many decimal places.
COMPARISON_DECIMALS = 9


def round_for_comparison(score: str | Column) -> Column:
    """Round a score to remove floating-point summation noise."""
    return F.round(column(score), COMPARISON_DECIMALS)


def rank_rows(
    df: DataFrame,
    score: str | Column,
    tiebreaker: str | Column,
    by: Sequence[str] = (),
    ascending: bool = False,
    limit: int | None = None,
    output_col: str = "rank_no",
) -> DataFrame:
    """Number each group's rows from 1 by their score, nulls last, optionally keeping the first `limit`."""
    sort_key = (
        round_for_comparison(score).asc_nulls_last()
        if ascending
        else round_for_comparison(score).desc_nulls_last()
    )
    ranked_df = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*by).orderBy(sort_key, tiebreaker)),
    )
    return ranked_df if limit is None else ranked_df.filter(F.col(output_col) <= limit)


def top_bottom(
    df: DataFrame, keys: Sequence[str], indicators: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the `k` highest ('top') and lowest ('bottom') rows per indicator, breaking ties by the first key."""
    rates_df = melt(df, keys, indicators, "indicator_name", "rate").filter(
        F.col("rate").isNotNull()
    )
    exploded_df = rates_df.withColumn("side", F.explode(F.lit(["top", "bottom"])))
    score = F.when(F.col("side") == "top", F.col("rate")).otherwise(-F.col("rate"))
    ranked_df = rank_rows(
        exploded_df, score, keys[0], ["indicator_name", "side"], limit=k
    )
    return ranked_df.select("indicator_name", "side", "rank_no", *keys, "rate")


def average_rank(score: str, by: Sequence[str]) -> Column:
    """Return the descending rank within a group. Tied rows get the mean of their positions, rounded down."""
    window = Window.partitionBy(*by).orderBy(round_for_comparison(score).desc())
    min_rank = F.rank().over(window)
    max_rank = F.count("*").over(window)
    return F.floor((min_rank + max_rank) / 2).cast("int")


def scale_by_max(score: str, by: Sequence[str]) -> Column:
    """Divide a score by its group's maximum, or leave it unchanged if the maximum is not positive."""
    max_score = F.max(score).over(Window.partitionBy(*by))
    return F.when(max_score > 0, F.col(score) / max_score).otherwise(F.col(score))
