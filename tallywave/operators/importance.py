"""Feature importance rankings from attribution and tree node tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywave.operators.ranking import (
    average_rank,
    round_for_comparison,
    rank_rows,
    scale_by_max,
)
from tallywave.runtime import checkpoint_to_shared_dir, collect_bounded

MODEL_COL = "model_name"
PARENT_COL = "parent_feature"

MAX_MODELS = 1_000


def mean_abs_attribution(attributions_df: DataFrame) -> DataFrame:
    """Rank each model's features by mean absolute attribution (phi)."""
    means_df = (
        attributions_df.filter(F.col("phi").isNotNull())
        .groupBy(MODEL_COL, "feature")
        .agg(F.count("*").alias("n_rows"), F.avg(F.abs("phi")).alias("mean_abs_phi"))
    )
    return rank_rows(means_df, "mean_abs_phi", "feature", [MODEL_COL])


def attribution_by_parent(attributions_df: DataFrame) -> DataFrame:
    """Compute each parent feature's importance by summing the mean absolute phi of its derived features."""
    return (
        attributions_df.dropna(subset=["phi", PARENT_COL])
        .groupBy(MODEL_COL, PARENT_COL, "feature")
        .agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
        .groupBy(PARENT_COL, MODEL_COL)
        .agg(F.sum("mean_abs_phi").alias("importance"))
    )


def fill_missing_importances(importances_df: DataFrame) -> DataFrame:
    """Add a row with importance 0 for each missing combination of model and parent feature."""
    existing_df = checkpoint_to_shared_dir(importances_df)
    models = [
        name
        for (name,) in collect_bounded(
            existing_df.select(MODEL_COL).distinct(), MAX_MODELS, "models"
        )
    ]
    exploded_models = F.explode(F.lit(models).cast("array<string>")).alias(MODEL_COL)
    zeros_df = (
        existing_df.select(PARENT_COL)
        .distinct()
        .select(PARENT_COL, exploded_models, F.lit(0.0).alias("importance"))
    )
    return (
        existing_df.unionByName(zeros_df)
        .groupBy(PARENT_COL, MODEL_COL)
        .agg(F.sum("importance").alias("importance"))
    )


def consensus_ranking(
    importances_df: DataFrame, top: int = 10, top_flag_col: str = "is_top_ten"
) -> DataFrame:
    """Rank parent features by their mean per-model rank, so the result is independent of importance units."""
    consensus_rank = F.dense_rank().over(
        Window.orderBy(round_for_comparison("mean_rank"), PARENT_COL)
    )
    return (
        fill_missing_importances(importances_df)
        .withColumn("model_rank", average_rank("importance", [MODEL_COL]))
        .withColumn("scaled_importance", scale_by_max("importance", [MODEL_COL]))
        .withColumn(
            "mean_rank", F.avg("model_rank").over(Window.partitionBy(PARENT_COL))
        )
        .withColumn("consensus_no", consensus_rank)
        .withColumn(top_flag_col, F.col("consensus_no") <= top)
    )


def gain_importance(nodes_df: DataFrame, top: int = 15) -> DataFrame:
    """Return each tree ensemble's `top` features by mean split gain, normalised to sum to 1 over all features."""
    gains_df = (
        nodes_df.filter(F.col("left_no") != -1)
        .groupBy(MODEL_COL, "feature")
        .agg(F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain"))
        .withColumn(
            "importance",
            F.try_divide(
                F.col("mean_gain"),
                F.sum("mean_gain").over(Window.partitionBy(MODEL_COL)),
            ),
        )
    )
    return rank_rows(gains_df, "importance", "feature", [MODEL_COL], limit=top)
