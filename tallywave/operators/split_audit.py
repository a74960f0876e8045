"""Validation checks and feature statistics for a train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL
from tallywave.operators.describe import melt
from tallywave.operators.joins import (
    SPLIT_COL,
    TEST,
    TRAIN,
    find_overlapping_keys,
    split_train_test,
)
from tallywave.operators.quality import evaluate_checks

MAX_CLASS_GAP = 0.005
MAX_SHARE_GAP = 0.01


def split_checks(
    df: DataFrame,
    key: str,
    label: str,
    weight: str,
    n_waves: int,
    test_share: float = 0.2,
) -> DataFrame:
    """Return seven pass/fail checks of key overlap, class balance, positive weights, test share and year coverage."""
    wave_counts = df.groupBy(SPLIT_COL, WAVE_COL).agg(
        F.count("*").alias("n"),
        F.sum(label).alias("positives"),
        (F.count("*") - F.count_if(F.col(weight) > 0)).alias("bad_weights"),
    )

    def when_split(split: str, name: str) -> Column:
        return F.when(F.col(SPLIT_COL) == split, F.col(name))

    overlap_count = (
        find_overlapping_keys(*split_train_test(df), key).select(F.count("*")).scalar()
    )
    train_rate, test_rate = (
        F.sum(when_split(split, "positives")) / F.sum(when_split(split, "n"))
        for split in (TRAIN, TEST)
    )
    metrics_df = wave_counts.agg(
        F.abs(train_rate - test_rate).alias("class_balance"),
        (F.coalesce(F.sum(when_split(TEST, "n")), F.lit(0)) / F.sum("n")).alias(
            "test_share"
        ),
        *(
            F.coalesce(F.sum(when_split(split, "bad_weights")), F.lit(0)).alias(
                f"{split}_weights"
            )
            for split in (TRAIN, TEST)
        ),
        *(
            F.count(when_split(split, WAVE_COL)).alias(f"{split}_years")
            for split in (TRAIN, TEST)
        ),
    ).withColumn("no_overlap", overlap_count)
    min_share = round(test_share - MAX_SHARE_GAP, 9)
    max_share = round(test_share + MAX_SHARE_GAP, 9)
    conditions = {
        "no_overlap": F.col("no_overlap") == 0,
        "class_balance": F.col("class_balance") < MAX_CLASS_GAP,
        "train_weights": F.col("train_weights") == 0,
        "test_weights": F.col("test_weights") == 0,
        "test_share": (F.col("test_share") > min_share)
        & (F.col("test_share") < max_share),
        "train_years": F.col("train_years") == n_waves,
        "test_years": F.col("test_years") == n_waves,
    }
    return evaluate_checks(metrics_df, conditions)


def distinct_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per split for each non-null level; `level_no` indexes the training levels in ascending order."""
    counts = (
        melt(df, [SPLIT_COL], features, "feature", "level_value")
        .filter(F.col("level_value").isNotNull())
        .groupBy("feature", "level_value")
        .agg(
            *(
                F.count_if(F.col(SPLIT_COL) == split).alias(f"n_{split}")
                for split in (TRAIN, TEST)
            )
        )
    )
    is_in_train = F.col("n_train") > 0
    position = F.count_if(is_in_train).over(
        Window.partitionBy("feature").orderBy("level_value")
    )
    level_no = F.when(is_in_train, position.cast("int")).alias("level_no")
    return counts.select("feature", "level_value", level_no, "n_train", "n_test")


def feature_audit(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (SPLIT_COL,)
) -> DataFrame:
    """Profile encoded columns: null, distinct and zero counts, range, mean and population standard deviation."""
    return (
        melt(df, by, columns)
        .groupBy(*by, "var_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.count_distinct("value").alias("n_distinct"),
            F.count_if(F.col("value") == 0).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )
