"""Key-based joins. No broadcast hints are used: Spark broadcasts a side when it is under the size threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_COL = "split"
TRAIN = "train"
TEST = "test"


def left_join_columns(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table with one row per key, placing its columns after the key. Unmatched keys get nulls."""
    left_cols = [name for name in df.columns if name != key]
    lookup_cols = [name for name in lookup_df.columns if name != key]
    return df.join(lookup_df, key, "left").select(key, *lookup_cols, *left_cols)


def mark_holdout(df: DataFrame, holdout_ids_df: DataFrame, key: str) -> DataFrame:
    """Add a split column: 'test' for rows with a saved holdout id, otherwise 'train'. Holdout ids are deduplicated."""
    test_ids_df = (
        holdout_ids_df.select(key).distinct().withColumn(SPLIT_COL, F.lit(TEST))
    )
    return df.join(test_ids_df, key, "left").withColumn(
        SPLIT_COL, F.coalesce(SPLIT_COL, F.lit(TRAIN))
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test rows according to the split column."""
    return df.filter(F.col(SPLIT_COL) == TRAIN), df.filter(F.col(SPLIT_COL) == TEST)


def find_overlapping_keys(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct keys present in both DataFrames."""
    return left_df.select(key).intersect(right_df.select(key))
