"""Splits, folds and samples of exact size.

Rows are ordered by a seeded hash of their id, so results are deterministic regardless of input
order or partitioning, and a retried task selects the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.operators.cumulative import bucket_count, running_totals
from tallywave.operators.joins import SPLIT_COL, TEST, TRAIN
from tallywave.runtime import collect_bounded

SEED = 42
FIT = "fit"
VALIDATION = "validation"

MAX_CLASSES = 1_000


def random_key(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Hash `columns` to a pseudo-random 64-bit key. Different salts give independent keys for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)


def _add_shuffled_row_number(
    df: DataFrame, key: str, by: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Add cum_rows, the 1-based row number within the shuffled group, and total_rows, the group size."""
    row_hash = random_key([key], seed, salt)
    bucket_bits = (bucket_count(df.sparkSession) - 1).bit_length()
    return running_totals(
        df,
        by,
        F.shiftright(row_hash, 64 - bucket_bits),
        [row_hash, F.col(key)],
        {"rows": F.lit(1)},
    )


def count_rows_by_class(df: DataFrame, label: str) -> dict:
    """Return the row count of each class, in ascending label order."""
    class_counts = collect_bounded(
        df.groupBy(label).count(), MAX_CLASSES, f"classes of {label}"
    )
    return dict(sorted(class_counts, key=lambda row: (row[0] is not None, row[0])))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float = 0.2,
    seed: int = SEED,
    output_col: str = SPLIT_COL,
    split_names: tuple[str, str] = (TRAIN, TEST),
) -> DataFrame:
    """Assign exactly `fraction` of the rows, rounded up, to the second split, proportionally across classes."""
    class_counts = count_rows_by_class(df, label)
    n_rows = sum(class_counts.values())
    n_holdout = math.ceil(n_rows * Fraction(fraction).limit_denominator())
    quota, cumulative_count = F.lit(0), 0
    for value, count in class_counts.items():
        n_class_holdout = (
            n_holdout * (cumulative_count + count) // n_rows
            - n_holdout * cumulative_count // n_rows
        )
        quota = F.when(F.col(label).eqNullSafe(value), n_class_holdout).otherwise(quota)
        cumulative_count += count
    split = F.when(F.col("cum_rows") <= quota, split_names[1]).otherwise(split_names[0])
    return (
        _add_shuffled_row_number(df, key, [label], seed, output_col)
        .withColumn(output_col, split)
        .drop("cum_rows", "total_rows")
    )


def tail_holdout(
    df: DataFrame,
    key: str,
    fraction: float = 0.1,
    seed: int = SEED,
    output_col: str = "role",
) -> DataFrame:
    """Number the rows in shuffled order (shuffle_no) and hold out the last `fraction`, rounded up, for validation."""
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    is_in_tail = (F.col("total_rows") - F.col("cum_rows")) * denominator < F.col(
        "total_rows"
    ) * numerator
    return (
        _add_shuffled_row_number(df, key, [], seed, "shuffle")
        .withColumn(output_col, F.when(is_in_tail, VALIDATION).otherwise(FIT))
        .withColumnRenamed("cum_rows", "shuffle_no")
        .drop("total_rows")
    )


def stratified_folds(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    k: int = 5,
    seed: int = SEED,
    output_col: str = "fold",
) -> DataFrame:
    """Assign each group's rows round-robin to `k` folds whose sizes differ by at most 1.

    Each group starts at a random fold, so that many small groups don't skew the fold sizes.
    """
    fold = (
        F.col("cum_rows")
        + F.pmod(random_key(by, seed, f"first {output_col}"), F.lit(k))
    ) % k
    return (
        _add_shuffled_row_number(df, key, by, seed, output_col)
        .withColumn(output_col, fold.cast("int"))
        .drop("cum_rows", "total_rows")
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `n` rows (or all, if there are fewer) without replacement, numbered by draw_no."""
    sort_keys = [random_key([key], seed, "sample"), F.col(key)]
    return (
        df.orderBy(*sort_keys)
        .limit(n)
        .withColumn("draw_no", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def balanced_weights(
    df: DataFrame, label: str, weight: str, fit_df: DataFrame | None = None
) -> DataFrame:
    """Add class_weight, which balances the classes of a binary label, and balanced_weight, its product with `weight`.

    Class counts are unweighted and taken from `fit_df`, which defaults to `df`.
    """
    class_counts = count_rows_by_class(df if fit_df is None else fit_df, label)
    class_weight = F.lit(1.0)
    for value, count in class_counts.items():
        class_weight = F.when(
            F.col(label).eqNullSafe(value), sum(class_counts.values()) / (2 * count)
        ).otherwise(class_weight)
    return df.withColumns(
        {"class_weight": class_weight, "balanced_weight": F.col(weight) * class_weight}
    )
