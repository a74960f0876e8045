"""Test that splits, folds and samples have exact sizes and are independent of partitioning and row order."""

import math

import pytest
from pyspark.sql import functions as F

from tallywave.operators import sampling
from tests.support import rows


def assert_stratified(
    pdf, split_col, holdout_value, divisor, label_col="prev_health_high"
):
    n_holdout = math.ceil(len(pdf) / divisor)
    assert (pdf[split_col] == holdout_value).sum() == n_holdout
    for _, stratum in pdf.groupby(label_col, dropna=False):
        assert (
            abs(
                (stratum[split_col] == holdout_value).sum()
                - n_holdout * len(stratum) / len(pdf)
            )
            < 1
        )


def largest_fold_gap(pdf, group_cols, fold_col):
    fold_sizes = (
        pdf.groupby(group_cols, dropna=False)[fold_col]
        .value_counts()
        .unstack(fill_value=0)
    )
    return (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max()


@pytest.mark.parametrize("n_rows", [0, 1, 15, 1003])
def test_stratified_split_has_exact_sizes(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id", "nullif(least(id % 7, 2), 1) AS y")
    assert_stratified(
        sampling.stratified_split(df, "id", "y").toPandas(), "split", "test", 5, "y"
    )


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def assign_splits(df, seed=42):
        df = sampling.tail_holdout(
            sampling.stratified_split(df, "id", "y", seed=seed), "id", seed=seed
        )
        return rows(sampling.stratified_folds(df, "id", ["y"], seed=seed), "id")

    df = spark.range(600).withColumn("y", (F.col("id") > 400).cast("int"))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 50)
    assert (
        assign_splits(df)
        == assign_splits(other_session.createDataFrame(df.collect()[::-1], df.schema))
        != assign_splits(df, seed=1)
    )


def test_folds_are_balanced_with_many_small_strata(spark):
    folds = sampling.stratified_folds(
        spark.range(10_000).withColumn("g", F.expr("id div 2")), "id", ["g"]
    ).toPandas()
    assert folds.fold.value_counts(normalize=True).between(0.18, 0.22).all()
    assert (folds.groupby("g").fold.nunique() == 2).all()


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    assert sorted(
        row.draw_no for row in sampling.sample_rows(spark.range(3), "id", 10).collect()
    ) == [1, 2, 3]
