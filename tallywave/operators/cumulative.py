"""Exact running totals over groups of any size.

A plain window sorts each group in a single task. Here the sort order is split into range buckets: a window runs
within each bucket, and the subtotals of the preceding buckets, one small row each, are added as an offset.
Quantiles, score curves and exact-size splits are all built on this.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.runtime import checkpoint_to_shared_dir, get_parallelism


def bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough for hash partitioning to spread buckets roughly evenly across tasks."""
    return max(128, 4 * get_parallelism(spark))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `cum_<name>` (including the current row) and `total_<name>` for each measure within each group.

    `bucket` must be non-decreasing when rows are sorted by `order`. Null group keys are treated as regular keys.
    """
    bucketed_df = df.withColumn("_cell", F.struct(*by, bucket.alias("_bucket")))
    subtotals_df = bucketed_df.groupBy("_cell").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    group_window = Window.partitionBy(*(F.col("_cell")[key] for key in by)).orderBy(
        "_cell._bucket"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        "_cell",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"cum_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )
    bucket_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"cum_{name}": F.col(f"cum_{name}") + F.sum(expr).over(bucket_window)
        for name, expr in measures.items()
    }
    # Every row has a matching offset. The left join only prevents Spark from broadcasting the input rows.
    return (
        bucketed_df.join(offsets_df, "_cell", "left").withColumns(totals).drop("_cell")
    )


def cumulative_by_value(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    aggregates: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Compute `aggregates` and their running totals for each group and distinct value of a double column.

    The input is scanned once, and ties are aggregated before the shuffle, so a dominant value causes no
    skew. Null and NaN are treated as a single lowest value. Bucket boundaries come from a quantile sketch
    of the distinct values, which affects load balancing but never the result.
    """
    aggregated_df = checkpoint_to_shared_dir(
        df.groupBy(
            *by, F.nanvl(F.col(value_col).cast("double"), F.lit(None)).alias(value_col)
        ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    n_buckets = bucket_count(df.sparkSession)
    splits = aggregated_df.approxQuantile(
        value_col, [step / n_buckets for step in range(1, n_buckets)], 0.5 / n_buckets
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *splits, math.inf}),
        inputCol=value_col,
        outputCol="_range",
    )
    bucket = F.coalesce(F.col("_range").cast("int"), F.lit(-1))
    return running_totals(
        bucketizer.transform(aggregated_df),
        by,
        -bucket if descending else bucket,
        [F.desc(value_col) if descending else F.asc(value_col)],
        {name: F.col(name) for name in aggregates},
    ).drop("_range")
