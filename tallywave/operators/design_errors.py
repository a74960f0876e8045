"""Weighted means with design-based standard errors for a stratified cluster sample (Taylor linearisation).

A cluster's residual is a - rate * b, where a is the sum of its weighted outcomes and b the sum of their weights.
The variance is quadratic in the rate, so its three coefficients can be aggregated before the rate is known. After
counting rows per stratum, the responses are therefore scanned once and shuffled once, keeping clusters intact,
before being exploded by feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL, SurveyDesign
from tallywave.functions.weighted import non_null_weight_sum
from tallywave.operators.cleaning import has_valid_design
from tallywave.runtime import checkpoint_to_shared_dir

GROUP = ["feature", "group_code"]

# A task keeps aggregation state per (cluster, group) pair, so partitions are sized for at most about this many pairs.
PAIRS_PER_TASK = 500_000

_PARTS_PER_TASK = 4
_PRODUCTS = ("aa", "ab", "bb")
_ROUNDING = 1e-13


def _stratum_variance_term(outcome: str, product: str) -> Column:
    """Return a stratum's contribution to one coefficient of a group's variance, from the clusters containing the group.

    The stratum's other clusters have zero sums and contribute only through the cluster count, so
    (group, cluster) pairs without responses are never materialised.
    """
    n = F.col("n_clusters")
    sum_xy, (sum_x, sum_y) = F.col(f"{product}_{outcome}"), (
        F.col(f"{factor}_{outcome}") for factor in product
    )
    return F.when(n > 1, (n * sum_xy - sum_x * sum_y) / (n - 1)).otherwise(sum_xy)


def _estimate_rate(outcome: str) -> Column:
    """Build the expression that aggregates strata into a group's n_rows, rate and std_error."""
    aa, ab, bb = (
        F.sum(_stratum_variance_term(outcome, product)) for product in _PRODUCTS
    )
    total_weight = F.sum(f"b_{outcome}")
    rate = F.try_divide(F.sum(f"a_{outcome}"), total_weight)
    variance = aa - 2 * rate * ab + rate * rate * bb
    # Treat near-zero variance as 0, since the square root would amplify floating-point error.
    stddev = F.when(
        variance > _ROUNDING * F.sum(f"aa_{outcome}"), F.sqrt(variance)
    ).otherwise(0.0)
    return F.struct(
        F.lit(outcome).alias("outcome"),
        F.sum(f"n_{outcome}").alias("n_rows"),
        rate.alias("rate"),
        F.try_divide(stddev, total_weight).alias("std_error"),
    )


def _repartition_by_stratum(
    sample_df: DataFrame, stratum: Sequence[str], cluster: str, task_rows: int
) -> tuple[DataFrame, int]:
    """Repartition to at most about `task_rows` rows per partition, returning the DataFrame and partition count.

    Each stratum is co-located, so its clusters are aggregated before the next shuffle. Only large strata are
    salted into several parts (_part), and a cluster is never split.
    """
    sizes_df = checkpoint_to_shared_dir(
        sample_df.groupBy(*stratum).agg(F.count("*").alias("_rows"))
    )
    (n_rows,) = sizes_df.agg(F.sum("_rows")).first()
    n_partitions = max(
        sample_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((n_rows or 0) / task_rows),
    )
    salt_counts_df = sizes_df.select(
        *stratum, F.ceil(F.col("_rows") * _PARTS_PER_TASK / task_rows).alias("_parts")
    )
    # Safe to broadcast: large strata number fewer than n_partitions * _PARTS_PER_TASK, whatever the stratum count.
    joined_df = sample_df.join(
        F.broadcast(salt_counts_df.filter(F.col("_parts") > 1)), list(stratum), "left"
    )
    # Hash into a single key: Spark drops a constant year from the grouping keys, which would cause another shuffle.
    partition_key = F.xxhash64(
        *stratum, F.pmod(F.xxhash64(cluster), F.coalesce("_parts", F.lit(1)))
    )
    return (
        joined_df.withColumn("_part", partition_key).repartition(n_partitions, "_part"),
        n_partitions,
    )


def survey_means(
    df: DataFrame,
    features: Sequence[str],
    outcomes: Sequence[str],
    design: SurveyDesign,
    min_rows: int = 50,
) -> DataFrame:
    """Estimate the rate and std_error of each outcome for every non-null level (group_code) of each feature.

    Clusters are nested in strata, and strata in waves. A stratum's clusters are counted over the whole
    design, not just the group, and a single-cluster stratum is centred on the group's rate. Groups
    with fewer than `min_rows` responses are flagged is_unstable.
    """
    stratum = [WAVE_COL, design.stratum]
    # Every row also belongs to an overall group (null feature), which therefore covers all clusters in a stratum.
    codes = {None: F.lit(0.0)} | {name: F.col(name).cast("double") for name in features}
    group_structs = (
        F.struct(F.lit(name).alias(GROUP[0]), code.alias(GROUP[1]))
        for name, code in codes.items()
    )
    task_rows = math.ceil(PAIRS_PER_TASK / len(codes))
    sample_df, n_partitions = _repartition_by_stratum(
        df.filter(has_valid_design(design)), stratum, design.cluster, task_rows
    )
    responses_df = sample_df.select(
        *stratum,
        "_part",
        design.cluster,
        design.weight,
        *outcomes,
        F.inline(F.array(*group_structs)),
    )
    sums, products = {}, {}
    for name in outcomes:
        sums[f"n_{name}"] = F.count(name)
        sums[f"a_{name}"] = F.sum(F.col(name) * F.col(design.weight))
        sums[f"b_{name}"] = non_null_weight_sum(name, design.weight)
        products |= {
            f"{x}{y}_{name}": F.col(f"{x}_{name}") * F.col(f"{y}_{name}")
            for x, y in _PRODUCTS
        }
    stratum_totals_df = (
        responses_df.filter(F.col("group_code").isNotNull())
        .groupBy(*GROUP, *stratum, "_part", design.cluster)
        .agg(*(expr.alias(name) for name, expr in sums.items()))
        .withColumns(products)
        .groupBy(*GROUP, *stratum, "_part")
        .agg(
            F.count("*").alias("n_seen"),
            *(F.sum(name).alias(name) for name in (*sums, *products)),
        )
        .repartition(n_partitions, *stratum)
        .groupBy(*GROUP, *stratum)
        .agg(*(F.sum(name).alias(name) for name in ("n_seen", *sums, *products)))
    )
    return (
        stratum_totals_df.withColumn(
            "n_clusters", F.max("n_seen").over(Window.partitionBy(*stratum))
        )
        .filter(F.col("feature").isNotNull())
        .groupBy(*GROUP)
        .agg(F.array(*map(_estimate_rate, outcomes)).alias("estimates"))
        .select(*GROUP, F.inline("estimates"))
        .filter(F.col("n_rows") > 0)
        .withColumn("is_unstable", F.col("n_rows") < min_rows)
    )
