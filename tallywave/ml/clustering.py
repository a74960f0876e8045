"""K-means clustering for profile tables, such as one row of health rates per region.

All values of k and all restarts are fitted together, so each iteration of Lloyd's algorithm is one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.functions.sqltext import number, quote
from tallywave.ml.arrays import feature_array
from tallywave.ml.shards import Shards, Totals, sharded
from tallywave.ml.silhouette import silhouette_scores
from tallywave.operators.describe import melt
from tallywave.operators.sampling import SEED, random_key
from tallywave.runtime import checkpoint_to_shared_dir, choose_partition_count

CLUSTER_COL = "cluster_no"

MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 1_000_000
MAX_ITERATIONS = 300

_CONVERGENCE_TOLERANCE = 1e-4
_CANDIDATES_PER_CENTRE = 3


def standardize(
    df: DataFrame, feature_cols: Sequence[str], prefix: str = "z_"
) -> DataFrame:
    """Add a z-score column for each feature, using the population standard deviation. Constant columns get 0."""
    moments = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    z_score_exprs = {
        prefix
        + name: (
            f"({quote(name)} - {number(mean)}) / {number(stddev)}" if stddev else "0D"
        )
        for name, (mean, stddev) in zip(feature_cols, moments)
    }
    return df.selectExpr(
        "*", *(f"{sql} AS {quote(name)}" for name, sql in z_score_exprs.items())
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def _init_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialize centres with greedy k-means++: sample candidates by squared distance and keep the lowest-cost one."""
    centres = sample[rng.choice(len(sample), 1)]
    while (
        len(centres) < k
        and (min_distances := _squared_distances(sample, centres).min(axis=0)).any()
    ):
        candidates = sample[
            rng.choice(
                len(sample),
                _CANDIDATES_PER_CENTRE,
                p=min_distances / min_distances.sum(),
            )
        ]
        costs = np.minimum(_squared_distances(sample, candidates), min_distances).sum(
            axis=1
        )
        centres = np.vstack([centres, candidates[costs.argmin()]])
    return centres


def _cluster_sums(
    runs: dict[tuple, np.ndarray], blocks: Iterator[np.ndarray], shard_no: int
) -> Totals:
    """Return the coordinate sums, point count and sum of squared distances for each run and cluster."""
    sums = {
        run: np.zeros((len(centres), centres.shape[1] + 2))
        for run, centres in runs.items()
    }
    for points in blocks:
        for run, centres in runs.items():
            distances = _squared_distances(points, centres)
            membership = distances.argmin(axis=0) == np.arange(len(centres))[:, None]
            sums[run] += membership @ np.column_stack(
                [points, np.ones(len(points)), distances.min(axis=0)]
            )
    return sums


def _run_lloyd(
    points: Shards, runs: dict[tuple, np.ndarray]
) -> dict[tuple, tuple[float, np.ndarray]]:
    """Return each run's mean squared distance and final centres. Converged runs are skipped in later iterations."""
    results = {}
    for _ in range(MAX_ITERATIONS):
        for run, sums in points.total(partial(_cluster_sums, runs)).items():
            counts = sums[:, -2:-1]
            prev_centres = runs.pop(run)
            centres = np.where(
                counts > 0, sums[:, :-2] / np.maximum(counts, 1), prev_centres
            )
            results[run] = round(sums[:, -1].sum() / counts.sum(), 9), centres
            if np.abs(centres - prev_centres).max() > _CONVERGENCE_TOLERANCE:
                runs[run] = centres
        if not runs:
            break
    return results


def _assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], centres_by_k: dict[int, np.ndarray]
) -> DataFrame:
    """Return each row once per n_clusters value, with the index of its nearest centre as cluster_no."""

    def nearest_centre_sql(centres: np.ndarray) -> str:
        terms = (
            [
                f"pow({quote(name)} - {number(x)}, 2)"
                for name, x in zip(feature_cols, row)
            ]
            for row in centres.tolist()
        )
        candidates = (
            f"named_struct('distance', {' + '.join(row)}, 'place', {index})"
            for index, row in enumerate(terms)
        )
        return f"array_min(array({', '.join(candidates)})).place"

    stack_args = ", ".join(
        f"{k}, {nearest_centre_sql(centres)}" for k, centres in centres_by_k.items()
    )
    return df.selectExpr(
        "*", f"stack({len(centres_by_k)}, {stack_args}) AS (n_clusters, {CLUSTER_COL})"
    )


def kmeans(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    restarts: int = 10,
    seed: int = SEED,
    init_sample_size: int = 4096,
) -> DataFrame:
    """Return each row once per n_clusters in `k_values`, with its cluster_no from the best of `restarts` runs.

    Centres are initialized from a sample of at most `init_sample_size` rows; every iteration then uses all rows.
    Clusters are numbered from 0 in order of their smallest key. Rows are sharded by key first,
    so results are deterministic regardless of input partitioning.
    """
    n_rows = df.count()
    features = feature_array(feature_cols)
    sort_key = random_key(key_cols, seed, "kmeans")
    if not n_rows or not k_values:
        return df.limit(0).selectExpr("*", "0 AS n_clusters", f"0 AS {CLUSTER_COL}")
    sample = np.array(
        [
            row[0]
            for row in df.orderBy(sort_key, *key_cols)
            .limit(init_sample_size)
            .select(features)
            .collect()
        ]
    )
    runs = [(k, restart) for k in k_values for restart in range(restarts)]
    initial_centres = {
        run: _init_centres(sample, run[0], np.random.default_rng([seed, *run]))
        for run in runs
    }
    with sharded(
        df,
        features,
        sort_key,
        choose_partition_count(n_rows, MIN_PARTITION_ROWS, MAX_PARTITION_ROWS),
    ) as points:
        fits = _run_lloyd(points, initial_centres)
    best_centres = {
        k: min((fits[run] for run in runs if run[0] == k), key=lambda fit: fit[0])[1]
        for k in k_values
    }
    min_keys_df = (
        _assign_clusters(df, feature_cols, best_centres)
        .groupBy("n_clusters", CLUSTER_COL)
        .agg(F.min(F.struct(*key_cols)).alias("key"))
    )
    sorted_clusters = sorted(min_keys_df.collect(), key=lambda row: row.key)
    sorted_centres = {
        k: best_centres[k][
            [row[CLUSTER_COL] for row in sorted_clusters if row.n_clusters == k]
        ]
        for k in k_values
    }
    return checkpoint_to_shared_dir(_assign_clusters(df, feature_cols, sorted_centres))


def cluster_quality(
    clustered_df: DataFrame, key_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Compute n_points, inertia and mean silhouette score for each n_clusters in the output of `kmeans`."""
    within_cluster_sse = sum(F.var_pop(name) for name in feature_cols) * F.count("*")
    inertia_df = (
        clustered_df.groupBy("n_clusters", CLUSTER_COL)
        .agg(F.count("*").alias("n_points"), within_cluster_sse.alias("inertia"))
        .groupBy("n_clusters")
        .agg(F.sum("n_points").alias("n_points"), F.sum("inertia").alias("inertia"))
    )
    scores_df = silhouette_scores(
        clustered_df, key_cols, feature_cols, CLUSTER_COL, by=["n_clusters"]
    )
    return inertia_df.join(
        scores_df.groupBy("n_clusters").agg(F.avg("silhouette").alias("silhouette")),
        "n_clusters",
    )


def cluster_members(clustered_df: DataFrame, name_col: str | Column) -> DataFrame:
    """Return each cluster's member_names, sorted and joined by '; '. Intended for small clusters, e.g. of states."""
    return clustered_df.groupBy(CLUSTER_COL).agg(
        F.array_join(F.array_sort(F.collect_list(name_col)), "; ").alias("member_names")
    )


def cluster_profile(clustered_df: DataFrame, rate_cols: Sequence[str]) -> DataFrame:
    """Return each cluster's n_members and mean rates in percent (to one decimal), along with the overall means."""
    totals_df = (
        melt(clustered_df, [CLUSTER_COL], rate_cols, "indicator_name", "rate")
        .groupBy(CLUSTER_COL, "indicator_name")
        .agg(F.count("*").alias("n_members"), (100 * F.sum("rate")).alias("total"))
    )
    indicator_window = Window.partitionBy("indicator_name")
    return totals_df.select(
        CLUSTER_COL,
        "indicator_name",
        "n_members",
        F.bround(F.col("total") / F.col("n_members"), 1).alias("mean_pct"),
        (
            F.sum("total").over(indicator_window)
            / F.sum("n_members").over(indicator_window)
        ).alias("overall_pct"),
    )
