"""Silhouette scores using Euclidean distance. (MLlib's evaluator uses squared distance, so results differ.)"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.functions.weighted import weighted_mean
from tallywave.ml.arrays import as_matrix, feature_array
from tallywave.runtime import checkpoint_to_shared_dir, get_parallelism

MIN_BLOCK_POINTS = 512
MAX_BLOCK_POINTS = 8_192

_DISTANCES_AT_ONCE = 16_000


def _distance_sums(sources: pa.Table, targets: pa.Table) -> pa.Table:
    """Return the distance sum and member count per source point and target cluster, weighted by `copies`."""
    source_matrix, target_matrix = (
        as_matrix(table["position"].combine_chunks()) for table in (sources, targets)
    )
    clusters = targets["cluster"].combine_chunks().dictionary_encode()
    membership = np.zeros((len(target_matrix), len(clusters.dictionary)))
    membership[np.arange(len(target_matrix)), clusters.indices.to_numpy()] = targets[
        "copies"
    ].to_numpy()
    target_cols = target_matrix.T.copy()
    batch_sums = []
    for batch in np.array_split(
        source_matrix,
        math.ceil(len(source_matrix) * len(target_matrix) / _DISTANCES_AT_ONCE),
    ):
        squared_distances = sum(
            (x[:, None] - y) ** 2 for x, y in zip(batch.T, target_cols)
        )
        batch_sums.append(np.sqrt(squared_distances) @ membership)
    source_idx, cluster_idx = np.divmod(
        np.arange(len(source_matrix) * len(clusters.dictionary)),
        len(clusters.dictionary),
    )
    return pa.table(
        {
            "point": sources["point"].take(source_idx),
            "cluster": clusters.dictionary.take(cluster_idx),
            "distance": np.vstack(batch_sums).ravel(),
            "members": membership.sum(axis=0)[cluster_idx],
        }
    )


def _compute_tile_distances(key: tuple, tile: pa.Table) -> pa.Table:
    """Compute distance sums between the blocks in `key[:2]`: in both directions, or once if they are the same."""
    blocks = [
        tile.filter(tile["block"].to_numpy() == block_id.as_py())
        for block_id in key[:2]
    ]
    if not all(blocks):
        return _distance_sums(tile[:1], tile[:1])[:0]
    block_pairs = [blocks] if key[0] == key[1] else [blocks, blocks[::-1]]
    return pa.concat_tables(_distance_sums(*pair) for pair in block_pairs)


def silhouette_scores(
    df: DataFrame,
    key_cols: Sequence[str],
    names: Sequence[str],
    cluster: str,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute each point's exact silhouette score: 0 in a singleton cluster, null if there is only one cluster.

    Points are hash-partitioned into blocks of bounded size regardless of their cluster, and tasks
    process pairs of blocks. They emit only sums per point and cluster, never a row per pair of points,
    but the computation is inherently quadratic: for millions of points use `approx_mean_silhouette`.
    `names` lists the feature columns, the `by` columns identify clusterings to score independently,
    and `copies` is an optional weight column with the number of identical points each row represents.
    """
    n_points = df.count()
    n_tasks = get_parallelism(df.sparkSession)
    blocks_for_parallelism = min(
        math.ceil(math.sqrt(4 * n_tasks)), math.ceil(n_points / MIN_BLOCK_POINTS)
    )
    n_blocks = max(1, blocks_for_parallelism, math.ceil(n_points / MAX_BLOCK_POINTS))
    id_cols = list(
        dict.fromkeys([*by, *key_cols, cluster, *([copies] if copies else [])])
    )
    points_df = df.select(
        *by,
        F.struct(*id_cols).alias("point"),
        F.col(cluster).alias("cluster"),
        feature_array(names).alias("position"),
        (F.col(copies) if copies else F.lit(1)).cast("double").alias("copies"),
        F.pmod(F.xxhash64(*id_cols), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner"),
    ).withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )
    schema = points_df.selectExpr(
        "point", "cluster", "0D AS distance", "0D AS members"
    ).schema
    tile_keys = ["first", "second", *by]
    distance_sums_df = (
        points_df.repartition(min(n_tasks, n_blocks**2), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_compute_tile_distances, schema)
        .groupBy("point", "cluster")
        .agg(F.sum("distance").alias("distance"), F.sum("members").alias("members"))
    )
    is_own_cluster = F.col("cluster") == F.col("point")[cluster]
    mean_distances_df = distance_sums_df.groupBy("point").agg(
        F.max(
            F.when(is_own_cluster, F.try_divide("distance", F.col("members") - 1))
        ).alias("own"),
        F.min(F.when(~is_own_cluster, F.col("distance") / F.col("members"))).alias(
            "nearest"
        ),
    )
    score = F.coalesce(
        F.try_divide(F.col("nearest") - F.col("own"), F.greatest("nearest", "own")),
        F.lit(0.0),
    )
    return mean_distances_df.select(
        "point.*", F.when(F.col("nearest").isNotNull(), score).alias("silhouette")
    )


def approx_mean_silhouette(
    df: DataFrame, names: Sequence[str], cluster: str, resolution: int = 16
) -> DataFrame:
    """Return `n_rows` and the approximate `mean_silhouette` for each cluster.

    Intended for large datasets with a few standardised features. Instead of sampling, each row is
    approximated by the centroid of its cluster's rows in the same grid cell, so the quadratic step
    scales with the number of cells rather than rows. Each feature is binned at `resolution` quantiles,
    which keeps cells small in dense regions, and on a logarithmic (asinh) scale, which separates outliers.
    """
    probabilities = [i / resolution for i in range(1, resolution)]
    bin_exprs = []
    for name, quantiles in zip(
        names, df.approxQuantile(list(names), probabilities, 0.1 / resolution)
    ):
        bin_exprs.append(
            sum(
                (
                    (F.col(name) > edge).cast("bigint")
                    for edge in sorted(set(quantiles))
                ),
                F.lit(0),
            )
        )
        bin_exprs.append(F.floor(F.asinh(name) * resolution / 4))
    cells_df = checkpoint_to_shared_dir(
        df.groupBy(cluster, F.xxhash64(*bin_exprs).alias("cell")).agg(
            F.count("*").alias("n_rows"), *(F.avg(name).alias(name) for name in names)
        )
    )
    return (
        silhouette_scores(cells_df, ["cell"], names, cluster, copies="n_rows")
        .groupBy(cluster)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            weighted_mean("silhouette", "n_rows").alias("mean_silhouette"),
        )
    )
