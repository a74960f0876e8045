"""Jobs for regional k-means clustering, silhouette analysis and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.ml.clustering import (
    CLUSTER_COL,
    cluster_members,
    cluster_profile,
    cluster_quality,
    kmeans,
    standardize,
)
from tallywave.ml.projection import filter_finite_vectors, project_pca
from tallywave.ml.silhouette import approx_mean_silhouette, silhouette_scores
from tallywave.operators.cleaning import complete_cases
from tallywave.plans import regional
from tallywave.plans.inputs import load_pooled_rows
from tallywave.runtime import checkpoint_to_shared_dir, resolve_output_dir
from tallywave.sources.tables import read_table, write_tables
from tallywave.study import BMI, DESIGN, INDICATORS, STATE

N_CLUSTERS = 3
CANDIDATE_CLUSTER_COUNTS = (2, 3, 4, 5, 6)

AREA_KEYS = [STATE, DESIGN.stratum]
Z_SCORE_COLUMNS = [f"z_{name}" for name in INDICATORS]


def _standardize_profiles(profiles: DataFrame) -> DataFrame:
    """Drop profiles with a missing indicator rate and add z-scores computed over the remaining profiles."""
    return standardize(complete_cases(profiles, INDICATORS), INDICATORS)


def _cluster_states(profiles: DataFrame, cluster_counts: Sequence[int]) -> DataFrame:
    return kmeans(
        _standardize_profiles(profiles), [STATE], Z_SCORE_COLUMNS, cluster_counts
    )


def _evaluate_clusterings(clusterings: DataFrame) -> DataFrame:
    quality = cluster_quality(clusterings, [STATE], Z_SCORE_COLUMNS).filter(
        "n_clusters < n_points"
    )
    return quality.selectExpr(
        "n_clusters", "int(n_points) AS n_states", "inertia", "silhouette"
    )


def _describe_clusters(states: DataFrame) -> DataFrame:
    members = cluster_members(
        states, F.coalesce("state_name", F.col(STATE).cast("string"))
    )
    return (
        cluster_profile(states, INDICATORS)
        .join(members, CLUSTER_COL)
        .selectExpr(
            CLUSTER_COL,
            "indicator_name",
            "int(n_members) AS n_states",
            "member_names",
            "mean_pct",
            "overall_pct",
        )
    )


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster state health profiles for k = 2 to 6, and return inertia and silhouette scores to help choose k."""
    return _evaluate_clusterings(
        _cluster_states(
            checkpoint_to_shared_dir(
                regional.build_health_profiles(spark, data_dir, [STATE])
            ),
            CANDIDATE_CLUSTER_COUNTS,
        )
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes, members and mean indicator values of the three state clusters."""
    return _describe_clusters(
        _cluster_states(
            checkpoint_to_shared_dir(regional.state_summary(spark, data_dir)),
            [N_CLUSTERS],
        )
    )


def state_cluster_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all regional analysis tables and return each state's z-scores and cluster assignment."""
    summary = checkpoint_to_shared_dir(regional.state_summary(spark, data_dir))
    clusterings = _cluster_states(summary, CANDIDATE_CLUSTER_COUNTS)
    selected_clustering = clusterings.filter(F.col("n_clusters") == N_CLUSTERS)
    tables = {
        "state_clusters": selected_clustering.select(
            STATE, "state_name", *Z_SCORE_COLUMNS, CLUSTER_COL
        ),
        "cluster_sweep": partial(_evaluate_clusterings, clusterings),
        "cluster_profiles": partial(_describe_clusters, selected_clustering),
        "state_summary": summary,
        "state_summary_without_territories": regional.exclude_territories(summary),
        "state_top_bottom": partial(regional.rank_states, summary),
        "health_plan_by_state_wave": partial(
            regional.health_plan_by_state_wave, spark, data_dir
        ),
        "cost_barrier_by_state": partial(
            regional.cost_barrier_by_state, spark, data_dir
        ),
    }
    return write_tables(spark, tables, resolve_output_dir(spark, "regions", out_dir))[
        "state_clusters"
    ]


def stratum_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sampling strata to three clusters by health profile, a finer-grained version of the state clustering."""
    strata = _standardize_profiles(
        checkpoint_to_shared_dir(
            regional.build_health_profiles(spark, data_dir, AREA_KEYS)
        )
    )
    return kmeans(strata, AREA_KEYS, Z_SCORE_COLUMNS, [N_CLUSTERS]).select(
        *AREA_KEYS, *Z_SCORE_COLUMNS, CLUSTER_COL
    )


def stratum_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of stratum health profiles per state, using state as the cluster label."""
    strata = _standardize_profiles(
        checkpoint_to_shared_dir(
            regional.build_health_profiles(spark, data_dir, AREA_KEYS)
        )
    )
    scores = silhouette_scores(strata, AREA_KEYS, Z_SCORE_COLUMNS, STATE)
    return scores.groupBy(STATE).agg(
        F.count("*").alias("n_areas"), F.avg("silhouette").alias("mean_silhouette")
    )


def approx_respondent_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the mean respondent silhouette on unhealthy days and BMI, using self-rated health as the label."""
    features = ["physhlth", "menthlth", BMI]
    df = complete_cases(
        load_pooled_rows(spark, data_dir, [*features, "good_health"]).select(
            *features, "good_health"
        )
    )
    return approx_mean_silhouette(
        standardize(df, features), [f"z_{name}" for name in features], "good_health"
    )


def vector_projection(
    spark: SparkSession, data_dir: str, length: int = 64
) -> DataFrame:
    """Project the valid vectors in the embeddings table onto their first two principal components."""
    vectors = filter_finite_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", length
    )
    return project_pca(vectors.select("vec_id", "embedding"), "embedding")
