"""Tests for clustering, silhouette scores and PCA using synthetic clusters and reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tallywave.ml import clustering, silhouette
from tallywave.ml.projection import filter_finite_vectors, project_pca
from tallywave.plans import clusters
from tallywave.plans.inputs import load_pooled_rows
from tests.support import pairwise_silhouettes, rows, values


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def find_min_inertia(points, k, restarts):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(25):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def test_kmeans_recovers_known_clusters_and_numbers_them_by_min_key(spark):
    df = (
        spark.range(90)
        .selectExpr("id", "-100 * (id % 3) + sin(id) AS x", "7D AS flat")
        .repartition(4)
    )
    standardized = clustering.standardize(df, ["x", "flat"])
    clustered = clustering.kmeans(
        standardized, ["id"], ["z_x", "z_flat"], [2, 3], restarts=2
    )
    assert (
        clustered.where("n_clusters = 3 AND cluster_no = id % 3 AND z_flat = 0").count()
        == 90
    )
    pdf = clustered.toPandas()
    for k, n_points, inertia, score in clustering.cluster_quality(
        clustered, ["id"], ["z_x"]
    ).collect():
        assignments = pdf[pdf.n_clusters == k]
        expected_inertia = (
            (assignments.z_x - assignments.groupby("cluster_no").z_x.transform("mean"))
            ** 2
        ).sum()
        expected_score = pairwise_silhouettes(
            assignments[["z_x"]], assignments.cluster_no
        ).mean()
        assert (n_points, inertia, score) == pytest.approx(
            (90, expected_inertia, expected_score)
        )


@pytest.mark.parametrize("block_points", [2, 1000])
def test_silhouette_scores_match_reference_regardless_of_block_size(
    spark, monkeypatch, block_points
):
    monkeypatch.setattr(silhouette, "MAX_BLOCK_POINTS", block_points)
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(40, 2)), columns=["x", "y"]
    ).reset_index(names="id")
    pdf["c"] = ["alone", "twins", "twins", "same", "same", *"ab" * 10, *"a" * 15]
    pdf.loc[1:4, ["x", "y"]] = 9.0
    df = spark.createDataFrame(pdf)
    actual = values(
        silhouette.silhouette_scores(df, ["id"], ["x", "y"], "c").orderBy("id"),
        "silhouette",
    )
    assert (
        actual == pytest.approx(pairwise_silhouettes(pdf[["x", "y"]], pdf.c))
        and actual[:5] == [0] * 5
    )
    assert (
        values(
            silhouette.silhouette_scores(df.where("c = 'b'"), ["id"], ["x"], "c"),
            "silhouette",
        )
        == [None] * 10
    )


def test_approx_silhouette_is_robust_to_extreme_outliers(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(rng.lognormal(size=(3000, 3)), columns=list("xyz")).assign(
        c=[0, 0, 1] * 1000
    )
    pdf.x += 2 * pdf.c
    pdf.loc[0, ["x", "y", "z"]] = 5000.0
    standardized = clustering.standardize(spark.createDataFrame(pdf), list("xyz"))
    feature_columns = ["z_x", "z_y", "z_z"]
    points = standardized.toPandas()
    exact = (
        pd.Series(pairwise_silhouettes(points[feature_columns], points.c))
        .groupby(points.c)
        .mean()
    )
    actual = silhouette.approx_mean_silhouette(
        standardized, feature_columns, "c"
    ).orderBy("c")
    assert values(actual, "mean_silhouette") == pytest.approx(exact.tolist(), abs=0.015)


def test_approx_respondent_silhouette_is_close_to_exact(spark, small_dir):
    measures = ["physhlth", "menthlth", "_bmi5_scaled"]
    pdf = (
        load_pooled_rows(spark, small_dir, [*measures, "good_health"])
        .toPandas()[[*measures, "good_health"]]
        .dropna()
    )
    points = (pdf[measures] - pdf[measures].mean()) / pdf[measures].std(ddof=0)
    exact = (
        pdf.assign(score=pairwise_silhouettes(points, pdf.good_health))
        .groupby("good_health")
        .score
    )
    actual = (
        clusters.approx_respondent_silhouette(spark, small_dir)
        .orderBy("good_health")
        .toPandas()
    )
    assert list(actual.n_rows) == list(exact.size())
    assert list(actual.mean_silhouette) == pytest.approx(list(exact.mean()), abs=0.005)


@pytest.mark.parametrize(
    "job", [clusters.state_cluster_report, clusters.stratum_clusters]
)
def test_region_jobs_converge_to_three_near_optimal_clusters(spark, small_dir, job):
    pdf = job(spark, small_dir).toPandas()
    points = pdf[clusters.Z_SCORE_COLUMNS].to_numpy()
    distances = squared_distances(
        points, pdf.groupby("cluster_no")[clusters.Z_SCORE_COLUMNS].mean().to_numpy()
    )
    assert (
        list(distances.argmin(axis=1)) == list(pdf.cluster_no)
        and distances.shape[1] == 3
    )
    assert distances.min(axis=1).sum() <= 1.05 * find_min_inertia(
        points, 3, 5000 // len(points) + 10
    )
    np.testing.assert_allclose([points.mean(axis=0) + 1, points.std(axis=0)], 1)


def test_profiles_and_sweep_are_consistent_with_cluster_report(
    spark, rough_dir, tmp_path
):
    states = clusters.state_cluster_report(spark, rough_dir, str(tmp_path)).toPandas()
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 8
    names_by_cluster = states.state_name.fillna(states.state_fips.astype(str)).groupby(
        states.cluster_no
    )
    profiles = clusters.cluster_profiles(spark, rough_dir)
    assert profiles.count() == 24
    assert rows(
        profiles.select("cluster_no", "n_states", "member_names").distinct(),
        "cluster_no",
    ) == [
        (cluster_no, len(members), "; ".join(sorted(members)))
        for cluster_no, members in names_by_cluster
    ]
    points = states[clusters.Z_SCORE_COLUMNS].to_numpy()
    sweep = {
        row.n_clusters: row
        for row in clusters.cluster_sweep(spark, rough_dir).collect()
    }
    assert sweep[3].silhouette == pytest.approx(
        pairwise_silhouettes(points, states.cluster_no).mean()
    )
    assert all(
        sweep[k].inertia <= 1.15 * find_min_inertia(points, k, 100) for k in range(2, 7)
    )


def test_only_well_formed_vectors_are_projected(spark):
    invalid_vectors = [
        None,
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = spark.createDataFrame(
        enumerate([[10.0, 10.0], [13.0, 6.0], *invalid_vectors]),
        "id int, v array<float>",
    )
    actual = project_pca(filter_finite_vectors(df, "v", 2), "v", k=1)
    np.testing.assert_allclose(rows(actual), [(0, 2.5, 1), (1, -2.5, 1)])
    assert rows(project_pca(df.where("id = 0"), "v", k=1)) == [(0, 0, None)]
    assert rows(project_pca(df.where("id < 0"), "v", k=1)) == []


def test_pca_projection_matches_svd(spark, tiny_dir):
    vectors = np.stack(
        pd.read_parquet(f"{tiny_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    left_vectors, singular_values, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(component[np.abs(component).argmax()]) for component in components]
    actual = clusters.vector_projection(spark, tiny_dir).orderBy("vec_id").toPandas()
    np.testing.assert_allclose(
        actual[["pc_1", "pc_2"]],
        (left_vectors * singular_values * signs)[:, :2],
        atol=1e-9,
    )
    assert actual.ratio_2[0] == pytest.approx(
        singular_values[1] ** 2 / (singular_values**2).sum()
    )
