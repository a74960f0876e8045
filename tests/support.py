"""Test helpers for comparing results, and naive reference implementations of the library's statistics."""

import contextlib
import io
import math
import re
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def rows(df, *order):
    """Collect the rows as tuples, optionally sorted by the given columns."""
    return [tuple(row) for row in (df.orderBy(*order) if order else df).collect()]


def values(df, column):
    """Collect a single column or expression as a list."""
    return [value for (value,) in df.select(column).collect()]


def find_plan_nodes(df, name):
    """Return the details of each physical plan node with the given name."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return [
        node
        for node in stdout.getvalue().split("\n\n")
        if re.match(rf"\s*\(\d+\) {name}\b", node)
    ]


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _to_sorted_pandas(table):
    pdf = table.to_pandas()
    sort_keys = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
    return pdf.loc[pdf.round(7).sort_values(sort_keys).index].reset_index(drop=True)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types, null counts and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-10
    )


def pairwise_auc(labels, scores, weights=None):
    labels = np.asarray(labels) == 1
    scores = np.asarray(scores)
    weights = np.ones(len(labels)) if weights is None else np.asarray(weights)
    concordance = (np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2
    return np.average(concordance, weights=np.outer(weights[labels], weights[~labels]))


def pairwise_silhouettes(points, clusters):
    points, clusters, scores = np.asarray(points, float), np.asarray(clusters), []
    cluster_masks = {cluster: clusters == cluster for cluster in set(clusters)}
    for point, own_cluster in zip(points, clusters):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        cluster_size = cluster_masks[own_cluster].sum()
        intra_dist = distances[cluster_masks[own_cluster]].sum() / max(
            cluster_size - 1, 1
        )
        inter_dist = min(
            distances[mask].mean()
            for cluster, mask in cluster_masks.items()
            if cluster != own_cluster
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if cluster_size > 1 and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def brute_force_shapley(value_fn, n_features):
    """Compute exact Shapley values by evaluating `value_fn` on every feature subset."""
    subsets = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    ]
    subset_values = {subset: value_fn(subset) for subset in subsets}
    return [
        sum(
            (subset_values[subset | {feature}] - subset_values[subset])
            / (n_features * math.comb(n_features - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in range(n_features)
    ]


def expected_tree_output(nodes, row, known_features, node_no=0):
    """Return a tree's expected output given only `known_features`. `nodes` is indexed by node_no."""
    node = nodes[node_no]
    if node["left_no"] == -1:
        return node["leaf_value"]
    if node["feature"] in known_features:
        value = row[node["feature"]]
        goes_left = node["null_left"] if pd.isna(value) else value <= node["threshold"]
        return expected_tree_output(
            nodes, row, known_features, node["left_no" if goes_left else "right_no"]
        )
    children = (node["left_no"], node["right_no"])
    return (
        sum(
            nodes[child]["cover"]
            * expected_tree_output(nodes, row, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def fit_reference_logit(x, y, w):
    """Fit a logit by iteratively reweighted least squares; return coefficients, standard errors and log-likelihood."""
    x, y, w = (np.asarray(array, float) for array in (x, y, w))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (w * p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(information, x.T @ (w * (y - p)))
    return (
        beta,
        np.sqrt(np.diag(np.linalg.inv(information))),
        w @ np.log(np.where(y == 1, p, 1 - p)),
    )
