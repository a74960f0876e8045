"""Test the quality classifier on synthetic text, and its components against their mathematical definitions."""

import random

import numpy as np
import pytest

from tallywave.llm.quality import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from tallywave.runtime import checkpoint_to_shared_dir, create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_words,
)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def test_document_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, [(0, None), (1, "Go on, go 1$\ngo on, go 1$")])
    null_row, example_row = document_statistics(docs_df).orderBy("doc_id").collect()
    assert null_row[1:] == (0,) * len(STATISTICS)
    char_ratios = [1 / 25, 2 / 25, 2 / 25, 2 / 25, 1 / 25]
    assert example_row[1:] == pytest.approx(
        [*char_ratios, np.log(9), np.log1p(18 / 8), 1, 3 / 8, 5 / 8, 2 / 6, 1 / 2]
    )


def test_learns_nonlinear_boundary_and_ridge_weights_match_closed_form(spark):
    rng = random.Random(0)
    lengths = [
        rng.randint(*rng.choice([(2, 8), (40, 90), (600, 900)])) for _ in range(400)
    ]
    rows = [
        (doc_id, " ".join(generate_words(rng, length, 10**6)))
        for doc_id, length in enumerate(lengths)
    ]
    y_true = np.array([40 <= length <= 90 for length in lengths], int)
    stats_df = checkpoint_to_shared_dir(
        document_statistics(documents(spark, rows + EDGE_CASE_ROWS))
    )
    labels = list(enumerate(y_true[:300].tolist()))
    model = fit_quality_model(
        stats_df,
        make_labels_df(spark, [*labels, labels[0], (None, 1), (301, None), (777, 0)]),
    )
    scores_df = model.score(stats_df)
    held_out = scores_df.filter("doc_id BETWEEN 300 AND 399").collect()
    assert (
        np.mean([(score >= 0.5) == y_true[doc_id] for doc_id, score in held_out])
        >= 0.97
    )
    assert collect_row_counts(
        scores_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_row_counts(stats_df, "doc_id")
    features = model.features(
        np.array(sorted(stats_df.filter("doc_id BETWEEN 0 AND 299").collect()))[:, 1:]
    )
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        features.T @ y_true[:300],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-7)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(-5, 1), (9006, 1)], 1.0), ([(-5, 0), (-5, 1)], 0.5)],
)
def test_insufficient_labels_produce_constant_score(spark, labels, expected):
    stats_df = document_statistics(documents(spark, EDGE_CASE_ROWS))
    assert set(
        collect_row_counts(
            fit_quality_model(stats_df, make_labels_df(spark, labels)).score(stats_df),
            "score",
        )
    ) == {(expected,)}


def test_empty_input_produces_no_scores(spark):
    stats_df = document_statistics(documents(spark, []))
    assert (
        fit_quality_model(stats_df, make_labels_df(spark, [(1, 1)]))
        .score(stats_df)
        .collect()
        == []
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 20_000))
    )(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    knots, rates = fit_isotonic_curve(
        np.arange(5.0), np.array([0.0, 0.6, 0.7, 0.1, 1.0]), np.array([1, 1, 1, 2, 1])
    )
    assert (knots.tolist(), rates.tolist()) == (
        [0, 2.25, 4],
        pytest.approx([0, 0.375, 1]),
    )
