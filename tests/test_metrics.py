"""Tests for classification metrics against hand-computed examples and the pairwise definition of AUC."""

import numpy as np
import pandas as pd
import pytest

from tallywave.operators import metrics
from tallywave.plans import evaluation
from tests.support import pairwise_auc, rows


def make_predictions_df(spark, labels, probabilities):
    return spark.createDataFrame(
        zip(labels, probabilities), "y_true int, y_prob double"
    )


def test_metrics_match_hand_computed_example(spark):
    predictions = make_predictions_df(
        spark,
        [0, 0, 1, 0, 1, 1, 1, 0],
        [0.1, 0.4, 0.35, 0.8, 0.8, 0.9, None, float("nan")],
    )
    assert rows(metrics.evaluate(predictions))[0] == pytest.approx(
        (6, 3, 13 / 18, 34 / 45, 2 / 3, 0.21375, 2 / 3)
    )
    assert rows(
        metrics.roc_curve(predictions).select(
            "point_no", "threshold", "n_true_pos", "n_false_pos"
        ),
        "point_no",
    ) == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.8, 2, 1),
        (3, 0.4, 2, 2),
        (4, 0.35, 3, 2),
        (5, 0.1, 3, 3),
    ]


def test_auc_is_null_for_single_class(spark):
    predictions = make_predictions_df(spark, [0, 0], [0.1, 0.2])
    actual = metrics.evaluate(predictions).first()
    assert (actual.auc, actual.average_precision, actual.f1, actual.accuracy) == (
        None,
        None,
        0,
        1,
    )
    assert {
        row.recall_value
        for row in metrics.precision_recall_curve(predictions).collect()
    } == {None}
    assert rows(metrics.classification_report(predictions)) == [
        ("low", 2, 1, 1, 1),
        ("high", 0, 0, 0, 0),
        ("macro avg", 2, 0.5, 0.5, 0.5),
        ("weighted avg", 2, 1, 1, 1),
    ]


def test_calibration_bins_are_right_closed_and_decision_threshold_is_inclusive(spark):
    predictions = make_predictions_df(
        spark, [1] * 6, [0.0, 0.2, 0.5, 0.6, 0.6000000000000001, 1.0]
    )
    bins = metrics.calibration_curve(predictions).select("bin_no", "n_rows")
    assert rows(bins, "bin_no") == [(1, 2), (3, 2), (4, 1), (5, 1)]
    assert metrics.evaluate(predictions).first().accuracy == pytest.approx(4 / 6)


def test_weighted_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"y_prob": rng.random(900).round(2), "w": rng.exponential(size=900)}
    )
    pdf["y_true"] = (rng.random(900) < pdf.y_prob).astype(int)
    actual = metrics.evaluate(
        spark.createDataFrame(pdf).repartition(7), weight="w"
    ).first()
    assert actual.auc == pytest.approx(pairwise_auc(pdf.y_true, pdf.y_prob, pdf.w))


def test_approx_auc_bounds_hold_when_all_scores_fall_in_one_bin(spark):
    rng = np.random.default_rng(6)
    full_range_pdf = pd.DataFrame({"model": "spread", "y_prob": rng.random(2000)})
    full_range_pdf["y_true"] = (rng.random(2000) < full_range_pdf.y_prob).astype(int)
    narrow_range_pdf = full_range_pdf.assign(
        model="crowded", y_prob=0.5 + full_range_pdf.y_prob * 1e-6
    )
    pdf = pd.concat(
        [
            full_range_pdf,
            narrow_range_pdf,
            full_range_pdf.assign(model="one class", y_true=1),
        ]
    )
    actual = {
        row.model: row
        for row in metrics.approx_auc(spark.createDataFrame(pdf), ["model"]).collect()
    }
    exact = pairwise_auc(full_range_pdf.y_true, full_range_pdf.y_prob)
    for row in (actual["spread"], actual["crowded"]):
        assert (
            row.auc_low - 1e-12 <= exact <= row.auc_high + 1e-12
            and row.auc_high - row.auc_low <= 0.004
        )
    assert actual["one class"][1:] == (2000, 2000, None, None, None)


def test_approx_model_auc_bounds_contain_exact_auc(spark, small_dir):
    exact = {
        row.model_name: row
        for row in evaluation.compare_scored_models(spark, small_dir).collect()
    }
    for row in evaluation.approx_model_auc(spark, small_dir).collect():
        expected = exact.pop(row.model_name)
        assert (
            row.n_rows == expected.n_rows
            and row.auc_low - 1e-12 <= expected.auc <= row.auc_high + 1e-12
        )
    assert not exact
