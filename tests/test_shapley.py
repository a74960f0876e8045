"""Compare Shapley values with a brute-force calculation over all feature subsets."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from tallywave.plans import stored_trees
from tallywave.plans.inputs import model_rows
from tallywave.study import FEATURES
from tests.support import brute_force_shapley

FEATURE_NAMES = ["a", "b", "c", "d", "unused"]


def random_tree(rng, depth, node_no=0, cover=1000.0):
    """Build a random tree keyed by node number, with numbering gaps, repeated features and unreachable branches."""
    node = {"node_no": node_no, "cover": cover, "null_left": bool(rng.integers(2))}
    node |= {"threshold": float(rng.integers(3)), "leaf_value": rng.normal()}
    if depth == 0 or (node_no and rng.random() < 0.15):
        return {node_no: node | {"feature": "", "left_no": -1, "right_no": -1}}
    left_no = 2 * node_no + 1
    right_no = 2 * node_no + 2
    left_fraction = rng.uniform(0.02, 0.98)
    nodes = {
        node_no: node
        | {
            "feature": FEATURE_NAMES[rng.integers(4)],
            "left_no": left_no,
            "right_no": right_no,
        }
    }
    nodes |= random_tree(rng, depth - 1, left_no, cover * left_fraction)
    return nodes | random_tree(rng, depth - 1, right_no, cover * (1 - left_fraction))


def pivot_attributions(attributions, key_col, feature_names):
    return attributions.pivot(index=key_col, columns="feature", values="phi")[
        list(feature_names)
    ]


def test_tree_shapley_values_and_base_value_sum_to_model_scores(spark, rough_dir):
    shap_pdf = stored_trees.tree_shapley_values(spark, rough_dir).toPandas()
    assert (
        len(shap_pdf)
        == 2 * 16 * model_rows(spark, rough_dir).where("split = 'test'").count()
    )
    raw_scores = (
        (shap_pdf.phi + shap_pdf.base_value / 16)
        .groupby([shap_pdf.respondent_id, shap_pdf.model_name])
        .sum()
        .unstack()
    )
    scores = (
        stored_trees.score_saved_trees(spark, rough_dir)
        .toPandas()
        .set_index("respondent_id")
        .loc[raw_scores.index]
    )
    np.testing.assert_allclose(raw_scores.forest, scores.forest_prob, atol=1e-8)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-raw_scores.boosted)), scores.boosted_prob, atol=1e-8
    )


def test_approx_shapley_values_are_close_to_exact(spark, rough_dir):
    respondents = model_rows(spark, rough_dir).toPandas().set_index("respondent_id")
    baseline = (
        respondents.loc[respondents.split == "train", list(FEATURES)]
        .mode()
        .iloc[0]
        .to_numpy(float)
    )
    predict = stored_trees.load_ensembles(spark, rough_dir)["boosted"].probability
    shap_pdf = pivot_attributions(
        stored_trees.approx_shapley_any_model(spark, rough_dir).toPandas(),
        "respondent_id",
        FEATURES,
    )
    assert len(shap_pdf) == (respondents.split == "test").sum()
    total_error = total_magnitude = 0
    for respondent_id, estimate in shap_pdf.sample(20, random_state=1).iterrows():
        row = respondents.loc[respondent_id, list(FEATURES)].to_numpy(float)
        diff_indices = np.flatnonzero(row != baseline)
        masks = np.zeros((2 ** len(diff_indices), 16), bool)
        masks[:, diff_indices] = list(product([False, True], repeat=len(diff_indices)))
        coalitions = (
            frozenset(np.flatnonzero(mask[diff_indices]).tolist()) for mask in masks
        )
        exact = brute_force_shapley(
            dict(zip(coalitions, predict(np.where(masks, row, baseline)))).get,
            len(diff_indices),
        )
        assert not estimate[row == baseline].any()
        total_error = total_error + np.abs(estimate.iloc[diff_indices] - exact).sum()
        total_magnitude = total_magnitude + np.abs(exact).sum()
    assert total_error < 0.1 * total_magnitude
