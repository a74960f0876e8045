"""Tests for logistic regression against closed-form solutions and a single-machine reference fit."""

import math

import numpy as np
import pandas as pd
import pytest
from tallywave.ml.encoding import FeatureEncoder, OneHotEncoder
from tallywave.plans import relationships
from tallywave.plans.features import dummy_design
from tallywave.plans.inputs import load_pooled_rows
from tests.support import fit_reference_logit, rows, values

SATURATED_MODEL_ROWS = [
    (0, 0, 1.4),
    (0, 0, 0.4),
    (0, 1, 0.6),
    (1, 0, 0.3),
    (1, 1, 2.2),
    (1, 1, 1.1),
]


def table(spark, data):
    return spark.createDataFrame(data, "x int, y int, w double")


def test_good_health_regression_matches_reference_fit(spark, rough_dir, tmp_path):
    pdf = (
        load_pooled_rows(
            spark, rough_dir, [*relationships.FLAGS, *relationships.MEASURES]
        )
        .toPandas()
        .dropna()
    )
    pdf = pdf[pdf.pooled_weight > 0].assign(intercept=1)
    terms = ["intercept", *relationships.PREDICTORS]
    coefficients, std_errors, _ = fit_reference_logit(
        pdf[terms], pdf.good_health, pdf.pooled_weight
    )
    actual = (
        relationships.health_relationship_report(spark, rough_dir, str(tmp_path))
        .toPandas()
        .set_index("term")
    )
    np.testing.assert_allclose(actual.coefficient[terms], coefficients, rtol=1e-8)
    np.testing.assert_allclose(
        actual.ci_high[terms] - coefficients, 1.959964 * std_errors, rtol=1e-6
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 5
