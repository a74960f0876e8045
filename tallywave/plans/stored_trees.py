"""Scoring and explainability jobs for the two tree ensembles stored in the tree_nodes table.

The ensembles use the 16 features without preprocessing; each split defines a default direction for nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.codes import threshold_flag
from tallywave.ml.ensemble import Ensemble, ensemble_probability, load_ensemble
from tallywave.ml.shapley import sampled_shapley, tree_shapley
from tallywave.operators.describe import modes
from tallywave.operators.importance import MODEL_COL, gain_importance
from tallywave.operators.joins import split_train_test
from tallywave.operators.metrics import CUTOFF, LABEL_COL
from tallywave.operators.ranking import COMPARISON_DECIMALS
from tallywave.plans.inputs import model_rows, load_study_rows
from tallywave.runtime import (
    checkpoint_to_shared_dir,
    map_concurrently,
    resolve_output_dir,
    run_concurrently,
    union_all,
)
from tallywave.sources.tables import read_table, write_table
from tallywave.study import FEATURES, ID, LABEL

STORED_MODELS = ("forest", "boosted")


def load_ensembles(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] = STORED_MODELS
) -> dict[str, Ensemble]:
    """Load ensembles from tree_nodes by their model_name."""
    nodes_df = read_table(spark, data_dir, "tree_nodes")

    def load_model(name: str) -> Ensemble:
        return load_ensemble(
            nodes_df.filter(F.col(MODEL_COL) == name),
            FEATURES,
            is_boosted=name == "boosted",
        )

    return dict(zip(model_names, map_concurrently(spark, load_model, model_names)))


def predicted_class(probability_col: str) -> Column:
    """Predict 1 at or above the cutoff, with a floating-point tolerance since leaf values can sum to it exactly."""
    return threshold_flag(probability_col, CUTOFF - 10**-COMPARISON_DECIMALS / 2)


def score_saved_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both ensembles' probabilities and predicted classes for all respondents, including unlabelled ones."""
    ensembles, study_df = run_concurrently(
        spark,
        lambda: load_ensembles(spark, data_dir),
        lambda: load_study_rows(spark, data_dir),
    )
    probability_exprs = (
        ensemble_probability(ensemble).alias(f"{name}_prob")
        for name, ensemble in ensembles.items()
    )
    predictions_df = study_df.select(
        ID, F.col(LABEL).alias(LABEL_COL), *probability_exprs
    ).withColumns(
        {f"{name}_pred": predicted_class(f"{name}_prob") for name in ensembles}
    )
    return write_table(
        predictions_df, f"{resolve_output_dir(spark, 'scores', out_dir)}/predictions"
    )


def tree_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ensemble's top 15 features by mean split gain."""
    return gain_importance(read_table(spark, data_dir, "tree_nodes"))


def tree_shapley_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write exact Shapley values of the forest probability and the boosted log-odds for each holdout respondent."""
    ensembles, test_df = run_concurrently(
        spark,
        lambda: load_ensembles(spark, data_dir),
        lambda: checkpoint_to_shared_dir(
            split_train_test(model_rows(spark, data_dir, FEATURES))[1]
        ),
    )
    attributions_df = union_all(
        tree_shapley(test_df, ID, ensemble).select(
            ID, F.lit(name).alias(MODEL_COL), "feature", "phi", "base_value"
        )
        for name, ensemble in ensembles.items()
    )
    return write_table(
        attributions_df, f"{resolve_output_dir(spark, 'shapley', out_dir)}/attributions"
    )


def approx_shapley_any_model(
    spark: SparkSession, data_dir: str, n_sets: int = 50
) -> DataFrame:
    """Estimate model-agnostic Shapley values of the boosted probability for each holdout respondent.

    The background is a single row containing the mode of each feature in the training set.
    """
    train_df, test_df = split_train_test(
        checkpoint_to_shared_dir(model_rows(spark, data_dir, FEATURES))
    )
    ensembles, feature_modes = run_concurrently(
        spark,
        lambda: load_ensembles(spark, data_dir, ["boosted"]),
        lambda: dict(modes(train_df, FEATURES).collect()),
    )
    background = np.array([[feature_modes.get(name, np.nan) for name in FEATURES]])
    return sampled_shapley(
        test_df,
        ID,
        FEATURES,
        ensembles["boosted"].probability,
        background,
        n_sets=n_sets,
    )
