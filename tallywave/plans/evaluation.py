"""Jobs that evaluate predictions and feature attributions from externally trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywave.operators import importance, metrics
from tallywave.operators.cleaning import filter_valid_weights
from tallywave.operators.importance import MODEL_COL
from tallywave.operators.pooling import SAMPLE_WEIGHT
from tallywave.sources.tables import read_table
from tallywave.study import STATE


def compare_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's unweighted AUC, average precision, F1, Brier score and accuracy."""
    return metrics.evaluate(
        read_table(spark, data_dir, "model_scores"), [MODEL_COL]
    ).drop("n_positive")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return metrics.roc_curve(read_table(spark, data_dir, "model_scores"), [MODEL_COL])


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold."""
    return metrics.precision_recall_curve(
        read_table(spark, data_dir, "model_scores"), [MODEL_COL]
    )


def weighted_metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey-weighted AUC, Brier score and accuracy per model and state."""
    scores = filter_valid_weights(
        read_table(spark, data_dir, "model_scores"), SAMPLE_WEIGHT, [STATE]
    )
    return metrics.evaluate(scores, [MODEL_COL, STATE], SAMPLE_WEIGHT).drop(
        "n_positive", "average_precision", "f1"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per class, with macro and support-weighted averages."""
    return metrics.classification_report(
        read_table(spark, data_dir, "model_scores"), [MODEL_COL]
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed rate in five equal-width bins."""
    return metrics.calibration_curve(
        read_table(spark, data_dir, "model_scores"), [MODEL_COL]
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC in a single pass, with guaranteed lower and upper bounds."""
    return metrics.approx_auc(read_table(spark, data_dir, "model_scores"), [MODEL_COL])


def mean_abs_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's encoded features by mean absolute attribution."""
    return importance.mean_abs_attribution(read_table(spark, data_dir, "attributions"))


def consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parent features within each model, then by their mean rank across models."""
    return importance.consensus_ranking(
        importance.attribution_by_parent(read_table(spark, data_dir, "attributions"))
    )
