"""Relationships analysis: associations of exercise, BMI, checkups and smoking with good health.

Only complete cases are used: respondents with non-null values for all six flags, all three measures and the weight.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.codes import map_labels
from tallywave.functions.weighted import weighted_mean
from tallywave.ml.logit import WeightedLogit
from tallywave.operators import estimates
from tallywave.operators.cleaning import complete_cases
from tallywave.operators.describe import group_density
from tallywave.operators.pooling import POOLED_WEIGHT
from tallywave.plans.inputs import load_pooled_rows
from tallywave.runtime import cached, resolve_output_dir
from tallywave.sources.tables import write_tables
from tallywave.study import BMI

FLAGS = (
    "recent_checkup",
    "has_exercise",
    "good_health",
    "has_personal_doctor",
    "ever_smoked",
    "has_depression",
)
MEASURES = ("physhlth", "menthlth", BMI)
CORRELATION_COLUMNS = (*MEASURES, "has_personal_doctor", "recent_checkup")
PREDICTORS = ("has_exercise", BMI, "recent_checkup", "ever_smoked")


def _load_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cases(
        load_pooled_rows(spark, data_dir, [*FLAGS, *MEASURES]).select(
            *FLAGS, *MEASURES, POOLED_WEIGHT
        )
    )


def _with_activity(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "activity", map_labels("has_exercise", {1: "Active"}, "Inactive")
    )


def _estimate_unhealthy_days_density(rows: DataFrame) -> DataFrame:
    density_df = group_density(
        _with_activity(rows), ["activity"], "physhlth", range(31)
    )
    return density_df.withColumnRenamed("grid_point", "grid_day")


def _compute_good_health_rates(rows: DataFrame) -> DataFrame:
    return (
        _with_activity(rows)
        .withColumn(
            "depression",
            map_labels("has_depression", {1: "Diagnosed"}, "Not Diagnosed"),
        )
        .groupingSets(
            [["activity", "depression"], ["activity"]], "activity", "depression"
        )
        .agg(
            F.count("*").alias("n_rows"),
            (100 * weighted_mean("good_health", POOLED_WEIGHT)).alias(
                "good_health_pct"
            ),
        )
        .fillna({"depression": "All"})
    )


def _fit_good_health_regression(rows: DataFrame) -> DataFrame:
    model = WeightedLogit(PREDICTORS, "good_health", POOLED_WEIGHT).fit(rows)
    return model.coefficients(rows.sparkSession, with_dropped=True).drop("direction")


def weighting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flag's unweighted and weighted rates, as percentages."""
    return estimates.weighting_effect(
        _load_complete_cases(spark, data_dir), FLAGS, POOLED_WEIGHT
    )


def unhealthy_days_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and a kernel density estimate of physically unhealthy days for active and inactive adults."""
    return _estimate_unhealthy_days_density(_load_complete_cases(spark, data_dir))


def weighted_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted covariance and correlation matrix of unhealthy days, BMI and access to care."""
    return estimates.weighted_correlations(
        _load_complete_cases(spark, data_dir), CORRELATION_COLUMNS, POOLED_WEIGHT
    )


def good_health_by_depression_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted percentage in good health by activity, overall ('All') and by depression diagnosis."""
    return _compute_good_health_rates(_load_complete_cases(spark, data_dir))


def health_relationship_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all analysis tables from a single scan and return the logistic regression coefficients for good health.

    Pooled weights are treated as frequency weights, so the standard errors correspond to a census of all adults.
    """
    with cached(_load_complete_cases(spark, data_dir)) as complete_df:
        table_builders = {
            "regression": partial(_fit_good_health_regression, complete_df),
            "weighting_effect": partial(
                estimates.weighting_effect, complete_df, FLAGS, POOLED_WEIGHT
            ),
            "unhealthy_days": partial(_estimate_unhealthy_days_density, complete_df),
            "correlations": partial(
                estimates.weighted_correlations,
                complete_df,
                CORRELATION_COLUMNS,
                POOLED_WEIGHT,
            ),
            "good_health": partial(_compute_good_health_rates, complete_df),
        }
        return write_tables(
            spark, table_builders, resolve_output_dir(spark, "relationships", out_dir)
        )["regression"]
