"""National estimates: the primary outcome rate, yearly trends, and rates with design-based standard errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.weighted import weighted_mean
from tallywave.operators.cleaning import apply_codebook, complete_cases
from tallywave.operators.design_errors import survey_means
from tallywave.operators.estimates import summarize_flags
from tallywave.operators.pooling import POOLED_WEIGHT, apply_per_wave
from tallywave.plans.inputs import load_pooled_rows, with_target
from tallywave.sources.tables import read_waves
from tallywave.study import (
    BASE_FEATURES,
    BASE_CODEBOOK,
    DESIGN,
    HEALTH_BEHAVIORS,
    LABEL,
    MODEL_CODEBOOK,
    SCORE,
    STATE,
)

KEY_OUTCOMES = ("recent_checkup", "got_flushot", "has_exercise", "ever_smoked")
POOLED_DESIGN = DESIGN._replace(weight=POOLED_WEIGHT)


def preventive_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted share of adults reporting at least three of four preventive behaviors, by education."""
    df = with_target(
        load_pooled_rows(
            spark, data_dir, ["_educag", *HEALTH_BEHAVIORS], MODEL_CODEBOOK
        )
    )
    return (
        complete_cases(df, ["_educag", SCORE, POOLED_WEIGHT])
        .groupBy("_educag")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(POOLED_WEIGHT).alias("weight_sum"),
            weighted_mean(LABEL, POOLED_WEIGHT).alias("high_rate"),
            weighted_mean(SCORE, POOLED_WEIGHT).alias("mean_score"),
        )
    )


def prevalence_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and weighted prevalence for every health flag in each wave that includes it."""

    def summarize_wave(raw_df: DataFrame) -> DataFrame:
        flags = [
            flag
            for flag in BASE_CODEBOOK.flags
            if flag in BASE_CODEBOOK.cleaned_sql(raw_df.schema)
        ]
        return summarize_flags(
            apply_codebook(raw_df, BASE_CODEBOOK, [*flags, DESIGN.weight]),
            flags,
            DESIGN.weight,
        )

    return apply_per_wave(read_waves(spark, data_dir), summarize_wave)


def state_prevalence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate state rates of the four key outcomes with design-based standard errors, flagging small samples."""
    df = load_pooled_rows(
        spark, data_dir, [STATE, DESIGN.stratum, DESIGN.cluster, *KEY_OUTCOMES]
    )
    estimates = survey_means(df, [STATE], KEY_OUTCOMES, POOLED_DESIGN)
    return estimates.select(
        F.col("group_code").cast("bigint").alias(STATE), *estimates.columns[2:]
    )


def group_prevalence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate preventive behavior rates by demographic and income group with design-based standard errors."""
    df = load_pooled_rows(
        spark,
        data_dir,
        [*BASE_FEATURES, DESIGN.stratum, DESIGN.cluster, *HEALTH_BEHAVIORS],
        MODEL_CODEBOOK,
    )
    return survey_means(
        with_target(df), BASE_FEATURES, [*HEALTH_BEHAVIORS, LABEL], POOLED_DESIGN
    )
