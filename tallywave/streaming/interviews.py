"""Streaming queries over the incoming raw interviews of a single wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywave.functions.codes import interview_month
from tallywave.functions.weighted import weighted_mean
from tallywave.ml.ensemble import Ensemble, ensemble_probability
from tallywave.operators.cleaning import (
    apply_codebook,
    clean_wave,
    complete_cases,
    has_valid_design,
    add_missing_columns,
)
from tallywave.operators.joins import left_join_columns
from tallywave.operators.metrics import PREDICTION_COL, PROBABILITY_COL, LABEL_COL
from tallywave.plans.inputs import prepare_study_wave, with_target
from tallywave.plans.stored_trees import predicted_class
from tallywave.streaming.sinks import AppendOnlyTable, UpsertTable
from tallywave.study import (
    BMI,
    BASE_CODEBOOK,
    DESIGN,
    HEALTH_BEHAVIORS,
    ID,
    KEY_INDICATORS,
    LABEL,
    MODEL_CODEBOOK,
    STATE,
)

MONTH = "interview_month"


def start_cleaning(
    raw: DataFrame, year: int, folder: str, every: str | None = None
) -> StreamingQuery:
    """Clean, flag and append every interview to the analysis table. design_ok marks valid survey design values."""
    cleaned = add_missing_columns(clean_wave(raw, year, BASE_CODEBOOK), DESIGN)
    flagged = cleaned.withColumn("design_ok", has_valid_design(DESIGN))
    return AppendOnlyTable(raw.sparkSession, folder).start(flagged, every)


def start_scoring(
    raw: DataFrame, year: int, model: Ensemble, folder: str, every: str | None = None
) -> StreamingQuery:
    """Score every interview, labelled or not, with a tree ensemble and append the predictions."""
    predictions = (
        prepare_study_wave(raw, year)
        .select(
            ID,
            F.col(LABEL).alias(LABEL_COL),
            ensemble_probability(model).alias(PROBABILITY_COL),
        )
        .withColumn(PREDICTION_COL, predicted_class(PROBABILITY_COL))
    )
    return AppendOnlyTable(raw.sparkSession, folder).start(predictions, every)


def start_state_rates(
    raw: DataFrame, states: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the weighted rates of the key indicators for each state."""
    cleaned = apply_codebook(
        raw, BASE_CODEBOOK, [STATE, DESIGN.weight, *KEY_INDICATORS]
    )
    rates = (
        complete_cases(cleaned, [STATE, DESIGN.weight])
        .groupBy(STATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(DESIGN.weight).alias("weight_sum"),
            *(
                weighted_mean(indicator, DESIGN.weight).alias(indicator)
                for indicator in KEY_INDICATORS
            ),
        )
    )
    rates_with_names = left_join_columns(
        rates, states.select(STATE, "state_name"), STATE
    )
    return UpsertTable(raw.sparkSession, folder, [STATE]).start(rates_with_names, every)


def read_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `start_state_rates`."""
    return UpsertTable(spark, folder, [STATE]).read()


def start_monthly_quality(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert counts of invalid weights, missing design values, extreme BMI and missing labels by interview month."""
    cleaned = with_target(
        apply_codebook(raw, MODEL_CODEBOOK, ["idate", *DESIGN, BMI, *HEALTH_BEHAVIORS])
    )
    counts = cleaned.groupBy(
        interview_month(F.col("idate").cast("string")).alias(MONTH)
    ).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_if(F.col(DESIGN.weight) > 0)).alias("n_bad_weight"),
        F.count_if(
            F.col(DESIGN.stratum).isNull() | F.col(DESIGN.cluster).isNull()
        ).alias("n_bad_design"),
        F.count_if(~F.col(BMI).between(*BASE_CODEBOOK.ranges[BMI])).alias(
            "n_bmi_extreme"
        ),
        F.count_if(F.col(LABEL).isNull()).alias("n_unlabelled"),
    )
    return UpsertTable(raw.sparkSession, folder, [MONTH]).start(counts, every)


def current_monthly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `start_monthly_quality`."""
    return UpsertTable(spark, folder, [MONTH]).read()
