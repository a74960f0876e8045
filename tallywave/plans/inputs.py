"""The study's input datasets, as lazy plans over raw or stored waves that scan only the requested columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywave.codebook import WAVE_COL, Codebook
from tallywave.functions.codes import composite_score, threshold_flag
from tallywave.operators.cleaning import (
    clean_wave,
    complete_cases,
    add_missing_indicators,
)
from tallywave.operators.joins import SPLIT_COL, mark_holdout, split_train_test
from tallywave.operators.pooling import (
    SAMPLE_WEIGHT,
    normalize_weights,
    pool_weights,
    union_waves,
)
from tallywave.runtime import checkpoint_to_shared_dir
from tallywave.sources.files import exists
from tallywave.sources.tables import read_table, read_waves
from tallywave.study import (
    BASE_CODEBOOK,
    DESIGN,
    FEATURE_SETS,
    FEATURES,
    HEALTH_BEHAVIORS,
    HIGH_SCORE_THRESHOLD,
    ID,
    LABEL,
    MODEL_CODEBOOK,
    SCORE,
)

_MISSING_INDICATOR_COLUMNS = ("has_health_plan", "cost_barrier")
_STUDY_SOURCE_COLUMNS = (
    ID,
    *DESIGN,
    *HEALTH_BEHAVIORS,
    *(name for name in FEATURES if name != WAVE_COL and not name.endswith("_missing")),
)


def load_pooled_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    codebook: Codebook = BASE_CODEBOOK,
) -> DataFrame:
    """Union all waves and return the survey year, the cleaned `columns`, the survey weight and pooled_weight."""
    waves = read_waves(spark, data_dir)
    return pool_weights(
        union_waves(waves, codebook, [*columns, DESIGN.weight]),
        DESIGN.weight,
        len(waves),
    )


def with_target(df: DataFrame) -> DataFrame:
    """Add the preventive health score and the label. Both are null if any of the four health behaviors is null."""
    return df.withColumn(SCORE, composite_score(HEALTH_BEHAVIORS)).withColumn(
        LABEL, threshold_flag(SCORE, HIGH_SCORE_THRESHOLD)
    )


def _with_study_columns(cleaned_df: DataFrame) -> DataFrame:
    return with_target(add_missing_indicators(cleaned_df, _MISSING_INDICATOR_COLUMNS))


def prepare_study_wave(raw_df: DataFrame, year: int) -> DataFrame:
    """Derive the features, health behaviors and target from one raw wave. Supports streaming DataFrames."""
    return _with_study_columns(
        clean_wave(raw_df, year, MODEL_CODEBOOK, _STUDY_SOURCE_COLUMNS)
    )


def load_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features, health behaviors, target and sample_weight for all respondents, labelled or not.

    Wave-specific questions are harmonised before the union, so no join is needed.
    """
    combined_df = union_waves(
        read_waves(spark, data_dir), MODEL_CODEBOOK, _STUDY_SOURCE_COLUMNS
    )
    return _with_study_columns(normalize_weights(combined_df, DESIGN.weight))


def model_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (*FEATURES, LABEL, SAMPLE_WEIGHT),
) -> DataFrame:
    """Return the labelled respondents with their saved train/test assignment and `columns`.

    `data_dir` is either the output of `shared_split` or a directory with the waves and the `holdout_ids` table.
    """
    if exists(spark, f"{data_dir}/rows/_SUCCESS"):
        return spark.read.parquet(f"{data_dir}/rows").select(ID, SPLIT_COL, *columns)
    labelled_df = complete_cases(load_study_rows(spark, data_dir), [LABEL]).select(
        ID, *columns
    )
    return mark_holdout(
        labelled_df, read_table(spark, data_dir, "holdout_ids"), ID
    ).select(ID, SPLIT_COL, *columns)


def select_features(
    df: DataFrame, feature_set: str, targets: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Select the ID, a feature set ('base', 'expanded', 'full', 'branch_1' or 'branch_2'), targets and weight."""
    return df.select(ID, *FEATURE_SETS[feature_set], *targets, SAMPLE_WEIGHT)


def load_train_test_split(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Load the saved training and test sets with `columns`, label and weight, checkpointed for iterative fitting."""
    return split_train_test(
        checkpoint_to_shared_dir(
            model_rows(spark, data_dir, [*columns, LABEL, SAMPLE_WEIGHT])
        )
    )
