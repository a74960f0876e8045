"""Sanity checks that cleaned and pooled data must pass before release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.codebook import Codebook
from tallywave.operators.cleaning import (
    count_recodes,
    has_valid_design,
    add_missing_columns,
)
from tallywave.operators.pooling import POOLED_WEIGHT, SAMPLE_WEIGHT, Waves
from tallywave.operators.quality import evaluate_checks
from tallywave.operators.reports import POOLED
from tallywave.runtime import union_all

TOLERANCE = 1e-6


def _run_wave_checks(
    raw_df: DataFrame,
    cleaned_df: DataFrame,
    codebook: Codebook,
    population_range: tuple[float, float],
) -> DataFrame:
    metrics_df = count_recodes(
        add_missing_columns(cleaned_df, codebook.design), codebook
    ).agg(
        F.count("*").alias("rows_kept"),
        F.count_if(~has_valid_design(codebook.design)).alias("design_valid"),
        F.expr("coalesce(sum(n_to_null + n_to_zero), 0) AS codes_left"),
        F.sum(codebook.design.weight).alias("population"),
    )
    conditions = {
        "rows_kept": F.col("rows_kept") == raw_df.select(F.count("*")).scalar(),
        "design_valid": F.col("design_valid") == 0,
        "codes_left": F.col("codes_left") == 0,
        "population": F.col("population").between(*population_range),
    }
    return evaluate_checks(metrics_df, conditions)


def _run_pool_checks(pooled_df: DataFrame, weight: str, n_waves: int) -> DataFrame:
    metrics_df = pooled_df.agg(
        F.try_divide(F.sum(POOLED_WEIGHT), F.sum(weight)).alias("pool_ratio"),
        F.avg(SAMPLE_WEIGHT).alias("mean_weight"),
    )
    conditions = {
        "pool_ratio": F.abs(F.col("pool_ratio") - 1 / n_waves) <= TOLERANCE,
        "mean_weight": F.abs(F.col("mean_weight") - 1) <= TOLERANCE,
    }
    return evaluate_checks(metrics_df, conditions)


def release_checks(
    raw_waves: Waves,
    cleaned_waves: Waves,
    pooled_df: DataFrame,
    codebook: Codebook,
    population_range: tuple[float, float],
) -> DataFrame:
    """Return four pass/fail rows per wave and two for `pooled_df`, which must include sample_weight.

    Each wave must preserve its row count, have a valid design and no values left to recode, and represent
    a population within `population_range`. The pooled weights must be rescaled and normalised.
    """
    checks = {
        str(year): _run_wave_checks(
            raw_waves[year], cleaned_waves[year], codebook, population_range
        )
        for year in raw_waves
    }
    checks[POOLED] = _run_pool_checks(pooled_df, codebook.design.weight, len(raw_waves))
    return union_all(
        df.select("check_name", F.lit(name).alias("wave_name"), "observed", "passed")
        for name, df in checks.items()
    )
