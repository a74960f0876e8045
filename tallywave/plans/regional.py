"""Weighted health rates by state: summary tables for the maps, rankings and distribution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL
from tallywave.functions.codes import count_non_null
from tallywave.operators.cleaning import complete_cases, exclude_values
from tallywave.operators.describe import describe_columns
from tallywave.operators.estimates import weighted_crosstab, weighted_rates
from tallywave.operators.joins import left_join_columns
from tallywave.operators.pooling import POOLED_WEIGHT, union_waves
from tallywave.operators.ranking import top_bottom
from tallywave.plans.inputs import load_pooled_rows
from tallywave.sources.tables import read_table, read_waves
from tallywave.study import BASE_CODEBOOK, DESIGN, INDICATORS, KEY_INDICATORS, STATE


def build_health_profiles(
    spark: SparkSession, data_dir: str, group_cols: list[str]
) -> DataFrame:
    """Compute n_rows and the weighted rate of each indicator across all years, grouped by `group_cols`."""
    pooled_df = complete_cases(
        load_pooled_rows(spark, data_dir, [*group_cols, *INDICATORS]), [POOLED_WEIGHT]
    )
    return weighted_rates(pooled_df, group_cols, INDICATORS, POOLED_WEIGHT)


def exclude_territories(df: DataFrame) -> DataFrame:
    """Filter out territories. State codes with no match in the states lookup table are kept."""
    return exclude_values(df, "is_territory", [True]).drop("is_territory")


def rank_states(summary: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom `k` states for each key indicator, ignoring rows with a null state_name."""
    return top_bottom(
        summary.filter(F.col("state_name").isNotNull()),
        [STATE, "state_name"],
        KEY_INDICATORS,
        k,
    )


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's name, abbreviation and eight weighted rates, excluding nulls per indicator."""
    summary_df = left_join_columns(
        build_health_profiles(spark, data_dir, [STATE]),
        read_table(spark, data_dir, "states"),
        STATE,
    )
    return summary_df.withColumn("n_indicators", count_non_null(INDICATORS))


def state_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five states for each key indicator."""
    return rank_states(state_summary(spark, data_dir))


def state_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each indicator across states, weighting all states equally."""
    stats_df = describe_columns(
        build_health_profiles(spark, data_dir, [STATE]), INDICATORS
    ).drop("n_rows")
    return stats_df.withColumnsRenamed(
        {"var_name": "indicator_name", "n_values": "n_states"}
    )


def _rates_by_state_and_wave(
    spark: SparkSession, data_dir: str, flag: str, year_by_column: dict[str, int]
) -> DataFrame:
    """Compute state rates of a wave-specific flag using single-year weights, pivoted to one column per year."""
    waves_df = union_waves(
        read_waves(spark, data_dir, list(year_by_column.values())),
        BASE_CODEBOOK,
        [STATE, flag, DESIGN.weight],
    )
    rates_df = weighted_crosstab(
        waves_df, [STATE], WAVE_COL, year_by_column, flag, DESIGN.weight
    )
    return left_join_columns(rates_df, read_table(spark, data_dir, "states"), STATE)


def health_plan_by_state_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's health plan rate for 2020 and 2024, the two waves that include the flag."""
    year_by_column = {f"has_health_plan_{year}": year for year in (2020, 2024)}
    return _rates_by_state_and_wave(
        spark, data_dir, "has_health_plan", year_by_column
    ).drop("is_territory", "n_rows")


def cost_barrier_by_state(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the share of adults who skipped care due to cost in `year`, by state, excluding territories."""
    return exclude_territories(
        _rates_by_state_and_wave(
            spark, data_dir, "cost_barrier", {"cost_barrier_rate": year}
        )
    )
