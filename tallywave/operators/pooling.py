"""Union survey waves with schema drift and rescale their weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.codebook import Codebook
from tallywave.functions.codes import column
from tallywave.functions.sqltext import quote
from tallywave.operators.cleaning import apply_codebook, add_wave_column
from tallywave.runtime import map_concurrently, union_all

POOLED_WEIGHT = "pooled_weight"
SAMPLE_WEIGHT = "sample_weight"

Waves = Mapping[int, DataFrame]


def apply_per_wave(
    waves: Waves, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each wave under its own schema and union the results, tagged with their year."""
    spark = next(iter(waves.values())).sparkSession
    return union_all(
        map_concurrently(
            spark, lambda year: add_wave_column(transform(waves[year]), year), waves
        )
    )


def shared_columns(waves: Waves) -> list[str]:
    """Return the sorted names of the columns present in every wave."""
    return sorted(
        set.intersection(*(set(wave_df.columns) for wave_df in waves.values()))
    )


def union_waves(
    raw_waves: Waves, codebook: Codebook, columns: Sequence[str]
) -> DataFrame:
    """Clean and union the selected variables, with nulls where a wave didn't ask the question."""
    return apply_per_wave(
        raw_waves, lambda raw_df: apply_codebook(raw_df, codebook, columns)
    )


def find_missing_variables(
    raw_waves: Waves, codebook: Codebook, columns: Sequence[str]
) -> dict[int, list[str]]:
    """Return, for each wave, the requested variables that are neither present nor derivable."""
    available = {
        year: codebook.cleaned_sql(raw_df.schema) for year, raw_df in raw_waves.items()
    }
    return {
        year: [name for name in columns if name not in names]
        for year, names in available.items()
    }


def pool_weights(df: DataFrame, weight: str, n_waves: int) -> DataFrame:
    """Add pooled_weight, scaled so that all waves together represent one year's population."""
    return df.withColumn(POOLED_WEIGHT, column(weight) / n_waves)


def pool_waves(cleaned_waves: Waves, weight: str) -> DataFrame:
    """Union cleaned waves on their shared columns and add the pooled weight."""
    shared_cols = [quote(name) for name in shared_columns(cleaned_waves)]
    return pool_weights(
        apply_per_wave(cleaned_waves, lambda df: df.selectExpr(*shared_cols)),
        weight,
        len(cleaned_waves),
    )


def normalize_weights(df: DataFrame, weight: str) -> DataFrame:
    """Add sample_weight, the weight divided by its mean. The mean is a single-column scan, run only if it is used."""
    return df.withColumn(
        SAMPLE_WEIGHT,
        F.try_divide(column(weight), df.select(F.avg(column(weight))).scalar()),
    )


def build_modelling_table(
    analysis_df: DataFrame,
    codebook: Codebook,
    weight: str,
    mean_weight: float | None = None,
) -> DataFrame:
    """Add sample_weight to an analysis table and drop its admin, design and other weight columns.

    If `mean_weight` is not given, it is computed eagerly to avoid recomputing it for each per-year write.
    """
    if mean_weight is None:
        (mean_weight,) = analysis_df.select(F.avg(column(weight))).first()
    scaled_df = analysis_df.withColumn(
        SAMPLE_WEIGHT, F.try_divide(column(weight), F.lit(mean_weight).cast("double"))
    )
    return scaled_df.drop(*codebook.admin, *codebook.design, weight)
