"""Data quality jobs for the waves: schema drift, survey design, weights, missing values and release readiness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL, Codebook
from tallywave.operators import quality, release, reports
from tallywave.operators.cleaning import apply_codebook, clean_wave, add_wave_column
from tallywave.operators.describe import describe_columns, log_histogram
from tallywave.operators.pooling import (
    POOLED_WEIGHT,
    normalize_weights,
    apply_per_wave,
    pool_waves,
    shared_columns,
)
from tallywave.operators.reports import (
    POOLED,
    TOP_MISSING_PER_WAVE,
    TOP_MISSING_POOLED,
    duplicate_for_pooled_group,
)
from tallywave.plans.inputs import load_pooled_rows, prepare_study_wave
from tallywave.runtime import map_concurrently, resolve_output_dir, union_all
from tallywave.sources.tables import (
    read_table,
    read_wave,
    read_waves,
    list_wave_years,
    write_table,
)
from tallywave.study import (
    BMI,
    BASE_CODEBOOK,
    DESIGN,
    FEATURES,
    LABEL,
    POPULATION_RANGE,
)

MEASURES = ("physhlth", "menthlth", "poorhlth", "children", "_age80", BMI)

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def wave_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's presence and completeness per wave, and whether it can be pooled."""
    return quality.wave_inventory(read_waves(spark, data_dir))


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the codebook table would recode, per wave and variable, with each wave's totals."""
    codebook = Codebook.from_table(read_table(spark, data_dir, "codebook"))
    recode_counts = apply_per_wave(
        read_waves(spark, data_dir),
        lambda raw_df: quality.recode_audit(raw_df, codebook),
    )
    wave_window = Window.partitionBy(WAVE_COL)
    return recode_counts.withColumns(
        {
            "wave_hits": F.sum(F.col("n_to_null") + F.col("n_to_zero")).over(
                wave_window
            ),
            "wave_variables": F.count("*").over(wave_window).cast("int"),
        }
    )


def design_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each wave's weight, stratum and cluster columns are present and valid."""
    return apply_per_wave(
        read_waves(spark, data_dir), lambda raw_df: quality.design_check(raw_df, DESIGN)
    )


def weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each wave's survey weights, including spread and skewness."""
    return apply_per_wave(
        read_waves(spark, data_dir),
        lambda raw_df: quality.weight_profile(
            apply_codebook(raw_df, BASE_CODEBOOK, [DESIGN.weight]), DESIGN.weight
        ),
    )


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range BMI values and top-coded ages per wave."""

    def audit_wave(raw_df: DataFrame) -> DataFrame:
        cleaned_df = apply_codebook(
            raw_df, BASE_CODEBOOK, [*BASE_CODEBOOK.ranges, *BASE_CODEBOOK.top_codes]
        )
        return quality.range_audit(
            cleaned_df, BASE_CODEBOOK.ranges, BASE_CODEBOOK.top_codes
        )

    counts = apply_per_wave(read_waves(spark, data_dir), audit_wave)
    return counts.toDF(
        WAVE_COL, "n_rows", "n_bmi", "n_bmi_low", "n_bmi_high", "n_age_top_coded"
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned columns with the most nulls, per wave and pooled, scanning each wave once."""
    cleaned_waves = {
        year: apply_codebook(raw_df, BASE_CODEBOOK)
        for year, raw_df in read_waves(spark, data_dir).items()
    }
    is_pooled = F.col("wave_name") == POOLED
    # Reuse the survey weight's null count for the pooled weight, since both are null on exactly the same rows.
    weight_names = F.when(
        is_pooled & (F.col("column_name") == DESIGN.weight),
        F.lit([DESIGN.weight, POOLED_WEIGHT]),
    )
    counts = (
        duplicate_for_pooled_group(apply_per_wave(cleaned_waves, quality.null_counts))
        .filter(~is_pooled | F.col("column_name").isin(shared_columns(cleaned_waves)))
        .withColumn(
            "column_name", F.explode(weight_names.otherwise(F.array("column_name")))
        )
        .groupBy("wave_name", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"))
    )
    max_rank = F.when(is_pooled, TOP_MISSING_POOLED).otherwise(TOP_MISSING_PER_WAVE)
    return quality.rank_columns_by_nulls(counts, ["wave_name"]).filter(
        F.col("rank_no") <= max_rank
    )


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled value counts of the key variables in each wave."""
    pooled_df = load_pooled_rows(spark, data_dir, BASE_CODEBOOK.key_variables)
    return quality.frequency_table(
        pooled_df,
        BASE_CODEBOOK.key_variables,
        read_table(spark, data_dir, "codebook"),
        [WAVE_COL],
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each wave's quality report and return the overview, weight, missing, distribution and flags sections."""
    out_dir = resolve_output_dir(spark, "quality", out_dir)

    def write_wave_report(year: int) -> DataFrame:
        raw_df = read_wave(spark, data_dir, year)
        sections = reports.wave_report(
            apply_codebook(raw_df, BASE_CODEBOOK), raw_df.columns, BASE_CODEBOOK
        )
        return add_wave_column(
            write_table(sections, f"{out_dir}/{WAVE_COL}={year}"), year
        )

    return union_all(
        map_concurrently(spark, write_wave_report, list_wave_years(spark, data_dir))
    ).filter(F.col("section") != "weight_shape")


def pooled_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pooled report: row counts and weight sums per wave, columns with the most nulls, and shared columns."""
    cleaned_waves = {
        year: apply_codebook(raw_df, BASE_CODEBOOK)
        for year, raw_df in read_waves(spark, data_dir).items()
    }
    return reports.pool_report(
        pool_waves(cleaned_waves, DESIGN.weight), list(cleaned_waves), DESIGN.weight
    )


def availability_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each model feature and the label, per wave."""
    waves = read_waves(spark, data_dir)
    features_by_year = {
        year: prepare_study_wave(raw_df, year).select(*FEATURES, LABEL)
        for year, raw_df in waves.items()
    }
    return apply_per_wave(features_by_year, quality.availability)


def pooling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sample size with the population represented, per wave and pooled."""
    return reports.pooling_report(
        load_pooled_rows(spark, data_dir, []),
        list_wave_years(spark, data_dir),
        DESIGN.weight,
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the pooled numeric measures and the pooled weight."""
    return describe_columns(
        load_pooled_rows(spark, data_dir, MEASURES), [*MEASURES, POOLED_WEIGHT]
    ).drop("n_rows")


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log-scale histogram of the positive pooled weights, with ten bins per power of ten."""
    return log_histogram(load_pooled_rows(spark, data_dir, []), POOLED_WEIGHT)


def release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and pool the waves, then run the release checks. Failures are returned as rows rather than raised."""
    waves = read_waves(spark, data_dir)
    cleaned_waves = {
        year: clean_wave(raw_df, year, BASE_CODEBOOK) for year, raw_df in waves.items()
    }
    pooled_df = normalize_weights(load_pooled_rows(spark, data_dir, []), POOLED_WEIGHT)
    return release.release_checks(
        waves, cleaned_waves, pooled_df, BASE_CODEBOOK, POPULATION_RANGE
    )


def approx_weight_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate survey weight percentiles per wave and pooled, with a rank error of about n / `accuracy`."""
    weights = (
        load_pooled_rows(spark, data_dir, [])
        .filter(F.col(DESIGN.weight).isNotNull())
        .select(WAVE_COL, DESIGN.weight)
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        duplicate_for_pooled_group(weights)
        .groupBy("wave_name")
        .agg(
            F.count("*").alias("n_weights"),
            F.lit(list(percentiles)).alias("percent_point"),
            F.percentile_approx(DESIGN.weight, probabilities, accuracy).alias(
                "weight_value"
            ),
        )
    )
    exploded_df = quantiles_df.select(
        "wave_name",
        "n_weights",
        F.inline(F.arrays_zip("percent_point", "weight_value")),
    )
    return exploded_df.select("wave_name", "percent_point", "n_weights", "weight_value")


def approx_design_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stratum and cluster counts per wave, merging the HyperLogLog sketches for pooled counts."""
    stratum = F.col(DESIGN.stratum)
    cluster = F.col(DESIGN.cluster)
    hashed_keys = {
        "n_strata": F.when(stratum.isNotNull(), F.xxhash64(stratum)),
        "n_cluster_numbers": F.when(cluster.isNotNull(), F.xxhash64(cluster)),
        "n_clusters": F.when(
            stratum.isNotNull() & cluster.isNotNull(), F.xxhash64(stratum, cluster)
        ),
    }
    pooled_df = load_pooled_rows(spark, data_dir, [DESIGN.stratum, DESIGN.cluster])
    sketches = (
        F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in hashed_keys.items()
    )
    wave_sketches = pooled_df.groupBy(WAVE_COL).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    wave_sketches = reports.pad_missing_waves(
        wave_sketches, list_wave_years(spark, data_dir)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashed_keys
    )
    return (
        duplicate_for_pooled_group(wave_sketches)
        .groupBy("wave_name")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
