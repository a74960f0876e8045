"""Jobs that clean raw waves, pool them, and build the study table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL, Codebook
from tallywave.functions.codes import count_non_null
from tallywave.operators.cleaning import count_recodes, add_missing_columns
from tallywave.operators.pooling import (
    POOLED_WEIGHT,
    SAMPLE_WEIGHT,
    find_missing_variables,
    union_waves,
)
from tallywave.operators.quality import value_counts
from tallywave.plans.inputs import load_study_rows
from tallywave.plans.wave_store import POOL, WaveStore, raise_failures
from tallywave.runtime import (
    map_concurrently,
    resolve_output_dir,
    create_small_dataframe,
    union_all,
)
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
    ID,
    LABEL,
    RENAMED_QUESTIONS,
    SCORE,
    STATE,
)

log = logging.getLogger(__name__)

# One representative column per type of cleaning rule, returned by jobs that clean every column.
_RULE_EXAMPLES = (
    "genhlth",
    "physhlth",
    "children",
    "employ1",
    "weight2",
    "_rfsmok3",
    "_educag",
)


def _build_cleaned_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, years: Sequence[int] | None
) -> WaveStore:
    store = WaveStore(spark, resolve_output_dir(spark, "waves", out_dir))
    store.run(
        partial(read_wave, spark, data_dir), years or list_wave_years(spark, data_dir)
    )
    return store


def _build_pooled_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, years: Sequence[int] | None
) -> WaveStore:
    """Clean and pool the waves. Raise if any wave fails, even if its output from an earlier run could be pooled."""
    store = WaveStore(spark, resolve_output_dir(spark, "waves", out_dir))
    raise_failures(
        store.run(
            partial(read_wave, spark, data_dir),
            years or list_wave_years(spark, data_dir),
            pool=True,
        )
    )
    return store


def clean_waves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean and store each wave, and return selected answers, flags and the weight for every stored respondent.

    A failed wave is reported in the log and the run summary and does not stop the other waves.
    """
    store = _build_cleaned_store(spark, data_dir, out_dir, years)
    results = store.summary()
    written_years = [
        result["step"] for result in results if result["status"] == "written"
    ]
    if not written_years:
        raise RuntimeError(
            f"No wave could be cleaned: {[result['error'] for result in results]}"
        )

    def read_cleaned_wave(year: str) -> DataFrame:
        wave_df = add_missing_columns(
            store.table(year, "modelling"), BASE_CODEBOOK.flags, "int"
        )
        return add_missing_columns(wave_df, [*_RULE_EXAMPLES, BMI]).selectExpr(
            ID,
            WAVE_COL,
            STATE,
            *_RULE_EXAMPLES,
            BMI,
            *BASE_CODEBOOK.flags,
            f"{SAMPLE_WEIGHT} AS wave_sample_weight",
        )

    return union_all(map_concurrently(spark, read_cleaned_wave, written_years))


def cleaning_run_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and store each wave, and return the run summary: status, table shapes, recode counts and warnings."""
    rows = []
    for result in _build_cleaned_store(spark, data_dir, out_dir, None).summary():
        shapes = [result.get(name, {}) for name in ("raw", "analysis", "modelling")]
        rows.append(
            (
                int(result["step"]),
                result["status"],
                *(shape.get("rows") for shape in shapes[:2]),
                *(shape.get("columns") for shape in shapes),
                result.get("n_recoded"),
                "; ".join(result.get("warnings", [result.get("error")])),
            )
        )
    schema = (
        f"{WAVE_COL} int, status string, raw_rows bigint, stored_rows bigint, raw_columns int, analysis_columns int, "
        "modelling_columns int, n_recoded bigint, remarks string"
    )
    return create_small_dataframe(spark, rows, schema)


def pool_waves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean, pool and store the waves, and return each respondent's weights from the two pooled tables.

    `n_filled` counts a respondent's non-null values across the raw columns retained after pooling.
    """
    store = _build_pooled_store(spark, data_dir, out_dir, years)
    analysis_df = store.table(POOL, "analysis")
    modelling_df = store.table(POOL, "modelling")
    derived_cols = {
        WAVE_COL,
        POOLED_WEIGHT,
        *(variable.name for variable in BASE_CODEBOOK.derived),
    }
    non_null_count = count_non_null(
        [name for name in analysis_df.columns if name not in derived_cols]
    )
    # Use a sort-merge join: both sides grow with the data, but column pruning can make one look broadcastable.
    return (
        analysis_df.select(ID, POOLED_WEIGHT, non_null_count.alias("n_filled"))
        .join(modelling_df.hint("merge"), ID)
        .select(
            ID,
            WAVE_COL,
            STATE,
            POOLED_WEIGHT,
            SAMPLE_WEIGHT,
            "has_personal_doctor",
            "good_health",
            "n_filled",
        )
    )


def add_new_wave(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pool all but the latest wave, add the latest twice, and return row counts and weight sums per stage and year.

    Adding a wave is idempotent: an existing year is overwritten, so the 'added' and 'rerun' stages are equal.
    """
    *earlier_years, latest_year = list_wave_years(spark, data_dir)
    store = _build_pooled_store(spark, data_dir, out_dir, earlier_years)

    def summarize_weights(stage: str) -> DataFrame:
        analysis_by_wave = store.table(POOL, "analysis").groupBy(WAVE_COL)
        modelling_by_wave = store.table(POOL, "modelling").groupBy(WAVE_COL)
        return (
            analysis_by_wave.agg(
                F.count("*").alias("n_rows"),
                F.sum(POOLED_WEIGHT).alias("pooled_weight_sum"),
            )
            .join(
                modelling_by_wave.agg(F.sum(SAMPLE_WEIGHT).alias("sample_weight_sum")),
                WAVE_COL,
            )
            .select(F.lit(stage).alias("stage"), "*")
        )

    summaries = [summarize_weights("before")]
    for stage in ("added", "rerun"):
        store.add_wave(latest_year, read_wave(spark, data_dir, latest_year))
        summaries.append(summarize_weights(stage))
    return union_all(summaries)


def recode_by_codebook(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "genhlth",
        "physhlth",
        "children",
        "employ1",
        "height3",
        "_bmi5cat",
        "income3",
    ),
) -> DataFrame:
    """Recode the waves using only the codebook table, and return `columns` with per-row recode counts."""
    codebook = Codebook.from_table(read_table(spark, data_dir, "codebook"))
    output_cols = [*columns, "n_to_null", "n_to_zero"]
    waves_with_counts = {
        year: count_recodes(raw_df, codebook)
        for year, raw_df in read_waves(spark, data_dir).items()
    }
    return union_waves(waves_with_counts, codebook, [ID, *output_cols]).select(
        ID, WAVE_COL, *output_cols
    )


def stack_renamed_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union renamed or rotated questions across waves under canonical names, logging any missing from a wave."""
    waves = read_waves(spark, data_dir)
    codebook = BASE_CODEBOOK.extended(derived=RENAMED_QUESTIONS)
    names = [question.name for question in RENAMED_QUESTIONS]
    for year, missing in find_missing_variables(waves, codebook, names).items():
        if missing:
            log.warning("Wave %s didn't ask: %s", year, ", ".join(missing))
    return union_waves(waves, codebook, [ID, *names]).select(ID, WAVE_COL, *names)


def build_model_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the study table and the income, score and label distributions, and return the derived columns."""
    out_dir = resolve_output_dir(spark, "study", out_dir)
    study_df = write_table(load_study_rows(spark, data_dir), f"{out_dir}/study")
    write_table(
        value_counts(study_df, ["income_group", SCORE, LABEL]),
        f"{out_dir}/distributions",
    )
    harmonised_cols = [
        "income_group",
        "has_health_plan",
        "has_health_plan_missing",
        "cost_barrier",
        "cost_barrier_missing",
    ]
    return study_df.select(
        ID, WAVE_COL, *harmonised_cols, "non_smoker", SCORE, LABEL, SAMPLE_WEIGHT
    )
