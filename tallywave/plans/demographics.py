"""Demographic analysis of exercise, checkups and flu shots by race, education, age, sex and employment.

Only respondents with non-null education, employment, marital status and age band are included.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.functions.codes import count_non_null, map_labels
from tallywave.operators.cleaning import complete_cases, filter_valid_weights
from tallywave.operators.describe import melt
from tallywave.operators.estimates import (
    answer_shares,
    group_means,
    group_shares,
    weighted_crosstab,
)
from tallywave.operators.pooling import POOLED_WEIGHT
from tallywave.operators.quality import value_counts
from tallywave.operators.ranking import rank_rows
from tallywave.plans.inputs import load_pooled_rows
from tallywave.runtime import cached, resolve_output_dir
from tallywave.sources.tables import read_table, write_tables
from tallywave.study import BASE_CODEBOOK, EMPLOYMENT_GROUPS, REFUSAL_RULES

REQUIRED_COLUMNS = ("employ1", "_educag", "marital", "_ageg5yr")
OUTCOMES = ("has_exercise", "recent_checkup", "got_flushot")
EDUCATION_COLUMNS = {
    "graduated_college": 4,
    "attended_college": 3,
    "graduated_high_school": 2,
    "less_than_high_school": 1,
}


def _load_all_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [*REQUIRED_COLUMNS, "_age_g", "_sex", "_imprace", *OUTCOMES]
    return load_pooled_rows(
        spark, data_dir, columns, BASE_CODEBOOK.extended(rules=REFUSAL_RULES)
    ).select(*columns, POOLED_WEIGHT)


def _load_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cases(_load_all_respondents(spark, data_dir), REQUIRED_COLUMNS)


def _compute_attrition(everyone: DataFrame) -> DataFrame:
    return (
        value_counts(
            everyone.withColumn(
                "is_kept", count_non_null(REQUIRED_COLUMNS) == len(REQUIRED_COLUMNS)
            ),
            REQUIRED_COLUMNS,
            ["is_kept"],
        )
        .groupBy("var_name", "code_value")
        .agg(
            F.sum("n_rows").alias("n_before"),
            F.expr("sum(IF(is_kept, n_rows, 0)) AS n_after"),
        )
    )


def _compute_answer_shares(rows: DataFrame) -> DataFrame:
    answers = rows.selectExpr(
        "stack(2, 'checkup_by_age', _age_g, recent_checkup, 'flushot_by_sex', _sex, got_flushot)"
        " AS (breakdown, group_code, answer)"
    )
    return answer_shares(
        answers, ["breakdown", "group_code"], "answer", {"no": 0, "yes": 1}
    )


def _compute_checkup_shares(rows: DataFrame) -> DataFrame:
    return group_shares(rows, ["_age_g", "_sex"], "recent_checkup", POOLED_WEIGHT)


def _rank_employment_by_exercise(rows: DataFrame) -> DataFrame:
    labelled_df = rows.withColumn(
        "employment", map_labels("employ1", EMPLOYMENT_GROUPS, "Missing")
    )
    shares = group_shares(labelled_df, ["employment"], "has_exercise", POOLED_WEIGHT)
    shares = shares.selectExpr("employment", "n_rows", "share_of_all AS active_share")
    return rank_rows(shares, "active_share", "employment", ascending=True)


def _compute_exercise_means(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    def get_labels(variable: str, label_col: str) -> DataFrame:
        answers = codebook.filter(
            (F.col("var_name") == variable) & (F.col("treatment") == "answer")
        )
        return answers.select(
            F.col("code_value").alias(variable), F.col("code_label").alias(label_col)
        )

    education_labels = get_labels("_educag", "education")
    education_order = education_labels.groupBy("education").agg(
        F.row_number()
        .over(Window.orderBy(F.max("_educag").desc()))
        .alias("education_no")
    )
    labelled_df = rows.join(education_labels, "_educag").join(
        get_labels("employ1", "employment"), "employ1", "left"
    )
    group_cols = ["education", "employment"]
    means = group_means(
        labelled_df.fillna({"employment": "Missing"}),
        group_cols,
        "has_exercise",
        "exercise_mean",
    )
    return means.join(education_order, "education").select(
        *group_cols, "education_no", "n_rows", "exercise_mean"
    )


def _rates_by_race_and_education(rows: DataFrame) -> DataFrame:
    valid_df = filter_valid_weights(rows, POOLED_WEIGHT)
    answers = melt(
        valid_df, ["_imprace", "_educag", POOLED_WEIGHT], OUTCOMES, "outcome", "answer"
    )
    return weighted_crosstab(
        answers,
        ["outcome", "_imprace"],
        "_educag",
        EDUCATION_COLUMNS,
        "answer",
        POOLED_WEIGHT,
    )


def demographic_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the four required columns before and after dropping incomplete rows."""
    return _compute_attrition(_load_all_respondents(spark, data_dir))


def answer_shares_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted answer shares for checkups by age and flu shots by sex."""
    return _compute_answer_shares(_load_complete_cases(spark, data_dir))


def checkup_share_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent checkup rates by age and sex: unweighted, and weighted over non-null answers and all rows."""
    return _compute_checkup_shares(_load_complete_cases(spark, data_dir))


def exercise_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employment groups by ascending exercise rate, including non-responders in the denominator."""
    return _rank_employment_by_exercise(_load_complete_cases(spark, data_dir))


def exercise_means_by_education_employment(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute unweighted exercise rates by codebook education and employment label; highest education ranks first."""
    return _compute_exercise_means(
        _load_complete_cases(spark, data_dir), read_table(spark, data_dir, "codebook")
    )


def demographic_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all demographic tables from a single scan, and return the weighted rates by race and education."""
    with cached(_load_all_respondents(spark, data_dir)) as respondents_df:
        complete_df = complete_cases(respondents_df, REQUIRED_COLUMNS)
        tables = {
            "rates_by_race_education": partial(
                _rates_by_race_and_education, complete_df
            ),
            "attrition": partial(_compute_attrition, respondents_df),
            "answer_shares": partial(_compute_answer_shares, complete_df),
            "checkups_by_age_sex": partial(_compute_checkup_shares, complete_df),
            "exercise_by_employment": partial(
                _rank_employment_by_exercise, complete_df
            ),
            "exercise_by_education_employment": partial(
                _compute_exercise_means,
                complete_df,
                read_table(spark, data_dir, "codebook"),
            ),
        }
        return write_tables(
            spark, tables, resolve_output_dir(spark, "demographics", out_dir)
        )["rates_by_race_education"]
