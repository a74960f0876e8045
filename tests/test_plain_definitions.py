"""Compare descriptive jobs with pandas results on the raw files and with hand-calculated values.

These tests use neither the library's codebook nor its SQL queries, so they catch formulas that are wrong in both.
"""

import numpy as np
import pandas as pd
import pytest

from tallywave.codebook import Codebook, SurveyDesign, RecodeRule
from tallywave.operators import importance, quality, sampling, split_audit
from tallywave.operators.release import release_checks
from tallywave.plans import clusters, demographics, estimates, regional, relationships
from tallywave.plans import quality as audits
from tests.support import find_plan_nodes, rows

INDICATOR_SOURCE_COLUMNS = {
    "recent_checkup": "checkup1",
    "got_flushot": "flushot7",
    "has_exercise": "exerany2",
    "has_personal_doctor": "doctor",
    "good_health": "genhlth",
    "ever_smoked": "smoke100",
    "has_diabetes": "diabete4",
    "has_depression": "addepev3",
}
RELATED_INDICATORS = [
    "recent_checkup",
    "has_exercise",
    "good_health",
    "has_personal_doctor",
    "ever_smoked",
    "has_depression",
]


def mask_codes(answers, *codes):
    return answers.mask(answers.isin(codes))


def rate(pdf, column):
    valid_pdf = pdf.dropna(subset=[column, "w"])
    return (
        np.average(valid_pdf[column], weights=valid_pdf.w)
        if valid_pdf.w.sum()
        else np.nan
    )


def assert_rows(df, n_keys, expected):
    actual = {
        tuple(row[:n_keys]): [np.nan if cell is None else cell for cell in row[n_keys:]]
        for row in df.collect()
    }
    assert actual == {
        key: pytest.approx(list(cells), nan_ok=True) for key, cells in expected.items()
    }


@pytest.fixture(scope="module")
def raw(rough_dir):
    return {
        year: pd.read_parquet(f"{rough_dir}/wave_{year}.parquet")
        for year in range(2020, 2025)
    }


@pytest.fixture(scope="module")
def people(raw):
    pdf = (
        pd.concat(raw, names=["year", None])
        .reset_index("year")
        .reset_index(drop=True)
        .copy()
    )
    pdf = pdf.assign(
        w=pdf._llcpwt / 5, doctor=pdf.persdoc2.where(pdf.year == 2020, pdf.persdoc3)
    )
    for flag, source_col in INDICATOR_SOURCE_COLUMNS.items():
        answers = mask_codes(pdf[source_col], 7, 9)
        pdf[flag] = (
            answers.isin([1, 2, 3] if flag == "good_health" else [1])
            .astype(float)
            .where(answers.notna())
        )
    for days_col in ("physhlth", "menthlth"):
        pdf[days_col] = mask_codes(pdf[days_col], 77, 99).replace(88, 0)
    smoking = mask_codes(pdf._rfsmok3, 9)
    preventive_score = (
        pdf.recent_checkup + pdf.got_flushot + pdf.has_exercise + (smoking == 1)
    )
    group_cols = {
        name: mask_codes(pdf[name], 9, 14) for name in ("_educag", "_imprace")
    }
    return pdf.assign(
        score=preventive_score.where(smoking.notna()),
        genhlth=mask_codes(pdf.genhlth, 7, 9),
        **group_cols,
    )


@pytest.fixture(scope="module")
def described(people):
    answered = (
        mask_codes(people.employ1, 9, 77, 99).notna()
        & mask_codes(people.marital, 9, 77, 99).notna()
    )
    return people[
        answered & people._educag.notna() & mask_codes(people._ageg5yr, 14).notna()
    ]


def test_preventive_rate_by_education_matches_pandas(spark, rough_dir, people):
    groups = (
        people.dropna(subset=["score", "w"])
        .assign(high=lambda pdf: pdf.score >= 3)
        .groupby(["_educag"])
    )
    expected = {
        key: [len(group), group.w.sum(), rate(group, "high"), rate(group, "score")]
        for key, group in groups
    }
    assert_rows(estimates.preventive_rate_by_education(spark, rough_dir), 1, expected)


def test_state_summary_and_cluster_profiles_match_pandas(spark, rough_dir, people):
    states = people.dropna(subset="w").groupby("_state")
    rates = pd.DataFrame(
        {
            code: {flag: rate(group, flag) for flag in INDICATOR_SOURCE_COLUMNS}
            for code, group in states
        }
    ).T
    expected = {
        (code,): [states.size()[code], *row, row.count()]
        for code, row in rates.iterrows()
    }
    summary_df = regional.state_summary(spark, rough_dir)
    assert_rows(
        summary_df.drop("state_name", "state_abbr", "is_territory"), 1, expected
    )

    fips_by_name = {
        name or str(code): code
        for code, name in rows(summary_df["state_fips", "state_name"])
    }
    for profile in clusters.cluster_profiles(spark, rough_dir).collect():
        member_rates = rates.loc[
            [fips_by_name[name] for name in profile.member_names.split("; ")],
            profile.indicator_name,
        ]
        assert profile.mean_pct == round(100 * member_rates.mean(), 1)
        assert profile.overall_pct == pytest.approx(
            100 * rates.dropna()[profile.indicator_name].mean()
        )


def test_demographic_report_matches_pandas(spark, rough_dir, described):
    valid_pdf = described[(described.w > 0) & described._educag.isin([1, 2, 3, 4])]
    expected = {
        (flag, race): [
            len(group),
            *(rate(group[group._educag == level], flag) for level in (4, 3, 2, 1)),
        ]
        for flag in ("has_exercise", "recent_checkup", "got_flushot")
        for race, group in valid_pdf.dropna(subset=flag).groupby("_imprace")
    }
    assert_rows(demographics.demographic_report(spark, rough_dir), 2, expected)


def test_unweighted_means_by_education_and_employment_match_pandas(
    spark, rough_dir, described
):
    answer_codes = pd.read_parquet(f"{rough_dir}/codebook.parquet").query(
        "treatment == 'answer'"
    )
    labels = answer_codes.set_index(["var_name", "code_value"]).code_label
    group_keys = [
        described._educag.map(labels["_educag"]),
        described.employ1.map(labels["employ1"]).fillna("Missing"),
    ]
    expected_pdf = described.groupby(group_keys).has_exercise.agg(["size", "mean"])
    actual_df = demographics.exercise_means_by_education_employment(spark, rough_dir)
    assert_rows(actual_df.drop("education_no"), 2, dict(expected_pdf.iterrows()))


def test_weighting_effect_and_unhealthy_days_density_match_pandas(
    spark, rough_dir, people
):
    complete = people.dropna(
        subset=[*RELATED_INDICATORS, "physhlth", "menthlth", "_bmi5", "w"]
    )
    expected = {
        (flag,): [
            len(complete),
            100 * complete[flag].mean(),
            100 * rate(complete, flag),
        ]
        for flag in RELATED_INDICATORS
    }
    assert_rows(relationships.weighting_effect(spark, rough_dir), 1, expected)

    expected = {}
    for activity, days in complete.physhlth.groupby(
        complete.has_exercise.map({1: "Active", 0: "Inactive"})
    ):
        bandwidth = days.std() * len(days) ** -0.2
        for day in range(31):
            density = (
                np.exp(-(((day - days) / bandwidth) ** 2) / 2).mean()
                / bandwidth
                / np.sqrt(2 * np.pi)
            )
            expected[activity, day] = [
                len(days),
                *days.quantile([0.25, 0.5, 0.75]),
                bandwidth,
                density,
            ]
    assert_rows(relationships.unhealthy_days_density(spark, rough_dir), 2, expected)


def test_yearly_aggregates_match_pandas(spark, rough_dir, people):
    waves = people.groupby("year")
    expected = {
        (year, flag): [
            (wave[flag] == 1).sum(),
            (wave[flag] == 0).sum(),
            wave[flag].isna().sum(),
            rate(wave, flag),
        ]
        for year, wave in waves
        for flag in INDICATOR_SOURCE_COLUMNS
    }
    assert_rows(
        estimates.prevalence_by_wave(spark, rough_dir).where(
            f"flag_name IN {(*INDICATOR_SOURCE_COLUMNS,)}"
        ),
        2,
        expected,
    )
    expected = {
        (year,): [
            len(wave),
            wave._bmi5.count(),
            sum(wave._bmi5 < 1200),
            sum(wave._bmi5 > 8000),
            sum(wave._age80 == 80),
        ]
        for year, wave in waves
    }
    assert_rows(audits.range_audit(spark, rough_dir), 1, expected)
    availability_df = (
        audits.availability_by_wave(spark, rough_dir)
        .where("var_name = 'prev_health_high'")
        .drop("var_name")
    )
    assert_rows(
        availability_df,
        1,
        {
            (year,): [len(wave), wave.score.count(), wave.score.notna().mean()]
            for year, wave in waves
        },
    )
    counts = people.groupby(
        ["year", people.genhlth.map("{:.1f}".format).replace("nan", "null")]
    ).size()
    frequency_df = (
        audits.frequency_table(spark, rough_dir)
        .where("var_name = 'genhlth'")
        .drop("var_name", "code_label")
    )
    assert_rows(
        frequency_df,
        2,
        {key: [n, 100 * n / waves.size()[key[0]]] for key, n in counts.items()},
    )


def test_pooling_report_matches_pandas(spark, rough_dir, people):
    expected = {}
    for name, group in [*people.groupby("year"), ("pooled", people)]:
        weight_sum = group._llcpwt.sum()
        row_pct = 100 * len(group) / len(people)
        expected[(str(name),)] = [
            len(group),
            row_pct,
            weight_sum,
            weight_sum / 5,
            0.2,
            weight_sum / 5 if group is people else weight_sum,
        ]
    assert_rows(audits.pooling_report(spark, rough_dir), 1, expected)


def test_wave_inventory_matches_pandas(spark, rough_dir, raw):
    non_null_counts = pd.DataFrame({year: wave.count() for year, wave in raw.items()})
    expected = {
        (year, name): [
            name in wave,
            row.count(),
            bool(row.count() == 5),
            row[year],
            *wave.shape,
        ]
        for name, row in non_null_counts.iterrows()
        for year, wave in raw.items()
    }
    assert_rows(audits.wave_inventory(spark, rough_dir), 2, expected)


@pytest.mark.parametrize(
    ("failing", "to_wave", "to_pool"),
    [
        (None, {}, {}),
        ("rows_kept", {"keep": "id > 0", "w": "40D / 3"}, {}),
        ("design_valid", {"c": "nullif(c, 0)"}, {}),
        ("codes_left", {"answer": "IF(id = 1, 9, answer)"}, {}),
        ("population", {"w": "10.26D"}, {}),
        ("pool_ratio", {}, {"pooled_weight": "w * 0.99999"}),
        ("mean_weight", {}, {"sample_weight": "double(NULL)"}),
    ],
)
def test_each_defect_fails_only_the_matching_release_check(
    spark, failing, to_wave, to_pool
):
    def override_columns(df, overrides):
        return df.selectExpr(
            *(f"{overrides.get(name, name)} AS {name}" for name in df.columns)
        )

    codebook = Codebook(
        [RecodeRule(["answer"], to_null=[9])], design=SurveyDesign("w", "s", "c")
    )
    wave_df = spark.range(4).selectExpr(
        "id", "10D AS w", "1 AS s", "id AS c", "1D AS answer", "TRUE AS keep"
    )
    pooled_df = override_columns(
        wave_df.selectExpr("w", "w AS pooled_weight", "1D AS sample_weight"), to_pool
    )
    checks_df = release_checks(
        {2020: wave_df},
        {2020: override_columns(wave_df, to_wave).where("keep")},
        pooled_df,
        codebook,
        (39, 41),
    )
    outcomes = dict(rows(checks_df["check_name", "passed"]))
    assert len(outcomes) == 6 and outcomes == {
        name: name != failing for name in outcomes
    }


def test_audits_and_balanced_weights_match_hand_calculated_values(spark):
    data = [
        ("train", 0.0, None, 1, 2.0),
        ("train", 0.0, None, 0, 1.0),
        ("train", 3.0, 1.0, 0, 3.0),
    ]
    data += [("test", 7.0, 1.0, 0, 4.0), ("test", None, 1.0, 0, 5.0)]
    df = spark.createDataFrame(
        data, "split string, a double, b double, y int, w double"
    )
    assert rows(quality.rank_columns_by_nulls(quality.null_counts(df)), "rank_no") == [
        ("b", 1, 2, 40),
        ("a", 2, 1, 20),
    ]
    expected_levels = {
        ("a", 0): [1, 2, 0],
        ("a", 3): [2, 1, 0],
        ("a", 7): [np.nan, 0, 1],
    }
    assert_rows(split_audit.distinct_levels(df, ["a"]), 2, expected_levels)
    expected_audit = {
        ("train", "a"): [3, 0, 2, 2, 0, 3, 1, 2**0.5],
        ("test", "a"): [2, 1, 1, 0, 7, 7, 7, 0],
    }
    assert_rows(split_audit.feature_audit(df, ["a"]), 2, expected_audit)
    balanced_df = sampling.balanced_weights(df, "y", "w")[
        "w", "class_weight", "balanced_weight"
    ]
    assert_rows(
        balanced_df,
        1,
        {(w,): [5 / 8, w * 5 / 8] for w in (1, 3, 4, 5)} | {(2,): [5 / 2, 5]},
    )


def test_attribution_and_gain_importances_match_hand_calculated_values(spark):
    data = [
        ("x_1", "x", -3.0),
        ("x_1", "x", 1.0),
        ("x_2", "x", 0.5),
        ("z", "z", 2.25),
        ("z", "z", None),
    ]
    attributions_df = spark.createDataFrame(
        data, "feature string, parent_feature string, phi double"
    )
    attributions_df = attributions_df.selectExpr("'m' AS model_name", "*")
    expected = {
        ("m", "z"): [1, 2.25, 1],
        ("m", "x_1"): [2, 2, 2],
        ("m", "x_2"): [1, 0.5, 3],
    }
    assert_rows(importance.mean_abs_attribution(attributions_df), 2, expected)
    assert_rows(
        importance.attribution_by_parent(attributions_df),
        2,
        {("x", "m"): [2.5], ("z", "m"): [2.25]},
    )
    data = [
        ("m", "x", 1, 1.0),
        ("m", "x", 3, 5.0),
        ("m", "z", 5, 9.0),
        ("m", "", -1, 0.0),
    ]
    nodes_df = spark.createDataFrame(
        data, "model_name string, feature string, left_no long, gain double"
    )
    assert_rows(
        importance.gain_importance(nodes_df),
        2,
        {("m", "x"): [2, 3, 0.25, 2], ("m", "z"): [1, 9, 0.75, 1]},
    )


def test_design_errors_scan_each_wave_once_and_shuffle_by_cluster_once(spark, tiny_dir):
    errors_df = estimates.group_prevalence_errors(spark, tiny_dir)
    assert len(find_plan_nodes(errors_df, "Scan parquet")) == 5
    [cluster_exchange] = [
        exchange
        for exchange in find_plan_nodes(errors_df, "Exchange")
        if "_psu" in exchange
    ]
    assert "group_code" not in cluster_exchange
