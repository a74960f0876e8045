"""Compare estimates, summaries and audits with hand-calculated values and reference formulas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywave.codebook import SurveyDesign
from tallywave.functions import weighted
from tallywave.operators import (
    describe,
    estimates,
    importance,
    quality,
    ranking,
    reports,
    split_audit,
)
from tallywave.operators.cumulative import cumulative_by_value
from tallywave.operators.design_errors import survey_means
from tallywave.plans import quality as audits
from tallywave.plans.inputs import load_pooled_rows
from tests.support import rows, values

NAN = float("nan")
DESIGN = SurveyDesign("w", "stratum", "cluster")


def test_weighted_mean_and_share_of_all_use_different_denominators(spark):
    base_rows = [("a", 1, 1.0), ("a", 0, 3.0), ("a", None, 4.0), ("a", 1, None)]
    df = spark.createDataFrame(
        [*base_rows, ("b", 1, 2.0), ("b", 0, -2.0), ("c", None, 1.0)],
        "g string, x int, w double",
    )
    shares_df = df.groupBy("g").agg(
        weighted.weighted_mean("x", "w"), weighted.weighted_share_of_all("x", "w")
    )
    assert rows(shares_df, "g") == [
        ("a", 0.25, 0.125),
        ("b", None, None),
        ("c", None, 0.0),
    ]


def test_skewness_is_bias_adjusted(spark):
    groups = {"skewed": [1, 2, 3, 10], "constant": [0.1] * 3, "short": [1, 2]}
    df = spark.createDataFrame(
        [(g, float(x)) for g, xs in groups.items() for x in xs], "g string, x double"
    )
    actual = dict(rows(df.groupBy("g").agg(weighted.adjusted_skewness("x"))))
    assert actual == {"skewed": pytest.approx(1.763633), "constant": 0, "short": None}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.sampled_from([0.0, 1.0, 30.0]), st.floats(-1e6, 1e6)),
        min_size=1,
        max_size=120,
    )
)
def test_quantiles_are_exact(spark, numbers):
    df = spark.createDataFrame([(x,) for x in [*numbers, None, NAN]], "x double")
    probabilities = {"low": 0.0, "a": 0.13, "b": 0.5, "c": 0.75, "high": 1.0}
    actual = describe.exact_quantiles(df, [], "x", probabilities).first()
    assert list(actual) == pytest.approx(
        np.quantile(numbers, list(probabilities.values())), abs=1e-6
    )


def test_running_totals_handle_skew_and_null_group_key(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id % 2, 1) AS g", "IF(id % 3 = 0, 5D, double(id % 997)) AS x"
    )
    totals_pdf = (
        cumulative_by_value(df, ["g"], "x", {"n": F.count("*")}, descending=True)
        .toPandas()
        .fillna(-1)
    )
    totals_pdf = totals_pdf.sort_values("x", ascending=False)
    assert (totals_pdf.groupby("g").n.cumsum() == totals_pdf.cum_n).all()
    assert set(totals_pdf.g) == {0, -1} and set(totals_pdf.total_n) == {15_000}


def test_single_group_with_narrow_value_range_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(40_000).selectExpr("'only' AS g", "0.5D + id * 1e-12 AS x")
    totals_df = cumulative_by_value(df, ["g"], "x", {"n": F.count("*")})
    partition_ids = (
        totals_df.select("cum_n", F.spark_partition_id().alias("task")).toPandas().task
    )
    assert (
        partition_ids.nunique() == 8
        and partition_ids.value_counts(normalize=True).max() < 0.25
    )


def test_describe_includes_all_null_column(spark):
    df = spark.createDataFrame([(4.0, None)], "one double, none double")
    assert rows(describe.describe_columns(df, df.columns), "var_name") == [
        ("none", 1, 0, *[None] * 7),
        ("one", 1, 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0),
    ]


def test_density_is_null_for_constant_group(spark):
    df = spark.createDataFrame(
        [("a", 3.0), ("a", 3.0), ("b", 1.0)], "g string, x double"
    )
    density_df = describe.group_density(df, ["g"], "x", [0]).select(
        "g", "bandwidth", "density"
    )
    assert rows(density_df, "g") == [("a", 0.0, None), ("b", None, None)]


def test_modes_and_histogram_edges(spark):
    df = spark.createDataFrame(
        [(x,) for x in (100.0, 100.0, 0.5, 0.5, 0.0, -1.0, None)], "x double"
    )
    assert rows(describe.modes(df, ["x"])) == [("x", 0.5)]
    assert rows(
        describe.log_histogram(df, "x").select("bin_no", "row_share"), "bin_no"
    ) == [(-4, 0.5), (20, 0.5)]


def test_correlations_are_numerically_stable_and_use_frequency_weights(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"a": 1e9 + rng.normal(size=50), "flat": 0.1, "w": rng.integers(1, 5, 50)}
    )
    pdf["b"] = pdf.a - 1e9 + rng.normal(size=50)
    actual = estimates.weighted_correlations(
        spark.createDataFrame(pdf), ["a", "b", "flat"], "w"
    ).collect()
    actual = {(row.x_name, row.y_name): row.correlation for row in actual}
    repeated_pdf = pdf.loc[pdf.index.repeat(pdf.w)]
    assert (
        actual["a", "b"]
        == actual["b", "a"]
        == pytest.approx(np.corrcoef(repeated_pdf.a, repeated_pdf.b)[0, 1])
    )
    assert actual["a", "flat"] is None and actual["flat", "flat"] == 1


def test_crosstab_and_answer_shares_leave_empty_cells_null(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 1, 3.0),
            ("a", 1, 0, 1.0),
            ("a", 9, 1, 1.0),
            ("b", 2, 1, 1.0),
            (None, 1, 1, 1.0),
        ],
        "g string, level int, x int, w double",
    )
    levels = {"one": 1, "two": 2}
    assert rows(
        estimates.weighted_crosstab(df, ["g"], "level", levels, "x", "w"), "g"
    ) == [
        ("a", 2, 0.75, None),
        ("b", 1, None, 1.0),
    ]
    assert rows(
        estimates.weighted_crosstab(df, ["g"], "level", levels, "x", None), "g"
    )[0] == ("a", 2, 0.5, None)
    assert rows(estimates.answer_shares(df, ["g"], "x", {"no": 0, "yes": 1}), "g")[
        1
    ] == ("b", 0, 1, None, 1.0)


def test_standard_errors_match_taylor_linearization_over_all_clusters(spark):
    rng, n = np.random.default_rng(3), 300
    pdf = pd.DataFrame(
        {
            "survey_year": rng.choice([2020, 2021], n),
            "stratum": rng.geometric(0.3, n),
            "cluster": rng.integers(0, 6, n),
            "w": rng.choice([0.0, -1.0, 1.0, 2.5, 40.0], n),
            "g": rng.choice([1.0, 2.0, 3.0, NAN], n, p=[0.6, 0.33, 0.02, 0.05]),
            "x": rng.choice([0.0, 1.0, NAN], n),
        }
    )
    actual = survey_means(spark.createDataFrame(pdf), ["g"], ["x"], DESIGN).collect()
    sample = pdf[pdf.w > 0]
    assert {row.group_code for row in actual} == set(sample.dropna().g)
    assert sample.groupby(["survey_year", "stratum"]).cluster.nunique().min() == 1
    for row in actual:
        answers = sample[(sample.g == row.group_code) & sample.x.notna()]
        rate = np.average(answers.x, weights=answers.w)
        residuals = sample.assign(z=answers.w * (answers.x - rate) / answers.w.sum())
        cluster_totals = residuals.groupby(
            ["survey_year", "stratum", "cluster"]
        ).z.sum()
        stratum_variances = [
            len(z) * z.var() if len(z) > 1 else z.sum() ** 2
            for _, z in cluster_totals.groupby(level=[0, 1])
        ]
        assert (row.n_rows, row.rate, row.std_error) == pytest.approx(
            (len(answers), rate, math.sqrt(sum(stratum_variances)))
        )
        assert row.is_unstable == (len(answers) < 50)


def test_ranking_treats_floating_point_noise_as_ties(spark):
    df = spark.createDataFrame(
        zip("abcde", [0.5, 0.3, 0.1 + 0.2, 0.3, 0.1]), "name string, x double"
    )
    assert values(
        df.withColumn("r", ranking.average_rank("x", [])).orderBy("name"), "r"
    ) == [1, 3, 3, 3, 5]
    assert values(
        ranking.rank_rows(df, "x", "name", limit=3).orderBy("rank_no"), "name"
    ) == ["a", "b", "c"]
    assert values(
        ranking.top_bottom(df, ["name"], ["x"], 2).orderBy("side", "rank_no"), "name"
    ) == list("ebab")


def test_feature_missing_from_model_has_zero_importance(spark):
    importance_df = spark.createDataFrame(
        [("age", "m1", 2.0), ("sex", "m1", 4.0), ("age", "m2", 0.0)],
        "parent_feature string, model_name string, importance double",
    )
    assert rows(
        importance.consensus_ranking(importance_df, top=1),
        "parent_feature",
        "model_name",
    ) == [
        ("age", "m1", 2.0, 2, 0.5, 1.5, 2, False),
        ("age", "m2", 0.0, 1, 0.0, 1.5, 2, False),
        ("sex", "m1", 4.0, 1, 1.0, 1.0, 1, True),
        ("sex", "m2", 0.0, 1, 0.0, 1.0, 1, True),
    ]


def test_design_check_reports_missing_column_as_failed(spark):
    df = spark.createDataFrame([(1.0, 0), (NAN, 0), (0.0, 2)], "w double, stratum int")
    assert rows(quality.design_check(df, DESIGN)) == [
        ("w", True, 1, 1, 0, None, False),
        ("stratum", True, 0, 2, 0, 2, True),
        ("cluster", False, None, None, None, None, False),
    ]


def test_reports_include_rows_for_empty_wave(spark):
    empty_df = spark.createDataFrame(
        [], "survey_year int, w double, pooled_weight double"
    )
    assert rows(quality.weight_profile(empty_df, "w")) == [(0, 0, *[None] * 7, 0, 0)]
    assert rows(quality.availability(empty_df.select("w"))) == [("w", 0, 0, None)]
    assert rows(reports.pooling_report(empty_df, [2020], "w"), "wave_name") == [
        ("2020", 0, *[None] * 5),
        ("pooled", 0, *[None] * 5),
    ]


def test_invalid_split_fails_checks_without_raising(spark):
    df = spark.createDataFrame(
        [(1, "train", 2020, 1, None), (1, "test", 2020, 0, 1.0)],
        "id int, split string, survey_year int, y int, w double",
    )
    checks = {
        name: result
        for name, *result in rows(
            split_audit.split_checks(df, "id", "y", "w", n_waves=2)
        )
    }
    assert [name for name, (_, passed) in checks.items() if passed] == ["test_weights"]
    assert (
        checks["no_overlap"][0]
        == checks["train_weights"][0]
        == checks["class_balance"][0]
        == 1
    )
    train_only_checks = split_audit.split_checks(
        df.where("split = 'train'"), "id", "y", "w", n_waves=1
    )
    assert ("class_balance", None, False) in rows(train_only_checks) and (
        "test_share",
        0.0,
        False,
    ) in rows(train_only_checks)


def test_approx_quantiles_and_distinct_counts_are_within_tolerance(spark, small_dir):
    pdf = load_pooled_rows(spark, small_dir, ["_ststr", "_psu"]).toPandas()
    pdf_by_wave = {"pooled": pdf} | {
        str(year): wave for year, wave in pdf.groupby("survey_year")
    }
    quantiles = audits.approx_weight_quantiles(spark, small_dir).collect()
    assert len(quantiles) == 30
    for wave_name, percentile, n, value in quantiles:
        weights = pdf_by_wave[wave_name]._llcpwt.dropna()
        rank_tolerance = n / 1000 + 1
        assert n == len(weights) and value in set(weights)
        assert (
            (weights < value).sum() + 1 - rank_tolerance
            <= percentile * n / 100
            <= (weights <= value).sum() + rank_tolerance
        )
    counts = audits.approx_design_counts(spark, small_dir).collect()
    assert len(counts) == 6
    for wave_name, n, *approx_counts in counts:
        keys = pdf_by_wave[wave_name][["_ststr", "_psu"]]
        assert n == len(keys)
        assert approx_counts == pytest.approx(
            [*keys.nunique(), len(keys.dropna().drop_duplicates())], rel=0.03
        )


def test_pooled_quality_report_combines_individual_audits(spark, rough_dir):
    report = {
        row[:3]: row[3] for row in rows(audits.pooled_quality_report(spark, rough_dir))
    }
    for row in audits.pooling_report(spark, rough_dir).collect():
        assert report["waves", row.wave_name, "population"] == pytest.approx(
            row.population
        )
    for row in (
        audits.missing_profile(spark, rough_dir).where("wave_name = 'pooled'").collect()
    ):
        assert report["missing", row.column_name, "rank_no"] == row.rank_no
    shared_cols = {name for section, name, _ in report if section == "shared_columns"}
    assert "has_personal_doctor" in shared_cols and not shared_cols & {
        "has_health_plan",
        "cost_barrier",
        "_incomg1",
    }
