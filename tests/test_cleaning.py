"""Tests for codebooks, cleaning and pooling using hand-built rows."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallywave.codebook import (
    Codebook,
    SurveyDesign,
    FlagVariable,
    RenamedVariable,
    RecodeRule,
    ScaledVariable,
    TopCodedVariable,
)
from tallywave.functions import codes
from tallywave.operators import cleaning, joins, pooling
from tallywave.plans.inputs import model_rows, load_pooled_rows, select_features
from tallywave.sources.tables import read_table, read_waves
from tallywave.study import BASE_CODEBOOK, FEATURE_SETS, FEATURES, YEARS
from tests.support import rows, values

NAN = float("nan")


def make_single_column_df(spark, data, dtype="double"):
    return spark.createDataFrame([(value,) for value in data], f"x {dtype}")


def test_recode_rules_are_column_specific(spark):
    raw = spark.createDataFrame(
        [(7.0, 7.0, 88.0, 7.0), (9.0, 9.0, 77.0, 99.0), (NAN, 99.0, 7.0, NAN)],
        "genhlth double, employ1 double, physhlth double, unlisted double",
    )
    cleaned = cleaning.clean_wave(raw, 2024, BASE_CODEBOOK)
    assert cleaned.columns == ["survey_year", *raw.columns, "good_health"]
    assert rows(cleaned) == [
        (2024, None, 7.0, 0.0, 7.0, None),
        (2024, None, 9.0, None, 99.0, None),
        (2024, None, None, 7.0, None, None),
    ]
    assert rows(
        cleaning.count_recodes(raw, BASE_CODEBOOK).select("n_to_null", "n_to_zero")
    ) == [(1, 1), (2, 0), (1, 0)]
    assert rows(cleaning.clean_wave(cleaned, 2024, BASE_CODEBOOK)) == rows(cleaned)


def test_rules_combine_without_recoding_a_value_twice(spark):
    codebook = Codebook(
        [RecodeRule(["x"], to_zero=[88]), RecodeRule(["x", "absent"], to_null=[0, 99])]
    )
    assert values(
        cleaning.apply_codebook(
            make_single_column_df(spark, [88, 0, 99, 5], "int"), codebook
        ),
        "x",
    ) == [0, None, None, 5]
    assert values(
        cleaning.apply_codebook(
            make_single_column_df(spark, ["88"], "string"), codebook
        ),
        "x",
    ) == ["88"]


def test_column_names_with_special_characters_are_quoted(spark):
    raw = make_single_column_df(spark, [7.0, 1.0]).toDF("it's a.b`c")
    codebook = Codebook(
        [RecodeRule(raw.columns, to_null=[7])], [FlagVariable("yes", raw.columns)]
    )
    assert rows(cleaning.apply_codebook(raw, codebook)) == [(None, None), (1.0, 1)]


def test_derived_variable_uses_first_source_column_present_in_schema(spark):
    raw = spark.createDataFrame(
        [(None, 1.0), (2.0, 1.0), (1.0, 2.0)], "persdoc3 double, persdoc2 double"
    )
    assert values(
        cleaning.apply_codebook(raw, BASE_CODEBOOK), "has_personal_doctor"
    ) == [None, 0, 1]
    assert values(
        cleaning.apply_codebook(raw.drop("persdoc3"), BASE_CODEBOOK),
        "has_personal_doctor",
    ) == [1, 1, 0]
    layout_codebook = replace(BASE_CODEBOOK, layout_column="layout")
    for layout, expected in (
        ("'persdoc2', 'persdoc3'", [None, 0, 1]),
        ("'persdoc2'", [1, 1, 0]),
    ):
        cleaned = cleaning.apply_codebook(
            raw.selectExpr("*", f"array({layout}) AS layout"), layout_codebook
        )
        assert (
            values(cleaned, "has_personal_doctor") == expected
            and "layout" not in cleaned.columns
        )


@pytest.mark.parametrize(
    ("variable", "expected"),
    [
        (FlagVariable("y", ["x"]), [1, 0, None, None]),
        (FlagVariable("y", ["x"], non_answers=[7]), [1, None, None, None]),
        (FlagVariable("y", ["x"], positives=[1, 7]), [1, 1, None, None]),
        (ScaledVariable("y", ["x"], 100), [0.01, 0.07, None, None]),
        (RenamedVariable("y", ["old", "x"], "bigint"), [1, 7, None, None]),
        (TopCodedVariable("y", ["x"], 5), [1, 5, None, None]),
        (TopCodedVariable("y", ["x"], 5, missing_to_top=True), [1, 5, 5, 5]),
        (FlagVariable("y", ["absent"]), [None] * 4),
    ],
)
def test_derived_variables(spark, variable, expected):
    derived = cleaning.apply_codebook(
        make_single_column_df(spark, [1.0, 7.0, None, NAN]),
        Codebook(derived=[variable]),
        ["y"],
    )
    assert derived.dtypes == [("y", variable.dtype)]
    assert values(derived, "y") == expected


def test_built_in_rules_match_codebook_table(spark, tiny_dir):
    loaded_codebook = Codebook.from_table(read_table(spark, tiny_dir, "codebook"))
    for wave in read_waves(spark, tiny_dir, YEARS).values():
        assert loaded_codebook.hits(wave.schema) == BASE_CODEBOOK.hits(wave.schema)


def test_label_mapping_and_level_ordering(spark):
    df = make_single_column_df(spark, [1, 2, 3, None], "int")
    labels = {1: "low", 2: "low"}
    assert values(df, codes.map_labels("x", labels)) == ["low", "low", None, None]
    assert values(df, codes.map_labels("x", labels, "other")) == [
        "low",
        "low",
        "other",
        "other",
    ]
    assert values(df, codes.map_labels("x", labels, keep_unmapped=True)) == [
        "low",
        "low",
        "3",
        None,
    ]
    assert values(df, codes.map_labels("x", {2: 0}, keep_unmapped=True)) == [
        1,
        0,
        3,
        None,
    ]
    assert values(df, codes.order_levels("x", [3, 1])) == [2, None, 1, None]


def test_composite_score_is_null_if_any_flag_is_null(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (1, 0, 0), (1, 1, None)], "a int, b int, c int"
    )
    assert values(df, codes.threshold_flag(codes.composite_score(df.columns), 2)) == [
        1,
        0,
        None,
    ]
    assert values(df, codes.count_non_null(df.columns)) == [3, 3, 2]


def test_interview_month_is_unknown_for_invalid_dates(spark):
    # These invalid dates are synthetic test data.
    invalid_dates = [
        "02292023",
        "13012024",
        "00102024",
        "12311899",
        "1012024",
        " 1012024",
        "01012024\n",
        "٠١٠١٢٠٢٤",
        "",
        None,
    ]
    months = values(
        make_single_column_df(
            spark, ["02292024", "01011900", *invalid_dates], "string"
        ),
        codes.interview_month("x"),
    )
    assert months == ["2024-02", "1900-01", *["unknown"] * len(invalid_dates)]


def test_filters_and_projections(spark, caplog):
    df = spark.createDataFrame(
        [("a", "1", 2.0), (None, "x", 1.0), ("b", "3", 0.0)],
        "name string, n string, w double",
    )
    assert values(cleaning.exclude_values(df, "name", ["a"]), "name") == [None, "b"]
    assert values(cleaning.complete_cases(df), "name") == ["a", "b"]
    assert values(cleaning.filter_valid_weights(df, "w", ["name"]), "name") == ["a"]
    assert values(cleaning.cast_columns(df, {"n": "int", "absent": "int"}), "n") == [
        1,
        None,
        3,
    ]
    assert cleaning.select_existing_columns(
        df, ["w", "absent"], {"w": "weight"}
    ).columns == ["weight"]
    assert "absent" in caplog.text


def test_pooling_keeps_shared_columns_and_divides_weights_by_wave_count(spark):
    waves = {
        2020: spark.createDataFrame(
            [(2.0, 1, "x"), (None, 2, "x")], "w double, a int, old string"
        ),
        2021: spark.createDataFrame([(3, 6.0)], "a int, w double"),
    }
    pooled = pooling.pool_waves(waves, "w")
    assert rows(pooled) == [
        (2020, 1, 2.0, 1.0),
        (2020, 2, None, None),
        (2021, 3, 6.0, 3.0),
    ]
    modelling_df = pooling.build_modelling_table(
        pooled, Codebook(design=SurveyDesign("w", "s", "c")), "pooled_weight"
    )
    assert rows(modelling_df) == [(2020, 1, 0.5), (2020, 2, None), (2021, 3, 1.5)]


def test_normalize_weights_returns_null_when_weights_sum_to_zero(spark):
    assert values(
        pooling.normalize_weights(make_single_column_df(spark, [1.0, -1.0]), "x"),
        "sample_weight",
    ) == [None, None]


def test_duplicate_holdout_ids_do_not_duplicate_rows(spark):
    marked = joins.mark_holdout(
        spark.range(3),
        make_single_column_df(spark, [1, 1, 9], "bigint").toDF("id"),
        "id",
    )
    assert rows(marked, "id") == [(0, "train"), (1, "test"), (2, "train")]
    assert rows(
        joins.find_overlapping_keys(spark.range(3), spark.range(2, 5), "id")
    ) == [(2,)]


def test_selects_feature_sets_by_name(spark, tiny_dir):
    df = model_rows(spark, tiny_dir)
    feature_counts = {
        name: len(select_features(df, name).columns) - 3 for name in FEATURE_SETS
    }
    assert feature_counts == {
        "base": 7,
        "expanded": 12,
        "full": 16,
        "branch_1": 8,
        "branch_2": 8,
    }
    assert {*FEATURE_SETS["branch_1"], *FEATURE_SETS["branch_2"]} == set(FEATURES)


def test_scan_prunes_unused_waves_and_columns(spark, tiny_dir):
    single_year_df = load_pooled_rows(
        spark, tiny_dir, ["good_health", "has_stroke"]
    ).filter(F.col("survey_year") == 2022)
    plan = (
        single_year_df.select("good_health")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<genhlth:double>" in plan
    assert "Exchange" not in plan
