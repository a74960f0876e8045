"""Tests that encoders fit on training data only and handle nulls and unseen categories as documented."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tallywave.ml import encoding as enc
from tests.support import rows, values

TRAIN_VALUES = [1.0, 2.0, 3.0, 10.0, None]
TEST_VALUES = [1.0, 10.0, None, 2.5]


def table(spark, data):
    return spark.createDataFrame([(value,) for value in data], "x double")


@pytest.mark.parametrize(
    ("treatment", "expected"),
    [
        (enc.ModeImputer("x", "double"), {"x": [1, 10, 1, 2.5]}),
        (enc.MedianImputer("x"), {"x": [1, 10, 2.5, 2.5]}),
        (enc.ContinuousEncoder("x", "y"), {"y": [1, 10, 2.5, 2.5]}),
        (
            enc.ContinuousEncoder("x", "y", standardized=True),
            {"y": [(x - 3.7) / 10.36**0.5 for x in (1, 10, 2.5, 2.5)]},
        ),
        (enc.NullIndicator("x", "y"), {"y": [0, 0, 1, 0]}),
        (
            enc.ObservedNullIndicators("x", with_present=True),
            {"x_was_present": [1, 1, 0, 1], "x_was_null": [0, 0, 1, 0]},
        ),
        (
            enc.OneHotEncoder("x"),
            {"x_1": [1, 0, 1, 0], "x_2": [0] * 4, "x_3": [0] * 4, "x_10": [0, 1, 0, 0]},
        ),
        (
            enc.OneHotEncoder("x", drop_first=True, fill=False),
            {"x_2": [0] * 4, "x_3": [0] * 4, "x_10": [0, 1, 0, 0]},
        ),
        (enc.OrdinalEncoder("x", "y"), {"y": [0, 3, 0, -1]}),
        (enc.EmbeddingIndexer("x", "y", size=7, dimensions=1), {"y": [1, 7, 0, 2]}),
        (
            enc.EmbeddingIndexer("x", "y", size=3, dimensions=1, by_rank=True),
            {"y": [1, 3, 0, 0]},
        ),
    ],
)
def test_encoders_produce_expected_columns(spark, treatment, expected):
    model = enc.FeatureEncoder([treatment]).fit(table(spark, TRAIN_VALUES))
    assert model.names == list(expected)
    for name, expected_values in expected.items():
        assert values(
            model.transform(table(spark, TEST_VALUES)), name
        ) == pytest.approx(expected_values)


def test_constant_feature_is_centred_and_has_no_null_indicators(spark):
    encoders = [
        enc.ContinuousEncoder("x", "z", standardized=True),
        enc.ObservedNullIndicators("x"),
    ]
    model = enc.FeatureEncoder(encoders).fit(table(spark, [0.1] * 7))
    assert rows(model.transform(table(spark, [0.1, None, 1.1]))) == [
        (0.1, 0),
        (None, 0),
        (1.1, 1),
    ]


@pytest.mark.parametrize(
    "treatment",
    [enc.ModeImputer("x"), enc.ContinuousEncoder("x", "x", standardized=True)],
)
def test_all_null_feature_stays_null_but_is_zero_in_feature_array(spark, treatment):
    model = enc.FeatureEncoder([treatment]).fit(table(spark, [None]))
    assert values(model.transform(table(spark, [None])), "x") == [None]
    assert values(table(spark, [None, 1.0]), model.array()) == [[0], [0]]


def test_target_means_shrink_towards_prior_and_persist_in_saved_pipeline(
    spark, tmp_path
):
    train_df = spark.createDataFrame(
        [(1.0, 1), (1.0, 1), (-2.5, 0), (-2.5, 0)], "x double, y int"
    )
    encoder = enc.FeatureEncoder(
        [enc.TargetMeanEncoder("x", "mean"), enc.OneHotEncoder("x")], "y"
    )
    Pipeline(stages=[encoder]).fit(train_df).save(str(tmp_path / "model"))
    encoded = PipelineModel.load(str(tmp_path / "model")).transform(
        table(spark, [1.0, None, 8.0])
    )
    assert encoded.columns == ["x", "mean", "x_-2.5", "x_1"]
    assert values(encoded, "mean") == pytest.approx([0.570926, 0.429074, 0.5], abs=1e-6)
