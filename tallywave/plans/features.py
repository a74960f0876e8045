"""Feature encodings of the 16 features for each model family, and jobs that return the encoded rows.

All statistics are unweighted and fitted on the training set only, so there is no leakage from the test set.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL
from tallywave.functions.sqltext import text
from tallywave.ml.encoding import (
    EmbeddingIndexer,
    FittedEncoding,
    FeatureEncoder,
    EncodedInput,
    ContinuousEncoder,
    MedianImputer,
    ModeImputer,
    ObservedNullIndicators,
    OneHotEncoder,
    OrdinalEncoder,
    TargetMeanEncoder,
    FeatureTransform,
    NullIndicator,
)
from tallywave.ml.logit import INTERCEPT
from tallywave.operators.joins import SPLIT_COL, TRAIN, split_train_test
from tallywave.operators.pooling import SAMPLE_WEIGHT
from tallywave.operators.split_audit import feature_audit
from tallywave.plans.inputs import model_rows
from tallywave.runtime import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    create_small_dataframe,
)
from tallywave.sources.tables import write_table
from tallywave.study import (
    ACCESS_FEATURES,
    BMI,
    FEATURE_SETS,
    FEATURES,
    ID,
    LABEL,
    STATE,
    YEARS,
)

# Dummy variables with the lowest level as reference. Only the two access flags with a _missing indicator are imputed.
DUMMY_TERMS = tuple(
    OneHotEncoder(name, drop_first=True, fill=f"{name}_missing" in ACCESS_FEATURES)
    for name in FEATURE_SETS["expanded"]
)

_NUMERIC = (
    ContinuousEncoder(BMI, BMI),
    MedianImputer("has_depression"),
    *map(MedianImputer, ACCESS_FEATURES),
)
_ORDINAL = (
    OrdinalEncoder("_age_g", "age_rank"),
    OrdinalEncoder("_educag", "education_rank"),
    OrdinalEncoder("income_group", "income_rank"),
)
_NOMINAL = ("_sex", "_imprace", "marital", "employ1", WAVE_COL)
_STATE_MEAN = TargetMeanEncoder(STATE, "state_encoded")
TREE_INPUTS = (
    *_NUMERIC,
    *_ORDINAL,
    *(OneHotEncoder(name, drop_first=True) for name in _NOMINAL),
    _STATE_MEAN,
    *(ObservedNullIndicators(name) for name in FEATURES if name != STATE),
)

BMI_MISSING = NullIndicator(BMI, "bmi_missing")
_BMI_Z = ContinuousEncoder(BMI, "bmi_z", standardized=True)
ONE_HOT_BRANCHES = (
    (
        *map(OneHotEncoder, FEATURE_SETS["branch_1"]),
        *(
            ObservedNullIndicators(name, with_present=True)
            for name in FEATURE_SETS["branch_1"]
        ),
    ),
    (
        *map(
            ModeImputer,
            (
                "has_health_plan",
                "cost_barrier",
                "has_personal_doctor",
                "has_depression",
            ),
        ),
        BMI_MISSING,
        *map(ModeImputer, ("has_health_plan_missing", "cost_barrier_missing")),
        OneHotEncoder(WAVE_COL),
        _BMI_Z,
    ),
)

_PERSON_INDICES = (
    EmbeddingIndexer("_age_g", "age_index", size=6, dimensions=3),
    EmbeddingIndexer("_sex", "sex_index", size=2, dimensions=1),
    EmbeddingIndexer("_imprace", "race_index", size=6, dimensions=3),
    EmbeddingIndexer("marital", "marital_index", size=7, dimensions=3),
    EmbeddingIndexer("_educag", "education_index", size=4, dimensions=2),
    EmbeddingIndexer("income_group", "income_index", size=5, dimensions=3),
    EmbeddingIndexer("employ1", "employment_index", size=9, dimensions=4),
    EmbeddingIndexer(STATE, "state_index", size=54, dimensions=8, by_rank=True),
)
_YEAR_INDEX = EmbeddingIndexer(
    WAVE_COL, "year_index", size=len(YEARS), dimensions=3, offset=YEARS[0] - 1
)
_INDICES = (*_PERSON_INDICES, _YEAR_INDEX)
_DENSE_FLAGS = (*map(ModeImputer, (*ACCESS_FEATURES, "has_depression")), BMI_MISSING)


def build_embedding_branches(
    last_year: int = YEARS[-1],
) -> tuple[Sequence[FeatureTransform], ...]:
    """Build the transforms for the embedding network's two branches, with one index per year through `last_year`."""
    year_index = replace(
        _YEAR_INDEX, size=max(last_year, YEARS[-1]) - _YEAR_INDEX.offset
    )
    return _PERSON_INDICES, (year_index, *_DENSE_FLAGS, _BMI_Z)


def input_lineage(spark: SparkSession, encoding: FittedEncoding) -> DataFrame:
    """Return each encoded input's zero-based position (slot_no), name (feature) and source (parent_feature)."""
    rows = [
        (slot, feature.name, feature.parent)
        for slot, feature in enumerate(encoding.inputs)
    ]
    return create_small_dataframe(
        spark, rows, "slot_no int, feature string, parent_feature string"
    )


def _fit_encoding(
    spark: SparkSession,
    data_dir: str,
    transforms: Sequence[FeatureTransform],
    extra_cols: Sequence[str] = (),
) -> tuple[DataFrame, FittedEncoding]:
    """Return the model rows, checkpointed so the holdout join runs once, and an encoding fitted on the training set."""
    encoder = FeatureEncoder(transforms, LABEL)
    df = checkpoint_to_shared_dir(
        model_rows(
            spark,
            data_dir,
            list(dict.fromkeys([*encoder.features, LABEL, *extra_cols])),
        )
    )
    return df, encoder.fit(split_train_test(df)[0])


def _encode_features(
    spark: SparkSession,
    data_dir: str,
    transforms: Sequence[FeatureTransform],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    df, encoding = _fit_encoding(spark, data_dir, transforms, extra_cols)
    return encoding.transform(df).select(ID, SPLIT_COL, *encoding.names, *extra_cols)


def _to_bit_string(inputs: Iterable[EncodedInput]) -> Column:
    """Concatenate binary inputs into a single string of 0s and 1s."""
    bit_exprs = (f"IF({feature.sql} = 1, '1', '0')" for feature in inputs)
    return F.expr(f"concat({', '.join(bit_exprs)})")


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding network's dense inputs: imputed flags, missing indicators and standardised BMI."""
    return _encode_features(
        spark, data_dir, [*_DENSE_FLAGS, ContinuousEncoder(BMI, "bmi_filled"), _BMI_Z]
    )


def embedding_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the nine categorical features as bounded indices for embedding lookups, with 0 for unknown."""
    return _encode_features(spark, data_dir, _INDICES)


def encoded_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the embedding indices, label and weight separately for the training and test sets."""
    encoded_df = _encode_features(spark, data_dir, _INDICES, [LABEL, SAMPLE_WEIGHT])
    return feature_audit(encoded_df, encoded_df.drop(ID, SPLIT_COL).columns)


def one_hot_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs of the one-hot network's two branches, with binary inputs as bit strings."""
    df, encoding = _fit_encoding(
        spark, data_dir, [*ONE_HOT_BRANCHES[0], *ONE_HOT_BRANCHES[1]]
    )
    *binary_inputs, bmi_z = encoding.inputs
    branch_cols = (
        _to_bit_string(
            feature for feature in binary_inputs if feature.parent in FEATURE_SETS[name]
        ).alias(name)
        for name in ("branch_1", "branch_2")
    )
    return df.select(ID, SPLIT_COL, *branch_cols, F.expr(bmi_z.sql).alias(bmi_z.name))


def dummy_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each row's active regression terms. Training and test rows share the same design matrix columns."""
    df, encoding = _fit_encoding(spark, data_dir, DUMMY_TERMS)
    terms = [
        text(INTERCEPT),
        *(
            f"IF({feature.sql} = 1, {text(feature.name)}, NULL)"
            for feature in encoding.inputs
        ),
    ]
    return df.selectExpr(
        ID,
        SPLIT_COL,
        f"{len(terms)} AS n_terms",
        f"concat_ws(',', {', '.join(terms)}) AS active_terms",
    )


def target_encode_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's smoothed positive rate on the training set. Null states are imputed with the mode."""
    df, encoding = _fit_encoding(
        spark, data_dir, [ModeImputer(STATE, "bigint"), _STATE_MEAN]
    )
    is_training = F.col(SPLIT_COL) == TRAIN
    state_counts = (
        encoding.transform(df)
        .groupBy(STATE, _STATE_MEAN.name)
        .agg(
            F.count_if(is_training).alias("n_train"),
            F.count_if(~is_training).alias("n_test"),
            F.sum(F.when(is_training, F.col(LABEL))).alias("positives"),
        )
    )
    global_window = Window.partitionBy()
    return state_counts.select(
        STATE,
        "n_train",
        "n_test",
        F.try_divide("positives", "n_train").alias("label_mean"),
        F.try_divide(
            F.sum("positives").over(global_window), F.sum("n_train").over(global_window)
        ).alias("prior_mean"),
        _STATE_MEAN.name,
    )


def tree_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the tree model inputs, with one-hot and null indicators as bit strings, and write the input lineage."""
    df, encoding = _fit_encoding(spark, data_dir, TREE_INPUTS)
    write_table(
        input_lineage(spark, encoding),
        f"{resolve_output_dir(spark, 'features', out_dir)}/inputs",
    )
    null_indicators = [
        feature for feature in encoding.inputs if feature.name.endswith("_was_null")
    ]
    nominal_inputs = [
        feature
        for feature in encoding.inputs
        if feature.parent in _NOMINAL and feature not in null_indicators
    ]
    numeric_cols = encoding.names[: len(_NUMERIC) + len(_ORDINAL)]
    with_bits_df = df.withColumns(
        {
            "nominal_bits": _to_bit_string(nominal_inputs),
            "null_bits": _to_bit_string(null_indicators),
        }
    )
    encoded_df = encoding.only([*numeric_cols, _STATE_MEAN.name]).transform(
        with_bits_df
    )
    return encoded_df.select(
        ID, SPLIT_COL, *numeric_cols, "nominal_bits", _STATE_MEAN.name, "null_bits"
    )
