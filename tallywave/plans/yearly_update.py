"""Yearly update jobs: ingest a new wave from one large raw file, refresh the estimates and retrain the models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL
from tallywave.operators.cleaning import (
    cast_columns,
    complete_cases,
    add_missing_columns,
)
from tallywave.operators.joins import SPLIT_COL, split_train_test
from tallywave.operators.metrics import PREDICTION_COL, PROBABILITY_COL, LABEL_COL
from tallywave.operators.pooling import SAMPLE_WEIGHT, union_waves
from tallywave.operators.reports import POOLED, duplicate_for_pooled_group
from tallywave.plans.ingest import MAX_YEARS
from tallywave.plans.inputs import model_rows
from tallywave.plans.networks import NETWORK, train_embedding_network
from tallywave.plans.regression import fit_logits
from tallywave.plans.splits import shared_split
from tallywave.plans.wave_store import WaveStore, raise_failures
from tallywave.runtime import collect_bounded, resolve_output_dir, run_concurrently
from tallywave.sources.blocks import decode_blocks
from tallywave.sources.deliveries import RECORD_COLUMNS
from tallywave.sources.tables import (
    read_table,
    read_wave,
    read_waves,
    list_wave_years,
    write_table,
)
from tallywave.study import BASE_CODEBOOK, DESIGN, ID, INDICATORS, LABEL, STATE

# Transport files limit column names to eight characters.
_COLUMN_RENAMES = {"resp_id": ID}


def _read_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = decode_blocks(
        read_table(spark, data_dir, "transport_blocks"), [WAVE_COL]
    ).withColumnsRenamed(_COLUMN_RENAMES)
    return cast_columns(add_missing_columns(records_df, [ID]), {ID: "bigint"})


def read_wave_transport_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the large files in `transport_blocks`, write all variables to a table and return the main columns."""
    records_df = write_table(
        _read_new_records(spark, data_dir),
        f"{resolve_output_dir(spark, 'records', out_dir)}/records",
    )
    string_cols = ["seqno", "idate"]
    numeric_cols = [
        "_state",
        DESIGN.stratum,
        DESIGN.cluster,
        DESIGN.weight,
        "genhlth",
        "physhlth",
        "_bmi5",
        "screenhr",
    ]
    records_df = add_missing_columns(
        add_missing_columns(records_df, string_cols, "string"), numeric_cols
    )
    return records_df.select(
        "file_id",
        "record_no",
        WAVE_COL,
        ID,
        *string_cols,
        *numeric_cols,
        "n_variables",
        "n_missing",
    )


def _store_all_waves(spark: SparkSession, data_dir: str, root: str) -> WaveStore:
    """Backfill missing waves, skipping those already stored, then clean and store the new wave from its raw file."""
    store = WaveStore(spark, root)
    raise_failures(
        store.run(
            partial(read_wave, spark, data_dir),
            list_wave_years(spark, data_dir),
            resume=True,
        )
    )
    key_types = dict.fromkeys(["_state", DESIGN.stratum, DESIGN.cluster], "bigint")
    records_df = cast_columns(_read_new_records(spark, data_dir), key_types).drop(
        "file_id", *RECORD_COLUMNS
    )
    new_years_df = (
        read_table(spark, data_dir, "transport_blocks").select(WAVE_COL).distinct()
    )
    for (year,) in collect_bounded(new_years_df, MAX_YEARS, "survey years"):
        store.clean_year(
            year, records_df.filter(F.col(WAVE_COL) == year).drop(WAVE_COL)
        )
    return store


def state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator rates by state for each year in a store or data directory, and for all years ('pooled')."""
    waves = read_waves(spark, data_dir)
    weight = F.col(DESIGN.weight)
    complete_df = complete_cases(
        union_waves(waves, BASE_CODEBOOK, [STATE, DESIGN.weight, *INDICATORS]),
        [STATE, DESIGN.weight],
    )
    agg_exprs = (
        F.struct(
            F.lit(flag).alias("indicator"),
            F.count(flag).alias("n_rows"),
            F.sum(F.when(F.col(flag).isNotNull(), weight)).alias("weight"),
            F.sum(F.col(flag) * weight).alias("positive"),
        )
        for flag in INDICATORS
    )
    yearly_df = (
        complete_df.groupBy(WAVE_COL, STATE)
        .agg(F.array(*agg_exprs).alias("sums"))
        .select(WAVE_COL, STATE, F.inline("sums"))
    )
    n_years = F.when(F.col("period") == POOLED, len(waves)).otherwise(1)
    periods_df = duplicate_for_pooled_group(yearly_df).withColumnRenamed(
        "wave_name", "period"
    )
    return periods_df.groupBy("period", STATE, "indicator").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("weight") / n_years).alias("weight_sum"),
        F.try_divide(F.sum("positive"), F.sum("weight")).alias("rate"),
    )


def new_wave_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the new year to the store in `out_dir`, pool all years, and estimate the state trends from the store."""
    store = _store_all_waves(
        spark, data_dir, resolve_output_dir(spark, "waves", out_dir)
    )
    store.pool(list_wave_years(spark, store.root))
    return state_trends(spark, store.root)


def train_on_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the expanded regression and the network on a saved split, then score the train and test sets."""
    out_dir, df = resolve_output_dir(spark, "retrained", out_dir), model_rows(
        spark, data_dir
    )
    train_df, _ = split_train_test(df)
    logit, network = run_concurrently(
        spark,
        lambda: fit_logits(train_df, ["expanded"])["expanded"],
        lambda: train_embedding_network(train_df, out_dir),
    )
    logit.save(f"{out_dir}/logit_expanded")
    for name, model in {"logit": logit, NETWORK: network}.items():
        df = (
            model.transform(df)
            .withColumnRenamed(PROBABILITY_COL, f"{name}_prob")
            .drop(PREDICTION_COL)
        )
    predictions_df = df.select(
        WAVE_COL,
        ID,
        SPLIT_COL,
        F.col(LABEL).alias(LABEL_COL),
        SAMPLE_WEIGHT,
        "logit_prob",
        "network_prob",
    )
    return write_table(predictions_df, f"{out_dir}/predictions")


def retrain_from_written_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all waves including the new one, write a new train/test split and retrain on the saved split."""
    out_dir = resolve_output_dir(spark, "retrained", out_dir)
    shared_split(
        spark,
        _store_all_waves(spark, data_dir, f"{out_dir}/waves").root,
        f"{out_dir}/split",
    )
    return train_on_split(spark, f"{out_dir}/split", f"{out_dir}/models")
