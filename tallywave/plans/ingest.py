"""Ingestion jobs that read the table of delivered transport files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL
from tallywave.functions.weighted import weighted_mean
from tallywave.operators.cleaning import select_existing_columns, add_missing_columns
from tallywave.plans.wave_store import WaveStore, raise_failures
from tallywave.runtime import (
    checkpoint_to_shared_dir,
    collect_bounded,
    map_concurrently,
    resolve_output_dir,
    create_small_dataframe,
    run_concurrently,
)
from tallywave.sources.deliveries import (
    LAYOUT,
    decode_deliveries,
    inspect_deliveries,
    process_excluding_files,
    superseded_ids,
    unreadable_deliveries,
    get_variable_types,
)
from tallywave.sources.files import VersionedOutput
from tallywave.sources.record_store import RecordStore
from tallywave.sources.tables import read_table, write_table
from tallywave.study import BASE_CODEBOOK, DESIGN

MAX_YEARS = 1_000


def _write_ledger(
    deliveries: DataFrame, out_dir: str
) -> tuple[DataFrame, dict[str, bool]]:
    """Write the delivery ledger and the list of unreadable deliveries. Return the ledger and the variable types."""
    ledger = write_table(inspect_deliveries(deliveries), f"{out_dir}/ledger")
    variable_types, _ = run_concurrently(
        deliveries.sparkSession,
        lambda: get_variable_types(ledger),
        lambda: unreadable_deliveries(ledger).write.parquet(f"{out_dir}/unreadable"),
    )
    return ledger, variable_types


def _add_missing_variables(
    records: DataFrame, string_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    return add_missing_columns(
        add_missing_columns(records, string_cols, "string"), numeric_cols
    )


def ingest_transport_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every readable delivery into one table partitioned by year, and return its main variables."""
    out_dir = resolve_output_dir(spark, "records", out_dir)
    deliveries = read_table(spark, data_dir, "transport_files")
    _, variable_types = _write_ledger(deliveries, out_dir)
    records = write_table(
        decode_deliveries(deliveries, variable_types, ["file_id", WAVE_COL]),
        f"{out_dir}/records",
        WAVE_COL,
    )
    string_cols = ["seqno", "idate"]
    numeric_cols = [
        "_state",
        DESIGN.weight,
        "genhlth",
        "physhlth",
        "_bmi5",
        "persdoc2",
        "persdoc3",
    ]
    return _add_missing_variables(records, string_cols, numeric_cols).select(
        "file_id",
        "record_no",
        WAVE_COL,
        *string_cols,
        *numeric_cols,
        "n_variables",
        "n_missing",
    )


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's status ('current', 'superseded' or 'unreadable'), read error and content summary."""
    ledger = checkpoint_to_shared_dir(
        inspect_deliveries(
            read_table(spark, data_dir, "transport_files"), DESIGN.weight
        )
    )
    superseded = superseded_ids(ledger).withColumn("status", F.lit("superseded"))
    return ledger.join(superseded, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        WAVE_COL,
        "coalesce(status, IF(problem IS NULL, 'current', 'unreadable')) AS status",
        "problem",
        "IF(problem IS NULL, size(variables), NULL) AS n_variables",
        "n_records",
        "weight_sum",
    )


def _decode_current(
    deliveries: DataFrame, predicate: Column, out_dir: str
) -> tuple[dict[int, DataFrame], DataFrame]:
    """Decode and write the current deliveries. Return the raw waves by year and the ledger with is_superseded.

    Each wave keeps only the variables found in that year's files, matching the schema of a single-file delivery.
    All deliveries are inspected regardless of `predicate`, since a file may be redelivered under a corrected year.
    """
    ledger, variable_types = _write_ledger(deliveries, out_dir)
    superseded = superseded_ids(ledger)
    decode = partial(
        decode_deliveries,
        kinds=variable_types,
        tags=["file_id", WAVE_COL],
        tracked=BASE_CODEBOOK.alternative_sources,
    )
    current_records = process_excluding_files(
        superseded, decode, deliveries.filter(predicate)
    )
    ledger = ledger.filter(predicate).join(
        superseded.withColumn("is_superseded", F.lit(True)), "file_id", "left"
    )
    current_variables = ledger.select(
        WAVE_COL,
        F.explode_outer(F.when(F.col("is_superseded").isNull(), F.col("variables"))),
    )
    records, variables_by_year = run_concurrently(
        deliveries.sparkSession,
        lambda: write_table(current_records, f"{out_dir}/records", WAVE_COL),
        lambda: collect_bounded(
            current_variables.groupBy(WAVE_COL).agg(F.collect_set("key")),
            MAX_YEARS,
            "survey years",
        ),
    )
    waves = {}
    for year, names in sorted(variables_by_year):
        columns = dict.fromkeys(["file_id", "record_no", LAYOUT, *sorted(names)])
        waves[year] = select_existing_columns(
            records.filter(F.col(WAVE_COL) == year), list(columns)
        )
    return waves, ledger


def clean_transport_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean each file's current delivery into a wave store for `years` (default: all), and summarise each year."""
    store = WaveStore(
        spark,
        resolve_output_dir(spark, "waves", out_dir),
        replace(BASE_CODEBOOK, layout_column=LAYOUT),
    )
    year_filter = F.lit(True) if years is None else F.col(WAVE_COL).isin(*years)
    with VersionedOutput(spark, f"{store.root}/deliveries").publish() as version_dir:
        waves, ledger = _decode_current(
            read_table(spark, data_dir, "transport_files"), year_filter, version_dir
        )
    results = store.run(waves.get, list(waves))
    raise_failures(results)

    def summarise_wave(result: dict) -> tuple:
        flags = ["recent_checkup", "has_personal_doctor"]
        analysis_df = add_missing_columns(
            store.table(result["step"], "analysis"), [DESIGN.weight, *flags]
        )
        rates = analysis_df.agg(
            *(weighted_mean(flag, DESIGN.weight) for flag in flags)
        ).first()
        counts = (result["analysis"]["rows"], result["n_recoded"])
        weight_stats = result["weights"]
        return (
            int(result["step"]),
            *counts,
            weight_stats["sum"],
            weight_stats["mean"],
            *rates,
        )

    schema = (
        f"{WAVE_COL} int, n_rows bigint, n_recoded bigint, weight_sum double, weight_mean double, "
        "checkup_rate double, doctor_rate double"
    )
    file_counts = ledger.groupBy(WAVE_COL).agg(
        (F.count("n_records") - F.count("is_superseded")).alias("n_files"),
        F.count("problem").alias("n_unreadable"),
    )
    return file_counts.join(
        create_small_dataframe(
            spark, map_concurrently(spark, summarise_wave, results), schema
        ),
        WAVE_COL,
    )


def merge_redelivered_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Merge the deliveries into a record store in `n_loads` batches in arrival order, and return its records.

    The last batch is replayed to simulate a retry after a lost acknowledgement; the merge is idempotent.
    """
    store = RecordStore(spark, resolve_output_dir(spark, "records", out_dir))
    deliveries = read_table(spark, data_dir, "transport_files")
    min_id, max_id = deliveries.selectExpr(
        "coalesce(min(file_id), 0)", "coalesce(max(file_id), 0)"
    ).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // n_loads for i in range(n_loads + 1)
    ]
    batches = [
        deliveries.filter(F.col("file_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
    for batch in (*batches, batches[-1]):
        store.merge(batch)
    return _add_missing_variables(
        store.records(), ["seqno"], ["genhlth", DESIGN.weight]
    ).select(
        "file_name", "record_no", "file_id", WAVE_COL, "seqno", "genhlth", DESIGN.weight
    )
