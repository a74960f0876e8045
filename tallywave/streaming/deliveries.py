"""Streaming queries over incoming XPORT deliveries.

The first query decodes each file once and appends the inspection results to a ledger. The second reads
only that ledger and maintains the current delivery for each file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywave.sources.deliveries import (
    delivery_outcomes,
    inspect_deliveries,
    unreadable_deliveries,
)
from tallywave.streaming.sinks import AppendOnlyTable, UpsertTable
from tallywave.streaming.state import with_rocksdb_state_store
from tallywave.study import DESIGN

DELIVERY_SCHEMA = "file_id bigint, file_name string, survey_year int, state_fips bigint, exported_at timestamp, file_bytes binary"
_OUTCOME_INPUT_SCHEMA = "file_id bigint, file_name string, exported_at timestamp, problem string, n_records bigint, weight_sum double"


def _ledger(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{folder}/ledger")


def _get_outcomes_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/outcomes", ["file_name"])


def start_ledger(
    deliveries: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append every delivery to the ledger. Unreadable files are recorded with their error and don't fail the query."""
    return _ledger(deliveries.sparkSession, folder).start(
        inspect_deliveries(deliveries, DESIGN.weight), every
    )


def start_outcomes(
    spark: SparkSession, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the delivery counts and latest readable delivery for each file name. Call after `start_ledger`."""
    ledger_stream = (
        with_rocksdb_state_store(spark)
        .readStream.schema(_OUTCOME_INPUT_SCHEMA)
        .parquet(_ledger(spark, folder).path)
    )
    return _get_outcomes_table(spark, folder).start(
        delivery_outcomes(ledger_stream, ["n_records", "weight_sum"]), every
    )


def current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `start_outcomes`."""
    return _get_outcomes_table(spark, folder).read()


def read_quarantined_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unreadable deliveries recorded so far, with their error messages."""
    return unreadable_deliveries(_ledger(spark, folder).read())
