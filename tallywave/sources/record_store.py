"""A persistent table of raw records, updated incrementally as files are redelivered."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL
from tallywave.functions.sqltext import quote
from tallywave.runtime import broadcast_if_small, map_concurrently, run_concurrently
from tallywave.sources.deliveries import (
    decode_deliveries,
    inspect_deliveries,
    format_numbers_as_text,
    process_excluding_files,
    superseded_ids,
    unreadable_deliveries,
    get_variable_types,
)
from tallywave.sources.files import VersionedOutput
from tallywave.sources.tables import write_table


def _to_string_array(numbers: pa.Array) -> pa.Array:
    return pa.array(
        format_numbers_as_text(numbers.to_numpy(zero_copy_only=False)), pa.string()
    )


class RecordStore:
    """A merge-on-read table of the records from each file name's current delivery.

    Each load appends its ledger and the records of the deliveries that become current. Superseded
    records are filtered out at read time, so the cost of a load scales with its input rather than
    the table size. Loads are atomic: a failed load leaves no partial data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.loads = VersionedOutput(spark, root)

    def _ledger(self, load_dirs: list[str]) -> DataFrame:
        if not load_dirs:
            raise LookupError(f"Nothing has been loaded into {self.loads.root}.")
        return self.spark.read.parquet(
            *(f"{load_dir}/ledger" for load_dir in load_dirs)
        )

    def merge(self, deliveries: DataFrame) -> bool:
        """Merge deliveries into the store, skipping those already loaded. Return whether any were new."""
        previous_dirs = self.loads.since_snapshot()
        incoming_ids = deliveries.select("file_id")
        existing_ids = (
            self._ledger(previous_dirs).select("file_id")
            if previous_dirs
            else incoming_ids.limit(0)
        )
        if (
            previous_dirs
            and incoming_ids.join(existing_ids, "file_id", "left_anti").isEmpty()
        ):
            return False
        duplicate_ids = incoming_ids.intersect(existing_ids)
        with self.loads.publish() as load_dir:
            ledger = write_table(
                process_excluding_files(duplicate_ids, inspect_deliveries, deliveries),
                f"{load_dir}/ledger",
            )
            decode = partial(
                decode_deliveries,
                kinds=get_variable_types(ledger),
                tags=["file_name", "file_id", WAVE_COL],
            )
            stale_ids = superseded_ids(self._ledger([*previous_dirs, load_dir]))
            write_table(
                process_excluding_files(
                    stale_ids.union(duplicate_ids), decode, deliveries
                ),
                f"{load_dir}/records",
            )
        return True

    def records(self) -> DataFrame:
        """Return the current records with all file schemas merged. A variable that is text in any file is a string."""
        load_dirs = self.loads.since_snapshot()
        ledger = self._ledger(load_dirs)
        kinds, stale_ids = run_concurrently(
            self.spark,
            lambda: get_variable_types(ledger),
            lambda: broadcast_if_small(superseded_ids(ledger)),
        )

        def read_load(load_dir: str) -> DataFrame:
            load_df = self.spark.read.parquet(f"{load_dir}/records")
            cols_to_cast = [
                name
                for name, dtype in load_df.dtypes
                if dtype == "double" and kinds[name]
            ]
            return load_df.withColumns(
                {
                    name: F.arrow_udf(_to_string_array, "string")(quote(name))
                    for name in cols_to_cast
                }
            )

        load_dfs = map_concurrently(self.spark, read_load, load_dirs)
        records = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), load_dfs
        )
        return records.join(stale_ids, "file_id", "left_anti")

    def unreadable(self) -> DataFrame:
        """Return the quarantined deliveries with their error messages."""
        return unreadable_deliveries(self._ledger(self.loads.since_snapshot()))

    def compact(self) -> None:
        """Rewrite the table as a snapshot without superseded records. Subsequent reads skip earlier loads."""
        ledger = self._ledger(self.loads.since_snapshot())
        records = self.records()
        with self.loads.publish(snapshot=True) as snapshot_dir:
            write_table(ledger, f"{snapshot_dir}/ledger")
            write_table(records, f"{snapshot_dir}/records")
