"""Exactly-once Parquet sinks for appending rows and upserting by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywave.sources.files import VersionedOutput

_BATCH_ID_COLUMN = "batch_id"


def _build_stream_writer(
    stream: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


class AppendOnlyTable:
    """An append-only table backed by Spark's file sink, whose metadata log hides uncommitted batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/table"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return _build_stream_writer(stream, self.folder, trigger_interval).start(
            self.path, format="parquet"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class UpsertTable:
    """A table with the latest row for each key, maintained by a streaming aggregation.

    Each micro-batch publishes only its changed rows, versioned by batch ID, so replaying a batch after
    a failure is idempotent. Every `snapshot_every` batches a full snapshot is written instead, which
    limits the number of deltas that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.batches = VersionedOutput(spark, f"{folder}/table")

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in changes.columns if name not in self.keys))
        return (
            changes.groupBy(*self.keys)
            .agg(F.max_by(values, _BATCH_ID_COLUMN).alias("row"))
            .select(*self.keys, "row.*")
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changed rows, unless that batch has already been published."""
        if batch_id in self.batches.published():
            # Force evaluation with a no-op write: the aggregation only commits its state if the batch is computed.
            changes.write.format("noop").mode("append").save()
            return
        output_df = changes.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
        previous_dirs = self.batches.since_snapshot()
        is_snapshot = len(previous_dirs) >= self.snapshot_every
        if is_snapshot:
            existing_df = changes.sparkSession.read.parquet(
                *(f"{batch_dir}/rows" for batch_dir in previous_dirs)
            )
            output_df = self._latest(output_df.unionByName(existing_df))
        with self.batches.publish(batch_id, is_snapshot) as batch_dir:
            output_df.write.parquet(f"{batch_dir}/rows")

    def start(
        self, aggregates: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return (
            _build_stream_writer(aggregates, self.folder, trigger_interval)
            .outputMode("update")
            .foreachBatch(self.upsert)
            .start()
        )

    def read(self) -> DataFrame:
        batch_dirs = self.batches.since_snapshot()
        if not batch_dirs:
            raise LookupError(f"No batch has been stored in {self.folder} yet.")
        return self._latest(
            self.spark.read.parquet(*(f"{batch_dir}/rows" for batch_dir in batch_dirs))
        ).drop(_BATCH_ID_COLUMN)
