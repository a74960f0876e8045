"""Exact deduplication of an append-only table using stateful streaming. No Python runs on the executors.

The stream aggregates by digest without a watermark, so its RocksDB state never expires. A state entry stores no
text: only the row count, the id and locator (file and row index) of the retained row, and the locator of the
reference row (`witness`), the first row seen with that digest. Any other row with the digest is compared with the
reference row byte for byte, after both are fetched by locator. Rows that differ are grouped by their full text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywave.functions.sqltext import quote
from tallywave.llm.texts import select_id_and_text
from tallywave.runtime import (
    broadcast_if_small,
    checkpoint_to_shared_dir,
    resolve_output_dir,
)
from tallywave.sources.files import VersionedOutput
from tallywave.streaming.state import with_rocksdb_state_store

_LOCATOR_EXPR = (
    "named_struct('file', _metadata.file_path, 'row', _metadata.row_index) AS locator"
)
_DECISION_SCHEMA = (
    "struct<doc_id: long, keep_id: long, group_size: long, kept: boolean, text_sha256: string, "
    "locator: struct<file: string, row: long>>"
)


def _with_row_locator(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs, F.expr(_LOCATOR_EXPR)).withColumn(
        "text", F.col("text").cast("binary")
    )


def _group_aggregates() -> list:
    return [
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    ]


class DedupStream:
    """Incrementally deduplicate the Parquet file or directory `source`, storing state and a batch log in `folder`.

    Files may be added to the source at any time, but must not change afterwards. Among rows with identical text,
    the one with the largest doc_id is retained; null ids rank lowest and the locator breaks ties, so exactly one
    row per group remains. Null text is treated as empty, and other columns aren't read. State is keyed by the first
    `digest_bytes` of the SHA-256. Digest matches are verified, so this setting only affects performance.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest_bytes: int = 16
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder
        self.digest_bytes = digest_bytes
        self.schema = spark.read.parquet(source).select("doc_id", "text").schema
        self.batches = VersionedOutput(spark, f"{folder}/batches")

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start a query that processes new files and then stops, or keeps polling if `trigger_interval` is set."""
        reader = with_rocksdb_state_store(self.spark).readStream.schema(self.schema)
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        parent, slash, name = self.source.rpartition("/")
        docs = _with_row_locator(reader.parquet(f"{parent}{slash}{{{name}}}"))
        hashed = docs.select(
            "doc_id", "locator", F.unhex(F.sha2("text", 256)).alias("sha256")
        )
        input_rows = hashed.withColumn(
            "digest", F.substring("sha256", 1, self.digest_bytes)
        )
        reference_locator = F.min(F.struct("batch_time", "locator"))["locator"].alias(
            "witness"
        )
        timestamped = input_rows.withColumn("batch_time", F.current_timestamp())
        state_rows = timestamped.groupBy("digest").agg(
            *_group_aggregates(), reference_locator
        )
        writer = input_rows.unionByName(
            state_rows, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/state")
            .foreachBatch(self._record)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DedupStream:
        """Process all currently available files and wait for completion."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's input rows, state updates and hash collision checks exactly once."""
        if batch_id in self.batches.published():
            # The aggregation only commits its state if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with self.batches.publish(batch_id) as batch_dir:
            batch.write.parquet(f"{batch_dir}/log")
            input_rows, state_rows = self._log([batch_dir])
            candidates = input_rows.join(
                state_rows.filter(F.col("group_size") > 1), "digest"
            )
            candidates.filter(F.col("locator") != F.col("witness")).write.parquet(
                f"{batch_dir}/hits"
            )
            candidates = self.spark.read.parquet(f"{batch_dir}/hits")
            self._compared(candidates).write.parquet(f"{batch_dir}/checks")
            if (
                self.spark.read.parquet(f"{batch_dir}/checks").count()
                != candidates.count()
            ):
                raise LookupError(
                    f"Rows that were read from {self.source} are no longer there."
                )

    def _log(self, batch_dirs: list[str]) -> tuple[DataFrame, DataFrame]:
        log = self.spark.read.parquet(*(f"{batch_dir}/log" for batch_dir in batch_dirs))
        is_input_row = F.col("group_size").isNull()
        return (
            log.filter(is_input_row).select("digest", "doc_id", "locator", "sha256"),
            log.filter(~is_input_row).select(
                "digest", "group_size", "keeper", "witness"
            ),
        )

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Compare each candidate duplicate with its reference row. `variant` is its text if they differ, else null.

        Candidates are salted within each digest to limit skew, and the reference row is replicated for each salt.
        """
        salted = candidates.withColumn(
            "salt", F.pmod(F.xxhash64("locator"), F.ceil(F.sqrt("group_size") / 2))
        )
        references = salted.select("digest", "salt", "witness", F.lit(True)).distinct()
        lookup_keys = salted.select(
            "digest", "salt", "locator", F.lit(False).alias("is_witness")
        ).union(references)
        source_docs = _with_row_locator(
            self.spark.read.schema(self.schema).parquet(self.source)
        )
        fetched = source_docs.join(broadcast_if_small(lookup_keys), "locator")
        window_spec = Window.partitionBy("digest", "salt").orderBy(F.desc("is_witness"))
        reference_text = F.first(F.when(F.col("is_witness"), F.col("text"))).over(
            window_spec
        )
        compared = fetched.withColumn("differs", F.col("text") != reference_text)
        checked = compared.filter(~F.col("is_witness") & F.col("differs").isNotNull())
        return checked.select(
            "digest",
            "locator",
            F.when(F.col("differs"), F.col("text")).alias("variant"),
        )

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, text_sha256 and locator for every row processed so far."""
        batch_dirs = list(self.batches.published().values())
        if not batch_dirs:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(_DECISION_SCHEMA).alias("row"))
                .select("row.*")
            )
        input_rows, state_rows = self._log(batch_dirs)
        if len(batch_dirs) > 1:
            latest = state_rows.groupBy("digest").agg(
                *(F.max(name).alias(name) for name in ("group_size", "keeper"))
            )
            state_rows = checkpoint_to_shared_dir(latest)
        rows = input_rows.join(state_rows.drop("witness"), "digest")
        checks = self.spark.read.parquet(
            *(f"{batch_dir}/checks" for batch_dir in batch_dirs)
        )
        collisions = checks.filter(F.col("variant").isNotNull())
        if not collisions.isEmpty():
            rows = rows.join(collisions, "digest", "left_anti").unionByName(
                _resolve_hash_collisions(input_rows, collisions)
            )
        return rows.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "locator",
        )


def _resolve_hash_collisions(input_rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the rows with colliding digests, with group aggregates recomputed for each distinct text."""
    colliding = input_rows.join(collisions, "digest", "left_semi").join(
        collisions.drop("digest"), "locator", "left"
    )
    rows = colliding.withColumn("content", F.struct("digest", "variant"))
    groups = checkpoint_to_shared_dir(rows.groupBy("content").agg(*_group_aggregates()))
    return rows.join(groups, "content").drop("content", "variant")


def drop_exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Deduplicate with `DedupStream`, preserving all columns. The input is first staged as Parquet in `folder`."""
    spark = docs.sparkSession
    folder = resolve_output_dir(spark, "exact-dedup", folder)
    # Nest the other columns in a struct so their names cannot shadow the file metadata column.
    other_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    nested = F.struct("doc_id", *map(quote, other_cols)).alias("others")
    docs.select("doc_id", "text", nested).write.parquet(
        f"{folder}/landed", compression="zstd"
    )
    duplicates = (
        DedupStream(spark, f"{folder}/landed", folder)
        .catch_up()
        .decisions()
        .filter(~F.col("kept"))
    )
    staged = spark.read.parquet(f"{folder}/landed").selectExpr("*", _LOCATOR_EXPR)
    deduped = staged.join(
        broadcast_if_small(duplicates.select("locator")), "locator", "left_anti"
    )
    return deduped.select(
        *(
            F.col("others")[name].alias(name) if name in other_cols else name
            for name in docs.columns
        )
    )
