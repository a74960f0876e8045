"""Spark session utilities: shared scratch storage, size checks and concurrent actions."""

from __future__ import annotations

import math
import pickle
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 256 << 20
MAX_SHARD_ROWS = 4_000_000

_USUAL_FIT_PARTITIONS = 8
_HELD_IN_MEMORY = 128 << 20
_SETUP_LOCK = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. `settings` extend or override the default configuration."""
    defaults = {
        "spark.app.name": "tallywave",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Cleaning waves concurrently generates more classes than the default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # The JVM doesn't JIT-compile larger methods, so whole-stage codegen over 100 columns would run 10x slower.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    return SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` plus `settings`. The original session is not modified."""
    # Unlike `conf.set`, constructor options also accept core settings such as the checkpoint directory.
    return SparkSession(
        spark.sparkContext,
        spark.newSession()._jsparkSession,
        spark.conf.getAll | dict(settings),
    )


def prepare_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, setting it as the checkpoint directory if none is set.

    Uses `spark.checkpoint.dir`, falling back to a subdirectory of the session's warehouse directory.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )
    with _SETUP_LOCK:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, name: str, chosen: str | None = None
) -> str:
    """Return `chosen` if provided, otherwise a unique path under the shared directory."""
    return chosen or f"{prepare_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    prepare_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata or model parameters to the driver, raising ValueError if there are more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if it has at most `limit` rows; larger inputs are shuffled."""
    checkpointed_df = checkpoint_to_shared_dir(df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= limit
        else checkpointed_df
    )


def shipped[T](
    spark: SparkSession, model: T, limit: int = MAX_BROADCAST_BYTES
) -> Callable[[], T]:
    """Broadcast a model of at most `limit` bytes and return a getter for tasks that unpickles it once per worker."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > limit:
        raise ValueError(
            f"A model of {len(pickled):,} bytes is too large to broadcast; the limit is {limit:,}."
        )
    broadcast = spark.sparkContext.broadcast({"pickled": pickled})

    def get_model() -> T:
        payload = broadcast.value
        if "model" not in payload:
            payload["model"] = pickle.loads(payload.pop("pickled"))
        return payload["model"]

    return get_model


def buffer_results[T](results: Iterable[T]) -> Iterator[T]:
    """Buffer all of a task's results before yielding any, spilling to a task-local file above the memory limit.

    Sending large results while still receiving rows fills the worker's socket in both directions and can deadlock.
    """
    with SpooledTemporaryFile(_HELD_IN_MEMORY) as spool:
        count = 0
        for count, result in enumerate(results, 1):
            pickle.dump(result, spool, pickle.HIGHEST_PROTOCOL)
        spool.seek(0)
        for _ in range(count):
            yield pickle.load(spool)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def choose_partition_count(n_rows: int, target_rows: int, max_rows: int) -> int:
    """Choose an iterative fit's partition count: one per `target_rows` up to eight, or more to stay within `max_rows`.

    Fits generate random numbers per partition, so the count depends only on the row count, never on cluster size.
    """
    return max(
        1,
        min(_USUAL_FIT_PARTITIONS, math.ceil(n_rows / target_rows)),
        math.ceil(n_rows / max_rows),
    )


def choose_shard_count(n_rows: int, multiple_of: int) -> int:
    """Round a long fit's shard count up to a multiple. Each pass waits for all tasks, so a remainder idles cores."""
    return multiple_of * max(1, math.ceil(n_rows / (multiple_of * MAX_SHARD_ROWS)))


def map_concurrently(
    spark: SparkSession, work: Callable, items: Iterable, threads: int = 8
) -> list:
    """Run `work` on every item as concurrent Spark jobs and return the results in order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions as concurrent Spark jobs and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or run results via Arrow, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
