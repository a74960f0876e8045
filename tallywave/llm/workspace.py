"""Intermediate storage for multi-step operators, kept in the shared directory to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallywave.runtime import resolve_output_dir, clone_session
from tallywave.sources.files import scratch_dir

# Rows can be megabytes in size, so limit batches by bytes. Shuffle files can be removed once a step is materialized.
_SESSION_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _materialize_parquet(
    df: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


class Workspace:
    """Stores intermediate tables and reads them in a cloned session, leaving the caller's config unchanged."""

    def __init__(self, spark: SparkSession, temp_dir: str):
        self._caller = spark
        self._session = clone_session(spark, _SESSION_CONFIG)
        self._folder = temp_dir

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame for the lifetime of the workspace."""
        return _materialize_parquet(
            df, f"{self._folder}/{uuid.uuid4().hex}", self._session
        )

    def deliver(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result to a table that outlives the workspace, and return it in the caller's session."""
        return _materialize_parquet(
            df, resolve_output_dir(self._caller, name), self._caller
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace scoped to the `with` block."""
    with scratch_dir(spark) as temp_dir:
        yield Workspace(spark, temp_dir)
