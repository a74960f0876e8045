"""Spark sessions configured for stateful streaming. These settings are fixed once a query has a checkpoint."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallywave.runtime import clone_session

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


def with_few_state_partitions(spark: SparkSession) -> SparkSession:
    """Clone the session with few shuffle partitions, since every micro-batch commits every state partition.

    Use this when map-side aggregation reduces the input to a few dozen keys, such as US states or months.
    """
    return clone_session(spark, {"spark.sql.shuffle.partitions": "4"})


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Clone the session with a memory-bounded RocksDB state store, for state that grows with the data."""
    conf = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": "true",
        # With fallocate enabled, each partition preallocates megabytes of local disk regardless of its state size.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
    }
    return clone_session(spark, conf)
