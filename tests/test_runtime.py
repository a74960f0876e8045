"""Tests for scratch directories, size limits and cloned sessions."""

import types
from pathlib import Path

import pytest

from tallywave import runtime
from tallywave.sources.files import scratch_dir


def test_output_dir_defaults_to_shared_checkpoint_dir(spark):
    assert runtime.resolve_output_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_dir_falls_back_to_warehouse_dir(master):
    checkpoint_dirs = []
    context = types.SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = types.SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs://node/warehouse"}
    )
    assert (
        [runtime.prepare_shared_dir(session)]
        == checkpoint_dirs
        == ["hdfs://node/warehouse/checkpoints"]
    )


def test_scratch_dir_is_removed_after_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_dir(spark) as temp_dir:
        spark.range(3).write.parquet(f"{temp_dir}/table")
        raise ZeroDivisionError
    assert Path(temp_dir).parent.exists() and not Path(temp_dir).exists()


def test_size_checks_never_truncate(spark):
    with pytest.raises(ValueError, match="at most 9 things"):
        runtime.collect_bounded(spark.range(10), 9, "things")
    for limit, expect_broadcast in ((10, True), (9, False)):
        df = runtime.broadcast_if_small(spark.range(10), limit)
        assert (
            df.count() == 10
            and ("broadcast" in df._jdf.queryExecution().analyzed().toString())
            == expect_broadcast
        )


def test_model_is_sent_to_executors_only_within_size_limit(spark):
    get_model = runtime.shipped(spark, {"offset": 5}, limit=100)
    assert spark.sparkContext.range(3).map(
        lambda x: x + get_model()["offset"]
    ).collect() == [5, 6, 7]
    with pytest.raises(ValueError, match="too large"):
        runtime.shipped(spark, bytes(101), limit=100)


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    parent = runtime.clone_session(
        spark,
        {"spark.sql.files.maxRecordsPerFile": "7", "spark.checkpoint.dir": "other"},
    )
    clone = runtime.clone_session(parent, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert (
        clone.conf.get("spark.checkpoint.dir")
        == "other"
        != spark.conf.get("spark.checkpoint.dir")
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (clone, parent)
    ] == ["3", "8"]


@pytest.mark.parametrize("count", [0, 1, 50])
def test_buffer_results_preserves_order_with_or_without_spill(monkeypatch, count):
    monkeypatch.setattr(runtime, "_HELD_IN_MEMORY", 1000)
    results = [bytes([i]) * 100 for i in range(count)]
    assert list(runtime.buffer_results(iter(results))) == results
