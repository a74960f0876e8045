"""Tests for the neural network's gradients, its training schedule and the jobs that use it."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywave.ml import shards
from tallywave.ml.encoding import EmbeddingIndexer, FeatureEncoder, ContinuousEncoder
from tests.support import rows, values


def test_tree_reduced_shard_totals_are_unchanged_after_unpersist(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 2)

    def summarise_shard(blocks, shard_no):
        block_list = list(blocks)
        return {
            "sum": sum(block.sum() for block in block_list),
            "blocks": len(block_list),
            "first": block_list[0][0, 0],
        }

    with shards.sharded(
        spark.range(100_000), F.array(F.col("id") * 1.0), F.xxhash64("id"), 5
    ) as sharded_data:
        totals = sharded_data.total(summarise_shard)
        sharded_data.blocks.unpersist(blocking=True)
        assert sharded_data.total(summarise_shard) == totals
    assert (totals["sum"], totals["blocks"]) == (sum(range(100_000)), 10)
