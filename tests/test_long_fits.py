"""Tests for sharding large datasets during model fitting."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from tallywave.ml import shards
from tallywave.ml.encoding import ContinuousEncoder


def test_pack_blocks_consumes_all_input_before_yielding_first_block(monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 2)
    batches = (pa.record_batch({"values": [[i, 0.5]]}) for i in range(9))
    packed_blocks = shards._pack_blocks(batches)
    first_block = next(packed_blocks)
    assert next(batches, None) is None
    assert np.vstack(
        [*shards._unpack_blocks([first_block, *packed_blocks])]
    ).tolist() == [[i, 0.5] for i in range(9)]
