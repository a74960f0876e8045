"""Exact corpus-wide counts of hashed n-grams, joined back to each document block that contains them.

With one row per n-gram, this aggregation and join would shuffle many times the corpus size. Instead, each block
pre-aggregates its n-grams and sends each hash range as one compressed row to the group that sums that range. The
response contains only the totals, in request order. A frequent n-gram therefore costs one entry per block, and
nothing is broadcast or collected.

A block never sends more than `fan_out` rows, so rows stay large. A corpus that needs more ranges than that is
aggregated in several steps, each of which merges about `fan_out` senders and narrows the range. At every step, a
group holds about as many keys as one block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import factorize_keys, lengths_to_offsets
from tallywave.llm.planes import compress_planes, decompress_planes
from tallywave.llm.word_blocks import WordBlock, unpack_block
from tallywave.llm.workspace import Workspace
from tallywave.runtime import union_all

FAN_OUT = 8192

# Maps a block to its distinct 64-bit keys in ascending order and their counts within the block.
BlockCounter = Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]

_REQUEST_SCHEMA = (
    "recipient long, sender long, gaps array<binary>, counts array<binary>"
)
_RESPONSE_SCHEMA = "recipient long, first_key binary, totals array<binary>"
_BYTE_PLANES_TYPE = pa.list_(pa.binary())


def _pack_counts(counts: np.ndarray) -> list[bytes]:
    return compress_planes(counts.astype(np.min_scalar_type(int(counts.max()))))


def _partition_requests(
    sender: int,
    group_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_bits: int,
    open_bits: int,
) -> pa.Table:
    """Range-partition sorted keys across the groups of the next aggregation step.

    A group id has `n_bits` bits: the prefix of its keys, followed by `open_bits` salt bits shared by its senders.
    """
    prefix_bits = n_bits - open_bits
    range_ids = (
        keys >> np.uint64(64 - prefix_bits)
        if prefix_bits
        else np.zeros(len(keys), np.uint64)
    )
    boundaries = [0, *(np.flatnonzero(np.diff(range_ids)) + 1).tolist(), len(keys)]
    parts = [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]
    recipients = [
        int(range_ids[part.start]) << open_bits | group_id % (1 << open_bits)
        for part in parts
    ]
    return pa.table(
        {
            "recipient": pa.array(recipients, pa.int64()),
            "sender": pa.array([sender] * len(parts), pa.int64()),
            "gaps": pa.array(
                [
                    compress_planes(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in parts
                ],
                _BYTE_PLANES_TYPE,
            ),
            "counts": pa.array(
                [_pack_counts(counts[part]) for part in parts], _BYTE_PLANES_TYPE
            ),
        }
    )


class _MergedRequests:
    """The requests to one group, merged into distinct `keys` with summed `counts`."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(decompress_planes(deltas.as_py())) for deltas in requests["gaps"]
        ]
        counts = np.concatenate(
            [decompress_planes(counts.as_py()) for counts in requests["counts"]]
        )
        self._senders = requests["sender"]
        self._first_keys = [int(keys[0]).to_bytes(8, "big") for keys in request_keys]
        self._offsets = lengths_to_offsets([len(keys) for keys in request_keys])
        self.keys, self._places = factorize_keys(np.concatenate(request_keys))
        self.counts = np.bincount(self._places, counts)

    def answer(self, totals: np.ndarray) -> pa.Table:
        packed = [
            _pack_counts(totals[self._places[start:stop]])
            for start, stop in pairwise(self._offsets)
        ]
        return pa.table(
            {
                "recipient": self._senders,
                "first_key": self._first_keys,
                "totals": packed,
            }
        )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    parts = [
        decompress_planes(totals.as_py())
        for totals in responses.sort_by("first_key")["totals"]
    ]
    return np.concatenate([np.zeros(0), *parts])


def _resolve_requests(
    requests: DataFrame, n_bits: int, open_bits: int, step_bits: int
) -> DataFrame:
    """Return the totals for one step's requests. While `open_bits` > 0, groups only have partial sums, so recurse."""
    next_open_bits = max(open_bits - step_bits, 0)

    def compute_totals(group_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(group_requests)
        return merged.answer(merged.counts)

    def forward_requests(group_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(group_requests)
        group_id = group_requests["recipient"][0].as_py()
        return _partition_requests(
            group_id, group_id, merged.keys, merged.counts, n_bits, next_open_bits
        )

    def relay_responses(group_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(group_requests).answer(_unpack_totals(responses))

    groups = requests.groupBy("recipient")
    if not open_bits:
        return groups.applyInArrow(compute_totals, _RESPONSE_SCHEMA)
    responses = _resolve_requests(
        groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        n_bits,
        next_open_bits,
        step_bits,
    )
    return groups.cogroup(responses.groupBy("recipient")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _emit_requests(
    count: BlockCounter, n_bits: int, open_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block_id"].to_pylist()):
            group_id = xxhash.xxh3_64_intdigest(block_id.to_bytes(8))
            yield from _partition_requests(
                block_id, group_id, *count(unpack_block(batch, row)), n_bits, open_bits
            ).to_batches()


def apply_with_corpus_counts(
    blocks: DataFrame,
    counters: Sequence[BlockCounter],
    func: Callable[[WordBlock, np.ndarray], pa.RecordBatch],
    schema: str,
    ws: Workspace,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply `func(block, totals)` to each block in a materialized table of word blocks and return the output rows.

    `totals` holds the corpus-wide counts of the block's keys, concatenated in counter order. Each counter's responses
    are materialized before the next starts, so only one counter's much larger requests are on disk at a time.
    """
    n_words, max_block_words = blocks.agg(F.sum("n_words"), F.max("n_words")).first()
    n_bits = math.ceil(math.log2(n_words / max_block_words)) if max_block_words else 0
    step_bits = max(fan_out.bit_length() - 1, 1)
    open_bits = max(n_bits - step_bits, 0)

    def aggregate_counts(counter_idx: int, count: BlockCounter) -> DataFrame:
        requests = blocks.mapInArrow(
            partial(_emit_requests, count, n_bits, open_bits), _REQUEST_SCHEMA
        )
        return ws.store(
            _resolve_requests(requests, n_bits, open_bits, step_bits)
        ).withColumn("counter_no", F.lit(counter_idx))

    def apply_to_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals = [
            _unpack_totals(responses.filter(pc.equal(responses["counter_no"], i)))
            for i in range(len(counters))
        ]
        return pa.table(func(unpack_block(block, 0), np.concatenate(totals)))

    responses = union_all(starmap(aggregate_counts, enumerate(counters)))
    return (
        blocks.groupBy("block_id")
        .cogroup(responses.groupBy("recipient"))
        .applyInArrow(apply_to_block, schema)
    )
