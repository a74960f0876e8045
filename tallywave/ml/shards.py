"""Cached or checkpointed shards of numeric rows for iterative model training."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.ml.arrays import as_matrix
from tallywave.runtime import cached, checkpoint_to_shared_dir, buffer_results

BLOCK_ROWS = 16_384

# Approximate limit on the number of partial results that a single task or collect receives.
FAN_IN = 32

_BLOCKS = "number bigint, block binary"

Totals = dict[str, np.ndarray | float]
_BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _sum_partials(partials: Iterable[bytes]) -> Totals:
    total: Totals = {}
    for partial in map(pickle.loads, partials):
        total |= {name: total.get(name, 0) + value for name, value in partial.items()}
    return total


def _serialize_totals(total: Totals) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": [TaskContext.get().partitionId()], "total": [pickle.dumps(total)]}
    )


def _merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _serialize_totals(
        _sum_partials(
            partial.as_py() for batch in batches for partial in batch["total"]
        )
    )


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk the arrays in the batches' first column into matrices of `BLOCK_ROWS` rows. The last may be smaller."""
    remainder = None
    for batch in batches:
        rows = (
            as_matrix(batch[0])
            if remainder is None
            else np.vstack([remainder, as_matrix(batch[0])])
        )
        *full_blocks, remainder = np.split(
            rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS)
        )
        yield from full_blocks
    if remainder is not None:
        yield remainder


def _compress_block(block: np.ndarray) -> bytes:
    """Compress a block losslessly to save memory. Encoded inputs (mostly 0, 1 and small codes) compress well."""
    serialized = pickle.dumps(block)
    return pickle.dumps(
        (pa.compress(serialized, "zstd", asbytes=True), len(serialized))
    )


def _decompress_block(compressed: pa.Buffer) -> np.ndarray:
    return pickle.loads(pa.decompress(*pickle.loads(compressed), codec="zstd"))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_no, block in enumerate(
        buffer_results(map(_compress_block, blocks_of(batches)))
    ):
        yield pa.record_batch({"number": [block_no], "block": [block]})


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _decompress_block(block.as_buffer())
        for batch in batches
        for block in batch["block"]
    )


class Shards:
    """Partitions stored as numbered blocks of at most `BLOCK_ROWS` rows, which a task reads one at a time."""

    def __init__(
        self, blocks: DataFrame, count: int, reader: _BlockReader = _unpack_blocks
    ):
        self.blocks = blocks
        self.count = count
        self._read = reader

    @cached_property
    def n_blocks(self) -> int:
        """The number of blocks in the largest shard."""
        return (self.blocks.agg(F.max("number")).first()[0] or 0) + 1

    def stretches(self, n_blocks: int) -> list[Shards]:
        """Split the shards into consecutive chunks of at most `n_blocks` blocks per shard."""
        if self.n_blocks <= n_blocks:
            return [self]
        starts = range(0, self.n_blocks, n_blocks)
        block_no = F.col("number")
        return [
            Shards(
                self.blocks.filter(block_no.between(start, start + n_blocks - 1)),
                self.count,
            )
            for start in starts
        ]

    def redealt(
        self,
        split_block: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]],
        count: int,
    ) -> Shards:
        """Split each block into numbered blocks with `split_block`, then repartition by number into `count` shards."""

        def split_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for numbered_blocks in buffer_results(
                [*split_block(block)] for block in _unpack_blocks(batches)
            ):
                block_numbers, sub_blocks = zip(*numbered_blocks)
                yield pa.record_batch(
                    {
                        "number": block_numbers,
                        "block": [*map(_compress_block, sub_blocks)],
                    }
                )

        return Shards(
            self.blocks.mapInArrow(split_partition, _BLOCKS).repartition(
                count, "number"
            ),
            count,
        )

    def total(
        self,
        summarise: Callable[[Iterator[np.ndarray], int], Totals],
        merged: bool = False,
    ) -> Totals:
        """Call `summarise(blocks, shard_no)` on every shard and sum the results with a fixed-order tree reduction.

        With `merged`, the final sum also runs on an executor, so only one result is collected, at the cost of
        an extra stage.
        """
        reader = self._read

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_totals(
                summarise(reader(batches), TaskContext.get().partitionId())
            )

        schema = "shard bigint, total binary"
        partials_df, n_partitions = (
            self.blocks.mapInArrow(summarise_partition, schema),
            self.count,
        )
        while n_partitions > (1 if merged else FAN_IN):
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partials_df = (
                partials_df.repartition(n_partitions, "shard")
                .sortWithinPartitions("shard")
                .mapInArrow(_merge_totals, schema)
            )
        return _sum_partials(row.total for row in partials_df.collect())


def shards_from_partitions(df: DataFrame, values: Column) -> Shards:
    """Use a stored table's existing partitions as shards of the array `values`, for aggregation with `total`.

    Nothing is shuffled or cached. Blocks are built by the same Python worker that aggregates them.
    """
    return Shards(
        df.select(values.alias("values")), df.rdd.getNumPartitions(), blocks_of
    )


def _repartition_into_blocks(
    df: DataFrame, values: Column, order: Column, count: int
) -> DataFrame:
    partitioned_df = df.repartition(count, order).sortWithinPartitions(order)
    return partitioned_df.select(values.alias("values")).mapInArrow(
        _pack_blocks, _BLOCKS
    )


@contextmanager
def sharded(
    df: DataFrame, values: Column, order: Column, count: int
) -> Iterator[Shards]:
    """Repartition rows into `count` shards by the hash column `order`, and cache the array `values` in that order.

    A shard lost to an executor failure is recomputed deterministically.
    """
    with cached(_repartition_into_blocks(df, values, order, count)) as blocks:
        yield Shards(blocks, count)


def materialize_shards(
    df: DataFrame, values: Column, order: Column, count: int
) -> Shards:
    """Build the same shards as `sharded`, but checkpoint them to the shared directory for compute-bound passes.

    Any free core can process a checkpointed shard. A cached shard waits for the executor that holds it, so an
    executor with too many shards becomes a straggler in every pass. Checkpointing also avoids replanning the
    upstream query on each pass.
    """
    return Shards(
        checkpoint_to_shared_dir(_repartition_into_blocks(df, values, order, count)),
        count,
    )
