"""Blocks of pre-tokenized documents, so that two-pass operators split the corpus into words only once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import unpack_binary_array, factorize_keys, build_list_array
from tallywave.llm.planes import compress_planes, decompress_planes
from tallywave.llm.texts import bounded_slices, split_words

BLOCK_BYTES = 8 << 20


class WordBlock(NamedTuple):
    """Dictionary-encoded documents: their non-text columns, word counts, and words as indices into `vocabulary`.

    The vocabulary holds the 64-bit hash of each distinct word. Hashes are consistent across blocks.
    """

    documents: pa.RecordBatch
    lengths: np.ndarray
    words: np.ndarray
    vocabulary: np.ndarray


def _pack_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes, hash_indices = factorize_keys(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
    )
    codes = hash_indices[encoded.indices.to_numpy()]
    # Assign small codes to frequent words so that the high bytes are mostly zero and compress well.
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.empty(len(hashes), np.uint32)
    ranks[by_frequency] = np.arange(len(hashes))
    return pa.record_batch(
        {
            "documents": build_list_array(
                batch.drop_columns("text").to_struct_array(), np.array([len(batch)])
            ),
            "n_words": [len(codes)],
            "lengths": [compress_planes(words.counts.astype(np.uint32))],
            "words": [compress_planes(ranks[codes])],
            "vocabulary": [hashes[by_frequency].astype("<u8").tobytes()],
        }
    )


def build_word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack documents into one row per `block_bytes` of `text`, preserving their other columns.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Materialize the result before reusing it,
    because block ids are non-deterministic.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(
                unpack_binary_array(batch["text"])[1], block_bytes
            ):
                yield _pack_block(batch[part])

    passthrough_schema = docs.drop("text").schema.simpleString()
    schema = f"documents array<{passthrough_schema}>, n_words long, lengths array<binary>, words array<binary>, vocabulary binary"
    return docs.mapInArrow(pack_batches, schema).withColumn(
        "block_id", F.monotonically_increasing_id()
    )


def unpack_block(blocks: pa.RecordBatch | pa.Table, row_index: int) -> WordBlock:
    """Decode one row of `build_word_blocks` output into a `WordBlock`."""
    return WordBlock(
        pa.RecordBatch.from_struct_array(blocks["documents"][row_index].values),
        decompress_planes(blocks["lengths"][row_index].as_py()).astype(np.int64),
        decompress_planes(blocks["words"][row_index].as_py()).astype(np.int32),
        np.frombuffer(blocks["vocabulary"][row_index].as_py(), "<u8"),
    )
