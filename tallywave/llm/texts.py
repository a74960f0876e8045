"""Helpers for processing text columns within a task: size-bounded batching and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import build_binary_array, unpack_binary_array, run_start_mask

WHITE_SPACE = b" \t\n\v\f\r"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name collisions with other input columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice rows into evenly sized batches of at most `limit` elements, give or take a row. Rows are never split."""
    total = max(int(offsets[-1]), 1)
    batch_ids = np.minimum(offsets[:-1], total - 1) * -(-total // limit) // total
    boundaries = [*np.flatnonzero(run_start_mask(batch_ids)).tolist(), len(batch_ids)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in batches of roughly `batch_bytes`. Requires no shuffle."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batch_slices = bounded_slices(unpack_binary_array(texts)[1], batch_bytes)
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices]
        )

    return F.arrow_udf(apply_in_batches, return_type)(text)


class Words(NamedTuple):
    """The words in a batch of texts, their byte offsets in the concatenated texts, and the word count per text."""

    values: pa.Array
    starts: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on ASCII separators, lowercasing ASCII letters only."""
    data, offsets = unpack_binary_array(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    starts = np.flatnonzero(is_word_start)
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    values = build_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return Words(values, starts, np.diff(np.searchsorted(starts, offsets)))
