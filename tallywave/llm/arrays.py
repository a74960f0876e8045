"""Vector helpers for lists of unequal length and for 64-bit hash keys, as used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its length, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sums of the rows between consecutive offsets, which must span all rows. An empty run sums to 0."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(filled), *values.shape[1:]), dtype or values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    is_new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    return is_new


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = np.flatnonzero(run_start_mask(ordered))
    return ordered[starts], np.diff(starts, append=len(ordered))


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hash keys in ascending order, and the place of each given key among them.

    Sorting values is much faster than sorting positions, so the positions ride in the keys' low bits. Hashes
    rarely agree in all the other bits, which leaves next to nothing for the stable sort that follows.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).view(
        np.int64
    )
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        repair = np.argsort(ordered, kind="stable")
        order, ordered = order[repair], ordered[repair]
    is_new = run_start_mask(ordered)
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered[is_new], places


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """True where a byte is one of the members."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def extend_hash(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences, from those of their prefixes and of their last items."""
    mixed = prefixes * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed += items
    mixed *= _GOLDEN_RATIO
    return mixed


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Consecutive runs of values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of lists, and the offsets between the lists. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes between consecutive offsets as an Arrow column, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offsets between its values. A null value is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
