"""Pre-tokenisation and caching, to avoid re-encoding repeated pieces of text.

Text is split into pieces at the start of a whitespace run and where punctuation follows a letter. In the tokenizers
used here, no token or tokenisation decision crosses these boundaries, so pieces can be encoded independently.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywave.llm.arrays import (
    byte_membership_mask,
    build_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    ranges,
    sum_segments,
)

PUNCTUATION = '!"#$%&()*,-./:;?'

# Maps distinct pieces to their concatenated token ids and the token count per piece.
PieceEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def read_tokenizer(filename: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces, and return it with the offsets delimiting each text's pieces."""
    data, offsets = unpack_binary_array(texts)
    space_starts = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    # Non-ASCII whitespace has UTF-8 lead byte C2, E1, E2 or E3. Don't split after a character that may be whitespace.
    lead_bytes = data[np.maximum(space_starts - 3, 0)]
    may_follow_space = (data[np.maximum(space_starts - 2, 0)] == 0xC2) | (
        (lead_bytes >= 0xE1) & (lead_bytes <= 0xE3)
    )
    punct_positions = (
        np.flatnonzero(byte_membership_mask(data[1:], PUNCTUATION.encode())) + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        punct_positions[
            byte_membership_mask(
                data[punct_positions - 1], string.ascii_letters.encode()
            )
        ]
    ] = True
    is_boundary[space_starts[~may_follow_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class PieceCache:
    """Encodes texts, keeping the token ids of pieces in an LFU cache of roughly `capacity` bytes."""

    def __init__(self, encode_pieces: PieceEncoder, capacity: int = 48 << 20):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._lengths, self._uses = np.zeros((3, 0), np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        pieces, offsets = split_pieces(texts)
        encoded = pieces.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        self._forget_rarest()
        return ids, sum_segments(lengths, offsets, np.int64)

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids, lengths = self._encode_pieces(
            misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._ids = np.concatenate([self._ids, ids], dtype=np.int32)
        self._lengths = np.concatenate([self._lengths, lengths], dtype=np.int32)
        self._pieces, self._uses = pa.concat_arrays([self._pieces, misses]), np.pad(
            self._uses, (0, len(misses))
        )
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget_rarest(self) -> None:
        entry_sizes = (
            np.diff(unpack_binary_array(self._pieces)[1]) + 4 * self._lengths + 16
        )
        if entry_sizes.sum() > self._capacity:
            by_frequency = np.argsort(-self._uses, kind="stable")
            retained = by_frequency[
                np.cumsum(entry_sizes[by_frequency]) <= self._capacity * 3 // 4
            ]
            self._ids = self._ids[
                ranges(
                    lengths_to_offsets(self._lengths)[retained], self._lengths[retained]
                )
            ]
            self._pieces, self._lengths, self._uses = (
                self._pieces.take(retained),
                self._lengths[retained],
                self._uses[retained],
            )
