"""Binary storage for token ids: fixed-size blocks, split into byte planes that are compressed separately with zstd.

Directory layout:

    shards/*.bin     token ids for one range of documents per file, sorted by doc_id;
    documents/       a Parquet table of doc_id, shard, position (token offset within the shard) and n_tokens;
    manifest.json    the ordered shards and their token counts. Written last.

A shard consists of chunks, a chunk index and a trailer. Each chunk stores one block of ids as one zstd frame per
byte plane, least significant first. The index stores the start offset of every frame and the end offset of the last
as little-endian 64-bit integers. The trailer stores the id count (64 bits), ids per block and bytes per id
(32 bits each) and the magic bytes `TWPLANE1`. This allows random access to any range of ids.
"""

from __future__ import annotations

import json
import string
import struct
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywave.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
)
from tallywave.llm.pieces import PUNCTUATION, PieceCache
from tallywave.llm.planes import compress_planes, decompress_planes
from tallywave.llm.texts import bounded_slices, select_id_and_text
from tallywave.runtime import collect_bounded, shipped
from tallywave.sources.files import qualify_path, read_json, write_json

MAX_SHARDS = 1_000_000

_TRAILER_FORMAT = "<QII8s"
_MAGIC_BYTES = b"TWPLANE1"
_BATCH_BYTES = 8 << 20
_PIECES_PER_CALL = 256


class ShardWriter:
    """Writes one shard to an open stream, buffering at most one block of ids."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, id_bytes: int):
        self.n_ids = 0
        self._stream, self._block_ids = stream, block_ids
        self._pending = np.zeros(0, f"<u{id_bytes}")
        self._frame_sizes = []

    def append(self, ids: np.ndarray) -> None:
        """Append ids to the buffer and flush any full blocks."""
        self.n_ids += len(ids)
        pending = np.concatenate([self._pending, ids.astype(self._pending.dtype)])
        *full_blocks, self._pending = np.split(
            pending, range(self._block_ids, len(pending) + 1, self._block_ids)
        )
        for block in full_blocks:
            self._write_chunk(block)

    def _write_chunk(self, block: np.ndarray) -> None:
        self._frame_sizes += [
            self._stream.write(frame) for frame in compress_planes(block)
        ]

    def finish(self) -> None:
        """Flush any partial block, then write the chunk index and the trailer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        self._stream.write(
            lengths_to_offsets(self._frame_sizes).astype("<u8").tobytes()
        )
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                self.n_ids,
                self._block_ids,
                self._pending.itemsize,
                _MAGIC_BYTES,
            )
        )


class ShardReader:
    """Random-access reader for one shard. Needs no Spark session, so it can also be used in a training loop."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("This is not a complete shard of token ids.")
        self.n_ids, self._block_ids, self._id_bytes, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_size = 8 * (-(-self.n_ids // self._block_ids) * self._id_bytes + 1)
        self._index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), "<i8"
        )
        self._file, self._latest = file, (None, None)

    def _block(self, block_index: int) -> np.ndarray:
        if self._latest[0] != block_index:
            offsets = self._index[block_index * self._id_bytes :][: self._id_bytes + 1]
            chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = [chunk[start:end] for start, end in pairwise(offsets - offsets[0])]
            self._latest = block_index, decompress_planes(frames)
        return self._latest[1]

    def read(self, position: int, n_ids: int) -> np.ndarray:
        """Read `n_ids` ids starting at `position`. The range must be non-empty and within the shard."""
        size, end = self._block_ids, position + n_ids
        if not 0 <= position < end <= self.n_ids:
            raise IndexError(
                f"The shard has {self.n_ids} ids, so none from {position} to {end}."
            )
        starts = range(position - position % size, end, size)
        return np.concatenate(
            [
                self._block(start // size)[max(position - start, 0) : end - start]
                for start in starts
            ]
        )


class _LibraryEncoder:
    """Wrapper for the tokenizers library that caches encodings per piece when the config is known to allow it."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._json = json.dumps(config)
        self._by_pieces = _supports_piecewise_encoding(config)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_apart)

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return (
            self._cache.encode(texts)
            if self._by_pieces
            else self._encode_apart(texts.to_pylist())
        )


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether every tokenizer step is known not to depend on context across piece boundaries."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    word_pattern = {
        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    }
    first_split, *_ = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    splits_on_words = (
        first_split.get("pattern") == word_pattern
        and first_split["behavior"] == "Removed"
    )
    splits_on_words |= (
        first_split.get("use_regex", False) and not first_split["add_prefix_space"]
    )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "NFD"},
        {"type": "Lowercase"},
        collapse_whitespace,
    ]
    delimiters = set(PUNCTUATION + string.whitespace)
    return (
        splits_on_words
        and all(
            step in safe_normalizers
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["rstrip"] or set(token["content"]) & delimiters
            for token in config["added_tokens"]
        )
    )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_json: str,
    end_id: int,
    block_ids: int = 1 << 16,
    n_shards: int | None = None,
) -> None:
    """Tokenize each document and write the token ids to a new directory.

    `tokenizer_json` is the content of the tokenizer's JSON file. The only special token added is `end_id` after each
    document, so null or empty text encodes to `end_id` alone. Rows are sorted by doc_id, nulls first, with a text
    hash as the tiebreaker. Duplicate rows are kept and other columns are ignored. Empty input produces no shards.

    `n_shards` defaults to one shard per shuffle partition. Each task attempt writes its own file, and the manifest
    lists only files from successful attempts.
    """
    spark = docs.sparkSession
    encoder = shipped(spark, _LibraryEncoder(tokenizer_json))
    shards_uri = qualify_path(spark, f"{output_dir}/shards")
    id_bytes = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    ).itemsize

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        file_system.create_dir(shards_dir)
        shard_name = (
            f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}.bin"
        )
        with file_system.open_output_stream(f"{shards_dir}/{shard_name}") as stream:
            writer = ShardWriter(stream, block_ids, id_bytes)
            for batch in chain([first_batch], batches):
                for part in bounded_slices(
                    unpack_binary_array(batch["text"])[1], _BATCH_BYTES
                ):
                    ids, lengths = encoder().encode(batch["text"][part])
                    positions = writer.n_ids + lengths_to_offsets(lengths + 1)[:-1]
                    writer.append(
                        np.insert(
                            ids.view(np.uint32), lengths_to_offsets(lengths)[1:], end_id
                        )
                    )
                    columns = [
                        batch["doc_id"][part],
                        pa.repeat(shard_name, len(lengths)),
                        positions,
                        lengths + 1,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "shard", "position", "n_tokens"]
                    )
            writer.finish()

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*[n_shards] * bool(n_shards), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    index_df = sorted_df.mapInArrow(
        write_shard, "doc_id long, shard string, position long, n_tokens long"
    )
    index_df.write.parquet(f"{output_dir}/documents")
    sizes_df = (
        spark.read.parquet(f"{output_dir}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
    )
    shard_sizes = dict(
        sorted(map(tuple, collect_bounded(sizes_df, MAX_SHARDS, "shards")))
    )
    write_json(
        spark, f"{output_dir}/manifest.json", {"end_id": end_id, "shards": shard_sizes}
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (global token offset), n_tokens and packed_ids.

    `packed_ids` holds the ids, including the end id, as little-endian unsigned 32-bit integers. Requires no shuffle.
    """
    shard_sizes = read_json(spark, f"{input_dir}/manifest.json")["shards"]
    shards_uri = qualify_path(spark, f"{input_dir}/shards")
    shard_starts = shipped(
        spark,
        dict(zip(shard_sizes, lengths_to_offsets(list(shard_sizes.values())).tolist())),
    )

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        for batch in batches:
            for shard_name in batch["shard"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["shard"], shard_name))
                positions = rows["position"].to_numpy()
                lengths = rows["n_tokens"].to_numpy()
                with file_system.open_input_file(f"{shards_dir}/{shard_name}") as file:
                    reader = ShardReader(file)
                    for part in bounded_slices(
                        4 * lengths_to_offsets(lengths), _BATCH_BYTES
                    ):
                        ids = np.concatenate(
                            [*map(reader.read, positions[part], lengths[part])],
                            dtype="<u4",
                        )
                        packed = build_binary_array(
                            ids, 4 * lengths_to_offsets(lengths[part])
                        ).cast(pa.binary())
                        columns = [
                            rows["doc_id"][part],
                            shard_starts()[shard_name] + positions[part],
                            lengths[part],
                            packed,
                        ]
                        yield pa.record_batch(
                            columns, ["doc_id", "start", "n_tokens", "packed_ids"]
                        )

    index_df = spark.read.parquet(f"{input_dir}/documents")
    return index_df.mapInArrow(
        read_documents, "doc_id long, start long, n_tokens long, packed_ids binary"
    )
