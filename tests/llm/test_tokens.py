"""Tests for BPE and token files, using the tokenizers library as the reference."""

import json
import random
from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywave.llm.bpe import BytePairCodec, BytePairTables
from tallywave.llm.pieces import PieceCache, read_tokenizer
from tallywave.llm.queries import BYTE_LEVEL_TOKENIZER, WORD_END_TOKENIZER
from tallywave.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from tallywave.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts, documents

TEXT_FRAGMENTS = [
    *"the The ing aaaa 's 'll ' ! , - ... 12 0000 é é ΟΔΟΣ İ ß 日本語 😀 ՘".split(),
    *["<|endoftext|>", "<|startoftext|>", "<|"],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        "　",
    ],
]


def make_edge_case_rows():
    rng = random.Random(0)
    rows = [
        (3 * i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for i in range(500)
    ]
    long_words = [
        "a" * 5001,
        "".join(rng.choices("abcdefgh", k=30_000)),
        " " * 3000 + "x",
        "=-" * 2000,
    ]
    return [*rows, *enumerate(long_words, start=5000), *EDGE_CASE_ROWS]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def tables():
    return BytePairTables(read_tokenizer(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, read_tokenizer(BYTE_LEVEL_TOKENIZER))


def test_round_trip_returns_reference_ids_and_original_text(spark, codec, library):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    ids_per_doc = [
        library.encode(text, add_special_tokens=False).ids for _, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), pack_token_ids(ids), text)
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    )
    assert (
        collect_row_counts(codec.round_trip(documents(spark, make_edge_case_rows())))
        == expected
    )
    assert codec.round_trip(documents(spark, [])).collect() == []
    assert collect_row_counts(
        documents(spark, make_edge_case_rows()),
        "doc_id",
        codec.decode(codec.encode(F.col("text"))),
    ) == Counter(rows)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_for_arbitrary_text(tables, library, texts):
    assert tables.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_token_pair_is_compatible_iff_retokenizing_preserves_it(tables, library):
    pairs = (
        np.random.default_rng(0)
        .integers(0, [[600], [6000], [50_256]], (3, 20_000))
        .reshape(-1, 2)
    )
    pairs = np.vstack([pairs, np.arange(3000).repeat(2).reshape(-1, 2)])
    retokenized = [
        library.model.tokenize("".join(map(library.id_to_token, pair)))
        for pair in pairs
    ]
    expected = [
        [token.id for token in tokens] == pair.tolist()
        for tokens, pair in zip(retokenized, pairs)
    ]
    assert (
        tables.compatible(*pairs.T, np.full(len(pairs), tables.never)).tolist()
        == expected
    )


def test_encode_words_falls_back_to_merge_only_when_needed(tables, monkeypatch):
    merge_calls, original_merge = [], tables.merge
    monkeypatch.setattr(
        tables,
        "merge",
        lambda data, words: merge_calls.append(data.tobytes())
        or original_merge(data, words),
    )
    tables.encode_words([" the", " backtracking", " speculatively"])
    assert merge_calls == [b" speculatively"]


def test_decode_matches_reference_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(limit) for _ in range(12)]
        for limit in (256, 50_257, 60_000)
        for _ in range(50)
    ]
    df = create_small_dataframe(
        spark,
        [(ids,) for ids in [*id_lists, [], None, [None, -1, 64]]],
        "ids array<int>",
    )
    decoded = [row[0] for row in df.select(codec.decode(F.col("ids"))).collect()]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTables(read_tokenizer(WORD_END_TOKENIZER))


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_bytes(pieces):
        return np.array(list("".join(pieces).encode()), int), np.array(
            [len(piece.encode()) for piece in pieces], int
        )

    cache = PieceCache(encode_as_bytes, capacity=300)
    for _, text in make_edge_case_rows()[:100]:
        ids, lengths = cache.encode(pa.array([text, None]))
        assert (bytes(ids.tolist()), lengths.tolist()) == (
            text.encode(),
            [len(text.encode()), 0],
        )


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (WORD_END_TOKENIZER, {}),
        (BYTE_LEVEL_TOKENIZER, {}),
        (BYTE_LEVEL_TOKENIZER, {"normalizer": {"type": "Prepend", "prepend": "_"}}),
    ],
)
def test_token_files_store_reference_ids_in_order(spark, tmp_path, name, changes):
    tokenizer_json = json.dumps(json.loads(read_tokenizer(name)) | changes)
    rows = make_edge_case_rows()
    output_dir = tmp_path / "a b"
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        tokenizer_json,
        end_id=2,
        block_ids=1000,
        n_shards=4,
    )
    encode = partial(
        Tokenizer.from_str(tokenizer_json).encode, add_special_tokens=False
    )
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = Counter(
        (doc_id, pack_token_ids([*encode(text or "").ids, 2])) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.packed_ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    shards = [
        ShardReader(pa.OSFile(str(path)))
        for path in sorted(output_dir.glob("shards/*.bin"))
    ]
    packed_shard_ids = b"".join(
        pack_token_ids(shard.read(0, shard.n_ids)) for shard in shards
    )
    assert packed_shard_ids == b"".join(row.packed_ids for row in stored)


@pytest.mark.parametrize(
    ("listed", "expected"), [([], []), ([(7, None)], [(7, 0, 1, pack_token_ids([2]))])]
)
def test_empty_input_round_trips_despite_partial_shard_from_failed_write(
    spark, tmp_path, listed, expected
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards/0000000-unfinished.bin").write_bytes(b"made up for the test")
    write_token_files(
        documents(spark, listed),
        str(tmp_path),
        read_tokenizer(WORD_END_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == expected


@pytest.mark.parametrize(("n_ids", "id_bytes"), [(1, 1), (300, 2), (333, 4)])
def test_shard_stores_one_frame_per_byte_plane_and_detects_corruption(n_ids, id_bytes):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, n_ids)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, block_ids=100, id_bytes=id_bytes)
    for chunk in np.array_split(ids, 4):
        writer.append(chunk)
    writer.finish()
    data = sink.getvalue().to_pybytes()
    assert np.array_equal(
        ShardReader(pa.BufferReader(data)).read(n_ids // 3, n_ids - n_ids // 3),
        ids[n_ids // 3 :],
    )
    assert zstandard.decompress(data) == bytes((ids[:100] % 256).tolist())
    with pytest.raises(ValueError, match="complete shard"):
        ShardReader(pa.BufferReader(data[:-1]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(data[:9] + bytes([data[9] ^ 1]) + data[10:])).read(
            0, 1
        )
