"""Byte-level BPE using speculative tokenization and verification.

Greedy longest match proposes tokens for a word. A token sequence is a valid BPE encoding if and only if every
adjacent pair is (Berglund and van der Merwe, 2023), which is checked by traversing their merge trees. Only words
with an incompatible pair fall back to byte-by-byte merging. All three steps are vectorized across words.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tallywave.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
    sum_segments,
)
from tallywave.llm.pieces import PieceCache
from tallywave.llm.texts import bounded_slices, select_id_and_text, map_texts
from tallywave.runtime import shipped

# Byte-level pre-tokenization pattern. It splits text into words, and merges never cross word boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BATCH_BYTES = 4 << 20


def _build_char_to_byte_map() -> dict[int, int]:
    """Map escaped vocabulary characters to bytes: 256 + n is the n-th non-visible Latin-1 byte; others are literal."""
    escaped_bytes = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    return {256 + i: byte for i, byte in enumerate(escaped_bytes)}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class BytePairTables:
    """Array-backed BPE vocabulary. The bytes of token t are `data[offsets[t] : offsets[t + 1]]`.

    The merge with rank r combines `lefts[r]` and `rights[r]` into `results[r]`. `born[t]` is the rank of the merge
    that produces t, or -1 if there is none.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        self.unescape = _build_char_to_byte_map()
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max([*vocabulary.values(), *self.specials.values()]) + 1)
        for name, token in (vocabulary | self.specials).items():
            tokens[token] = (
                name.encode()
                if name in self.specials
                else name.translate(self.unescape).encode("latin-1")
            )
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = lengths_to_offsets([*map(len, tokens)])
        self.byte_tokens = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self.lefts, self.rights, self.results = np.array(merge_rules).T.copy()
        self.never = len(merge_rules)
        self.born = np.full(len(tokens), -1)
        self.born[self.results] = ranks = np.arange(len(merge_rules))
        max_child_ranks = np.maximum(self.born[self.lefts], self.born[self.rights])
        if (self.born[self.results] != ranks).any() or (max_child_ranks >= ranks).any():
            raise ValueError(
                "Every token must come from one merge, after the merges of its parts."
            )
        self._build_trie({tokens[token]: token for token in self._reachable_tokens()})

    def _reachable_tokens(self) -> np.ndarray:
        """Return the tokens whose bytes encode back to the same token. Only these may be proposed."""
        reachable = np.zeros(len(self.born), bool)
        reachable[self.byte_tokens] = True
        is_compatible = self.compatible(self.lefts, self.rights, np.arange(self.never))
        for left, right, result in zip(
            *(ids[is_compatible] for ids in (self.lefts, self.rights, self.results))
        ):
            reachable[result] = reachable[left] and reachable[right]
        return np.flatnonzero(reachable)

    def _build_trie(self, tokens: dict[bytes, int]) -> None:
        """Build the token trie. Node 0 is the root, and edge e, keyed by 256 * parent + byte, leads to node e + 1."""
        prefixes = sorted(
            {token[:length] for token in tokens for length in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.trie_edges = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self.trie_tokens = np.array([tokens.get(prefix, -1) for prefix in prefixes])

    @cached_property
    def _merges(self) -> pd.Index:
        return pd.Index(self.lefts * len(self.born) + self.rights)

    def ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or the sentinel `never` if the pair has no merge rule."""
        ranks = self._merges.get_indexer(lefts * len(self.born) + rights)
        return np.where(ranks < 0, self.never, ranks)

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        longest = np.empty(len(starts), np.int64)
        indices = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        positions = starts
        while len(indices):
            nodes = self.trie_edges.get_indexer(256 * nodes + data[positions]) + 1
            tokens = self.trie_tokens[nodes]
            longest[indices[tokens >= 0]] = tokens[tokens >= 0]
            active = (nodes > 0) & (positions + 1 < ends[indices])
            indices = indices[active]
            nodes = nodes[active]
            positions = positions[active] + 1
        return longest

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match. Return the token starting at each byte, or -1."""
        proposal = np.full(len(data), -1)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions) > 64:
            proposal[positions] = tokens = self._longest_matches(data, positions, ends)
            positions = positions + self.offsets[tokens + 1] - self.offsets[tokens]
            positions, ends = positions[positions < ends], ends[positions < ends]
        # The last few words may be very long, so match at all of their remaining byte positions in one call.
        remaining = ranges(positions, ends - positions)
        lengths = ends - positions
        longest = self._longest_matches(data, remaining, np.repeat(ends, lengths))
        token_lengths = (self.offsets[longest + 1] - self.offsets[longest]).tolist()
        i = 0
        while i < len(remaining):
            proposal[remaining[i]] = longest[i]
            i += token_lengths[i]
        return proposal

    def compatible(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge below its rank limit would cross the token boundary.

        The merges that built the pair are undone in reverse order. The two tokens exposed at the boundary were
        adjacent until the merge just undone, so a lower-ranked merge between them would have been applied first.
        Ties in rank go to the leftmost pair.
        """
        is_compatible = np.ones(len(lefts), bool)
        pairs = np.arange(len(lefts))
        while len(pairs):
            crosses = self.ranks(lefts, rights) < rank_limits
            is_compatible[pairs[crosses]] = False
            left_ranks = self.born[lefts]
            right_ranks = self.born[rights]
            active = ~crosses & (np.maximum(left_ranks, right_ranks) >= 0)
            left_is_later = left_ranks > right_ranks
            lefts = np.where(left_is_later, self.rights[left_ranks], lefts)[active]
            rights = np.where(left_is_later, rights, self.lefts[right_ranks])[active]
            pairs = pairs[active]
            rank_limits = np.where(left_is_later, left_ranks, right_ranks + 1)[active]
        return is_compatible

    def failing_words(
        self, proposal: np.ndarray, byte_to_word: np.ndarray
    ) -> np.ndarray:
        """Return the indices of words with an incompatible pair of adjacent tokens. May contain duplicates."""
        starts = np.flatnonzero(proposal >= 0)
        tokens = proposal[starts]
        word_ids = byte_to_word[starts]
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        return word_ids[
            pairs[
                ~self.compatible(
                    tokens[pairs], tokens[pairs + 1], np.full(len(pairs), self.never)
                )
            ]
        ]

    def merge(self, data: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Run exact BPE and return the token starting at each byte, or -1.

        Each pass applies the lowest-ranked merge in each word.
        """
        merged = np.full(len(data), -1)
        starts = np.arange(len(data))
        tokens = self.byte_tokens[data]
        ranks = np.full(len(data), self.never)
        changed = np.ones(len(data), bool)
        while len(tokens):
            stale = np.flatnonzero(
                (changed[:-1] | changed[1:]) & (words[:-1] == words[1:])
            )
            ranks[stale] = self.ranks(tokens[stale], tokens[stale + 1])
            word_starts = np.flatnonzero(run_start_mask(words))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(words)),
            )
            active = min_ranks < self.never
            merged[starts[~active]] = tokens[~active]
            to_merge = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run of identical tokens, so merge every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - run_start) % 2 == 0]
            changed = np.zeros(len(tokens), bool)
            tokens[to_merge], changed[to_merge], active[to_merge + 1] = (
                self.results[ranks[to_merge]],
                True,
                False,
            )
            ranks[to_merge] = self.never
            keep = np.flatnonzero(active)
            starts = starts[keep]
            tokens = tokens[keep]
            words = words[keep]
            ranks = ranks[keep]
            changed = changed[keep]
        return merged

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words into flat token ids and per-word token counts. Special tokens map to their ids."""
        column = pa.array(words, pa.large_string())
        data, offsets = unpack_binary_array(column)
        byte_to_word = lengths_to_segment_ids(np.diff(offsets))
        needs_fallback = np.zeros(len(words), bool)
        tokens = self.propose(data, offsets)
        needs_fallback[self.failing_words(tokens, byte_to_word)] = True
        fallback_positions = np.flatnonzero(needs_fallback[byte_to_word])
        tokens[fallback_positions] = self.merge(
            data[fallback_positions], byte_to_word[fallback_positions]
        )
        if not self.specials.keys().isdisjoint(words):
            special_ids = np.array([self.specials.get(word, -1) for word in words])
            tokens[special_ids[byte_to_word] >= 0] = -1
            tokens[offsets[:-1][special_ids >= 0]] = special_ids[special_ids >= 0]
        return tokens[tokens >= 0], sum_segments(tokens >= 0, offsets, np.int64)

    @cached_property
    def _special_texts(self) -> regex.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _split(self, piece: str) -> list[str]:
        if any(special in piece for special in self.specials):
            parts = self._special_texts.split(piece)
            return [
                word
                for i, part in enumerate(parts)
                for word in ([part] if i % 2 else self._split(part))
            ]
        if piece.lstrip().isprintable():
            return _PRETOKENIZE_PATTERN.findall(piece)
        # Regex engines disagree on recently added Unicode characters, so use the one the vocabulary was trained with.
        words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(piece)
        return [
            word.translate(self.unescape).encode("latin-1").decode()
            for word, _ in words
        ]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = [], [0]
        for piece in pieces:
            words += self._split(piece)
            offsets.append(len(words))
        ids, lengths = self.encode_words(words)
        return ids, sum_segments(lengths, np.array(offsets))

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces, capacity=16 << 20)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return build_list_array(*self._cache.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids, offsets = unpack_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self.born))
        ids = np.where(in_vocab, ids, 0)
        lengths = np.diff(self.offsets)[ids] * in_vocab
        raw = build_binary_array(
            self.data[ranges(self.offsets[ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in raw.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )


class BytePairCodec:
    """Column functions for a byte-level BPE tokenizer, built from the contents of its JSON file.

    Output matches the tokenizers library without added special tokens, truncation or padding; a special token that
    appears literally in the text is encoded as its id. Null text encodes to no ids, and a null list decodes to an
    empty string. Rows are processed independently with no shuffle, and both directions support streaming.
    """

    def __init__(self, spark: SparkSession, tokenizer_json: str):
        self._tables = shipped(spark, BytePairTables(tokenizer_json))

    def encode(self, text: Column) -> Column:
        """Encode a text column as an array<int> of token ids."""
        get_tables = self._tables
        return map_texts(
            lambda texts: get_tables().encode(texts), text, "array<int>", _BATCH_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. Null and unknown ids are skipped."""
        get_tables = self._tables

        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = bounded_slices(unpack_list_array(id_lists)[1], _BATCH_BYTES // 4)
            return pa.concat_arrays(
                [get_tables().decode(id_lists[chunk]) for chunk in chunks]
            )

        return F.arrow_udf(decode, "string")(F.array_compact(ids))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode every text: one row per input row with doc_id, n_tokens, packed_ids and decoded.

        `packed_ids` holds the ids as little-endian unsigned 32-bit integers. Other columns are ignored.
        """
        get_tables = self._tables

        def encode_and_decode(batches):
            for batch in batches:
                for chunk in bounded_slices(
                    unpack_binary_array(batch["text"])[1], _BATCH_BYTES
                ):
                    id_lists = get_tables().encode(batch["text"][chunk])
                    ids, offsets = unpack_list_array(id_lists)
                    packed = build_binary_array(ids.astype("<u4"), 4 * offsets).cast(
                        pa.binary()
                    )
                    columns = [
                        batch["doc_id"][chunk],
                        np.diff(offsets),
                        packed,
                        get_tables().decode(id_lists),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "n_tokens", "packed_ids", "decoded"]
                    )

        schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
        return select_id_and_text(docs).mapInArrow(encode_and_decode, schema)
