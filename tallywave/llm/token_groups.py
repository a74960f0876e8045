"""Executor-side logic for the Jaccard similarity join: shingling, grouping similar sets and comparing groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

from tallywave.llm.arrays import (
    extend_hash,
    factorize_keys,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    sum_segments,
    value_counts,
)
from tallywave.llm.word_blocks import WordBlock

SET_SCHEMA = (
    "n_shingles long, set_id binary, signature long, tokens binary, probes array<long>"
)
GROUP_SCHEMA = (
    "group_id long, set_ids array<binary>, probes array<array<long>>, "
    "sizes array<long>, copies array<long>, token_union binary, members binary"
)
LINK_SCHEMA = "node long, root long, n_links long"

_INT64_LIST_TYPE = pa.list_(pa.int64())
_SET_ARROW_SCHEMA = pa.schema(
    {
        "set_id": pa.binary(),
        "signature": pa.int64(),
        "tokens": pa.binary(),
        "probes": _INT64_LIST_TYPE,
    }
)
_MAX_GROUP_TOKENS = 1 << 20
_MAX_GROUP_CELLS = 1 << 22
_NODE_BITS_PER_TASK = 36


class ShingleSets:
    """Sorted distinct shingles per document in a block. Document i has `keys[places[offsets[i] : offsets[i + 1]]]`."""

    def __init__(self, block: WordBlock, n_words: int):
        # Zero-pad each document so that shingles never cross documents and a short document yields one shingle.
        ends = lengths_to_offsets(block.lengths)[1:]
        hashes = np.insert(
            block.vocabulary[block.words], np.repeat(ends, n_words - 1), 0
        )
        shingles = hashes
        for shift in range(1, n_words):
            shingles = extend_hash(shingles[:-1], hashes[shift:])
        counts = np.maximum(block.lengths - n_words + 1, block.lengths > 0)
        self.keys, key_indices = factorize_keys(
            shingles[
                ranges(lengths_to_offsets(block.lengths + n_words - 1)[:-1], counts)
            ]
        )
        packed_pairs, _ = value_counts(
            lengths_to_segment_ids(counts) << 32 | key_indices
        )
        self.places = packed_pairs & 0xFFFFFFFF
        self.offsets = lengths_to_offsets(
            np.bincount(packed_pairs >> 32, minlength=len(counts))
        )

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles and their document frequencies within the block."""
        return self.keys, np.bincount(self.places, minlength=len(self.keys))


def describe_sets(
    block: WordBlock, frequencies: np.ndarray, n_words: int, threshold: Fraction
) -> pa.RecordBatch:
    """Return each document's shingle count, plus its set if it shares enough shingles to reach the threshold.

    `tokens` holds only shingles that also occur in another document. `probes` holds the rarest tokens for prefix
    filtering: any two sets that meet the threshold have a probe in common. `signature` is a MinHash.
    """
    sets = ShingleSets(block, n_words)
    sizes = np.diff(sets.offsets)
    frequencies = frequencies[sets.places]
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    n_probes = sum_segments(frequencies > 1, sets.offsets, np.int64) - min_overlap + 1
    rows = [{}] * len(sizes)
    for doc_index in np.flatnonzero(n_probes > 0):
        doc_slice = slice(sets.offsets[doc_index], sets.offsets[doc_index + 1])
        shingles = sets.keys[sets.places[doc_slice]].astype("<i8")
        is_shared = frequencies[doc_slice] > 1
        tokens = shingles[is_shared]
        by_rarity = np.argsort(frequencies[doc_slice][is_shared], kind="stable")
        rows[doc_index] = {
            "set_id": xxhash.xxh3_128_digest(shingles.tobytes()),
            "signature": tokens[0],
            "tokens": tokens.tobytes(),
            "probes": tokens[by_rarity[: n_probes[doc_index]]],
        }
    set_batch = pa.RecordBatch.from_pylist(rows, _SET_ARROW_SCHEMA)
    column_names = [
        *block.documents.column_names,
        "n_shingles",
        *set_batch.column_names,
    ]
    return pa.record_batch(
        [*block.documents.columns, pa.array(sizes), *set_batch.columns], column_names
    )


class _TokenSet(NamedTuple):
    signature: int
    set_id: bytes
    n_shingles: int
    copies: int
    tokens: bytes
    probes: np.ndarray


def _batch_by_signature(
    sets: Iterable[_TokenSet], group_size: int
) -> Iterator[list[_TokenSet]]:
    """Batch consecutive sets with the same signature, starting a new batch at the group size or token limit."""
    for _, bucket in groupby(sets, lambda member: member.signature):
        batch, n_tokens = [], 0
        for member in bucket:
            if len(batch) == group_size or n_tokens > _MAX_GROUP_TOKENS:
                yield batch
                batch, n_tokens = [], 0
            batch.append(member)
            n_tokens += member.n_shingles
        yield batch


def _encode_groups(sets: list[_TokenSet]) -> Iterator[dict]:
    """Encode sets as a token union and a membership bitmap, splitting recursively if the bitmap is too large."""
    tokens = [np.frombuffer(member.tokens, "<u8") for member in sets]
    union, columns = factorize_keys(np.concatenate(tokens))
    if len(sets) > 1 and len(sets) * len(union) > _MAX_GROUP_CELLS:
        yield from _encode_groups(sets[: len(sets) // 2])
        yield from _encode_groups(sets[len(sets) // 2 :])
        return
    membership = np.zeros((len(sets), len(union)), bool)
    membership[
        lengths_to_segment_ids([len(member_tokens) for member_tokens in tokens]),
        columns,
    ] = True
    yield {
        "set_ids": [member.set_id for member in sets],
        "probes": [member.probes for member in sets],
        "sizes": [member.n_shingles for member in sets],
        "copies": [member.copies for member in sets],
        "token_union": union.astype("<u8").tobytes(),
        "members": np.packbits(membership, axis=1).tobytes(),
    }


def build_groups(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> Iterator[pa.RecordBatch]:
    """Build groups from distinct sets sorted by signature. Member i of a group has node id `group_id + i`."""
    sets = (
        _TokenSet(*values)
        for batch in batches
        for values in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in _TokenSet._fields)
        )
    )
    next_node_id = TaskContext.get().partitionId() << _NODE_BITS_PER_TASK
    buffer = []
    n_bytes = 0
    for set_batch in _batch_by_signature(sets, group_size):
        for group in _encode_groups(set_batch):
            buffer.append({"group_id": next_node_id} | group)
            next_node_id += len(group["sizes"])
        n_bytes += sum(len(member.tokens) for member in set_batch)
        if n_bytes > 4 << 20:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


class TokenGroup(NamedTuple):
    """The fields of a group needed for similarity comparison."""

    group_id: int
    sizes: np.ndarray
    copies: np.ndarray
    token_union: bytes
    members: bytes

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """Return the binary member-by-token matrix for the given indices into the token union."""
        return np.unpackbits(
            np.frombuffer(self.members, np.uint8).reshape(len(self.sizes), -1), axis=1
        )[:, columns]


def link_matrix(
    queries: TokenGroup, target: TokenGroup, threshold: Fraction
) -> np.ndarray | None:
    """Return a boolean matrix of member pairs that meet the Jaccard threshold, or None if all queries are pruned.

    A query's overlap with the target's token union, divided by the query's size, is an upper bound on its similarity
    to any target member. Exact similarities are computed only for queries whose bound reaches the threshold.
    """
    _, query_columns, target_columns = np.intersect1d(
        np.frombuffer(queries.token_union, "<u8"),
        np.frombuffer(target.token_union, "<u8"),
        assume_unique=True,
        return_indices=True,
    )
    in_union = queries.matrix(query_columns)
    is_candidate = (
        in_union.sum(axis=1, dtype=np.int64) * threshold.denominator
        >= queries.sizes * threshold.numerator
    )
    if not is_candidate.any():
        return None
    overlap = (
        in_union[is_candidate].astype(float)
        @ target.matrix(target_columns).astype(float).T
    ).astype(np.int64)
    union = queries.sizes[is_candidate, None] + target.sizes - overlap
    linked = np.zeros((len(queries.sizes), len(target.sizes)), bool)
    linked[is_candidate] = (
        overlap * threshold.denominator >= union * threshold.numerator
    )
    if queries.group_id == target.group_id:
        # A set always matches itself, but the overlap above excludes shingles that are unique to it.
        np.fill_diagonal(linked, True)
    return linked


def _summarize_links(
    queries: TokenGroup, target: TokenGroup, linked: np.ndarray
) -> np.ndarray:
    """Aggregate links into one (node, root, n_links) record per linked member of either group.

    The root is the smallest node id in the local connected component. Each link is weighted by the number of
    copies of the neighbouring set.
    """
    query_nodes = queries.group_id + np.arange(len(queries.sizes))
    target_nodes = target.group_id + np.arange(len(target.sizes))
    query_roots = query_nodes
    sentinel = np.iinfo(np.int64).max
    while True:
        target_roots = np.minimum(
            target_nodes, np.where(linked, query_roots[:, None], sentinel).min(axis=0)
        )
        new_roots = np.minimum(
            query_nodes, np.where(linked, target_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_roots, query_roots):
            break
        query_roots = new_roots
    if queries.group_id == target.group_id:
        summary = np.stack(
            [query_nodes, query_roots, linked @ target.copies - queries.copies]
        )
    else:
        summary = np.hstack(
            [
                [query_nodes, query_roots, linked @ target.copies],
                [target_nodes, target_roots, queries.copies @ linked],
            ]
        )
    return summary[:, summary[2] > 0]


def compare_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Summarise the links within each pair of groups, given as the struct columns `queries` and `target`."""

    def iter_groups(column: pa.StructArray) -> Iterator[TokenGroup]:
        return map(
            TokenGroup,
            *(field.to_numpy(zero_copy_only=False) for field in column.flatten()),
        )

    for batch in batches:
        summaries = [
            _summarize_links(queries, target, linked)
            for queries, target in zip(
                iter_groups(batch["queries"]), iter_groups(batch["target"])
            )
            if (linked := link_matrix(queries, target, threshold)) is not None
        ]
        if summaries:
            yield pa.record_batch(
                list(np.ascontiguousarray(np.hstack(summaries))),
                ["node", "root", "n_links"],
            )
