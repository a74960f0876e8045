"""Benchmark decontamination using a word-level Aho-Corasick automaton.

The patterns are all word n-grams of the benchmark's questions and answers. Each text is scanned once, regardless
of the number of patterns, and every match is mapped back to code point offsets in the original text.
A benchmark too large for one automaton is sharded, and merging the per-shard matches gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import (
    unpack_binary_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    value_counts,
)
from tallywave.llm.automaton import ROOT_STATE, FailureAutomaton
from tallywave.llm.spans import merge_overlapping_spans
from tallywave.llm.texts import (
    Words,
    select_id_and_text,
    map_texts,
    split_words,
    text_or_empty,
)
from tallywave.llm.workspace import workspace
from tallywave.runtime import broadcast_if_small, collect_bounded, shipped, union_all

MAX_AUTOMATON_BYTES = 128 << 20
MAX_PARTS = 10_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]++"
_BYTES_PER_STATE = 20
_BYTES_PER_PATTERN = 40
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}, word_spans: {_SPANS_SCHEMA}>"


def _build_automaton(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_symbols: int
):
    """Return the automaton for the patterns `symbols[start : start + length]` and each pattern's final state.

    The trie is built breadth-first. A new state's failure link is the transition on its symbol from its parent's
    failure state, which is always in an already built level. The root transitions to state 1 + s on each symbol s.
    """
    alphabet = np.arange(n_symbols, dtype=np.int32)
    root_states = np.full(n_symbols + 1, ROOT_STATE, np.int32)
    automaton = FailureAutomaton(
        root_states[1:], alphabet, alphabet + 1, root_states, memory=1
    )
    states = symbols[starts].astype(np.int64) + 1
    for depth in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        arcs, arc_indices = np.unique(
            states[active] * n_symbols + symbols[starts[active] + depth],
            return_inverse=True,
        )
        parents, labels = np.divmod(arcs, n_symbols)
        children = len(automaton.failures) + np.arange(len(arcs))
        failures, _ = automaton.step(automaton.failures[parents], labels)
        states[active] = children[arc_indices]
        old = automaton.sources, automaton.labels, automaton.targets, automaton.failures
        extended = (
            np.concatenate(parts, dtype=np.int32)
            for parts in zip(old, (parents, labels, children, failures))
        )
        automaton = FailureAutomaton(*extended, memory=depth + 1)
    return automaton, states


class _PatternScanner:
    """An automaton and its output tables. Pattern p is an n-gram of `lengths[p]` words from the benchmark `items`."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = split_words(texts, _SEPARATORS)
        encoded = words.values.dictionary_encode()
        n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        window_to_text = lengths_to_segment_ids(n_windows)
        starts = ranges(lengths_to_offsets(words.counts)[:-1], n_windows)
        lengths = np.minimum(words.counts, window)[window_to_text]
        # One extra symbol at the end of the alphabet represents all out-of-vocabulary words.
        self.vocabulary = encoded.dictionary
        self.automaton, ends = _build_automaton(
            encoded.indices.to_numpy(), starts, lengths, len(self.vocabulary) + 1
        )
        final_states, first_windows, patterns = np.unique(
            ends, return_index=True, return_inverse=True
        )
        self.lengths = lengths[first_windows]

        # Build the output links: the longest pattern ending in each state, and each pattern's longest suffix pattern.
        self.longest = np.full(len(self.automaton.failures), -1, np.int32)
        self.longest[final_states] = np.arange(len(final_states))
        for _ in range(self.automaton.memory):
            self.longest = np.where(
                self.longest < 0, self.longest[self.automaton.failures], self.longest
            )
        self.next_longest = self.longest[self.automaton.failures[final_states]]

        self.item_ids = item_ids.drop_null().unique().sort()
        items = (
            pc.index_in(item_ids, self.item_ids)
            .fill_null(-1)
            .to_numpy()[window_to_text]
        )
        outputs, _ = value_counts((patterns << 32 | items)[items >= 0])
        self.items = outputs & 0xFFFFFFFF
        self.item_offsets = lengths_to_offsets(
            np.bincount(outputs >> 32, minlength=len(final_states))
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, _SEPARATORS)
        oov_symbol = len(self.vocabulary)
        text_offsets = lengths_to_offsets(words.counts)[:-1]
        symbols = (
            pc.index_in(words.values, self.vocabulary).fill_null(oov_symbol).to_numpy()
        )
        # Insert an out-of-vocabulary symbol before each text so that matches cannot cross text boundaries.
        states, _ = self.automaton.traverse(
            np.insert(symbols, text_offsets, oov_symbol)
        )
        patterns = self.longest[np.delete(states, text_offsets + np.arange(len(texts)))]
        last_words = np.flatnonzero(patterns >= 0)
        patterns = patterns[last_words]
        rows = np.searchsorted(text_offsets, last_words, side="right") - 1

        # Merge overlapping matches into a single span.
        first_words = np.minimum.accumulate(
            (last_words - self.lengths[patterns] + 1)[::-1]
        )[::-1]
        is_start = first_words > np.concatenate([[-1], last_words])[:-1]
        first_words = first_words[is_start]
        last_words = last_words[np.roll(is_start, -1)]
        span_rows = rows[is_start]
        offsets = text_offsets[span_rows]
        fields = {
            "n_words": words.counts,
            "n_hit": np.bincount(
                span_rows, last_words - first_words + 1, len(texts)
            ).astype(np.int64),
            "item_ids": self._items(rows, patterns, len(texts)),
            "spans": _to_char_spans(texts, words, span_rows, first_words, last_words),
            "word_spans": _build_span_lists(
                first_words - offsets, last_words + 1 - offsets, span_rows, len(texts)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _items(self, rows: np.ndarray, patterns: np.ndarray, n_rows: int) -> pa.Array:
        """Return, for each row, the item ids of its matched patterns and of any patterns that are their suffixes."""
        matches = [np.zeros(0, np.int64)]
        while len(rows):
            matches.append(rows << 32 | patterns)
            patterns = self.next_longest[patterns]
            rows = rows[patterns >= 0]
            patterns = patterns[patterns >= 0]
        rows, patterns = np.divmod(value_counts(np.concatenate(matches))[0], 1 << 32)
        starts = self.item_offsets[patterns]
        counts = self.item_offsets[patterns + 1] - self.item_offsets[patterns]
        row_items, _ = value_counts(
            np.repeat(rows, counts) << 32 | self.items[ranges(starts, counts)]
        )
        return build_list_array(
            self.item_ids.take(row_items & 0xFFFFFFFF),
            np.bincount(row_items >> 32, minlength=n_rows),
        )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int
) -> pa.Array:
    spans = pa.record_batch({"start": starts, "end": ends}).to_struct_array()
    return build_list_array(spans, np.bincount(rows, minlength=n_rows))


def _to_char_spans(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> pa.Array:
    """Convert word spans to code point spans by subtracting preceding UTF-8 continuation bytes from byte offsets."""
    data, offsets = unpack_binary_array(texts)
    last_lengths = pc.binary_length(words.values.take(last_words)).to_numpy()
    byte_offsets = np.stack(
        [
            offsets[rows],
            words.starts[first_words],
            words.starts[last_words] + last_lengths,
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    return _build_span_lists(starts - text_starts, ends - text_starts, rows, len(texts))


def _parts(items: DataFrame, window: int, max_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into one or more shards so that no shard's automaton exceeds `max_bytes`."""
    # Upper bound on size: each word starts at most one pattern, and each pattern adds at most one state per word.
    n_words = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long")
    text_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    size = text_bytes + n_words * (_BYTES_PER_PATTERN + window * _BYTES_PER_STATE)
    total_size, max_item_size = (
        value or 0 for value in items.agg(F.sum(size), F.max(size)).first()
    )
    if max_item_size > max_bytes:
        raise ValueError(
            f"A benchmark text needs {max_item_size:,} bytes, but one automaton may take {max_bytes:,}."
        )
    if total_size <= max_bytes:
        return [items]
    n_shards = math.ceil(total_size / max_bytes)
    while True:
        shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        sizes = dict(
            collect_bounded(
                items.groupBy(shard_col).agg(F.sum(size)),
                MAX_PARTS,
                "parts of the benchmark",
            )
        )
        if max(sizes.values()) <= max_bytes:
            return [items.filter(shard_col == shard_id) for shard_id in sorted(sizes)]
        n_shards = math.ceil(n_shards * max(sizes.values()) / max_bytes)


def _find_matches(items: DataFrame, window: int) -> Column:
    """What one automaton of the items finds in `text`."""
    table = items.toArrow()
    scanner = _PatternScanner(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), window
    )
    get_scanner = shipped(items.sparkSession, scanner)
    return map_texts(
        lambda texts: get_scanner().scan(texts),
        text_or_empty(),
        _MATCHES_SCHEMA,
        batch_bytes=8 << 20,
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _merge_matches(matches: DataFrame, other_matches: DataFrame) -> DataFrame:
    """Merge the matches from all shards. A word matched by several shards is counted once."""

    def concat_matches(name: str) -> Column:
        return F.concat(name, F.coalesce(f"later_{name}", F.array()))

    word_spans = merge_overlapping_spans(concat_matches("word_spans"))
    merged_columns = {
        "n_hit": F.aggregate(
            word_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "item_ids": F.array_sort(F.array_distinct(concat_matches("item_ids"))),
        "spans": merge_overlapping_spans(concat_matches("spans")),
    }
    return matches.join(other_matches, "digest", "left").withColumns(merged_columns)


class BenchmarkMatcher:
    """Match documents against a benchmark, a table of `item_id` and `text_columns` such as question and answer.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A pattern is any
    `window` consecutive words of one text, or the whole text if it is shorter. Null texts and texts without words
    produce no patterns. Rows with the same id form one item; rows with a null id still match, but report no item id.
    An empty benchmark matches nothing.

    Each automaton is built on the driver and broadcast, so it is limited to `max_bytes`. It needs about 240 bytes
    per word for a window of ten, and a single text over the limit raises ValueError. If the benchmark fits in one
    automaton, there is no shuffle and the documents may be a streaming DataFrame. Otherwise each additional shard
    costs one more pass over the texts, with identical results.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window: int = 10,
        text_columns: Sequence[str] = ("text",),
        max_bytes: int = MAX_AUTOMATON_BYTES,
    ):
        if window < 1:
            raise ValueError("A window needs at least one word.")
        text = F.explode(F.array(*map(text_or_empty, text_columns))).alias("text")
        items = benchmark.select(
            F.col("item_id").cast("string").alias("item_id"), text
        ).distinct()
        first_shard, *self._later_parts = _parts(items, window, max_bytes)
        self._window = window
        self._first_findings = _find_matches(first_shard, window)

    def _later_hits(self, docs: DataFrame) -> DataFrame:
        """What the parts after the first find, by the text's digest. Tasks hold one automaton at a time."""

        def scan_shard(shard: DataFrame) -> DataFrame:
            matches = docs.select(
                _text_digest(), _find_matches(shard, self._window).alias("found")
            ).select("digest", "found.*")
            return ws.store(
                matches.filter(F.col("n_hit") > 0).dropDuplicates(["digest"])
            )

        names = ("item_ids", "spans", "word_spans")
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(f"later_{name}") for name in names
        ]
        with workspace(docs.sparkSession) as ws:
            return ws.deliver(
                union_all(map(scan_shard, self._later_parts))
                .groupBy("digest")
                .agg(*agg_exprs),
                "benchmark-hits",
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row with doc_id, n_words, n_hit, item_ids and spans.

        `n_hit` counts the words covered by any match, and `item_ids` lists the matched items, sorted as strings.
        `spans` holds the start and exclusive end of each run of overlapping matches, as code point offsets in the
        original text. A null text has no words.
        """
        scanned = select_id_and_text(
            docs, _text_digest(), self._first_findings.alias("found")
        )
        matches = scanned.select("doc_id", "digest", "found.*")
        if self._later_parts:
            matches = _merge_matches(matches, self._later_hits(docs))
        return matches.select("doc_id", "n_words", "n_hit", "item_ids", "spans")

    def uncontaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows with no benchmark match, preserving all columns."""
        clean_docs = docs.filter(self._first_findings["n_hit"] == 0)
        if not self._later_parts:
            return clean_docs
        matched_digests = broadcast_if_small(self._later_hits(docs).select("digest"))
        return (
            clean_docs.select(_text_digest(), F.struct("*").alias("row"))
            .join(matched_digests, "digest", "left_anti")
            .select("row.*")
        )
