"""Language-model scoring with a weighted backoff automaton over all n-grams in the training documents.

The probability of word w given history h is (c(hw) + a(h) P(w | h')) / (c(h) + a(h)), where h' is h without its
first word and a(h) = smoothing * sqrt(c(h)) is the mass reserved for unseen continuations of h. The unigram
probability is (c(w) + 0.5) / (N + 0.5 (V + 1)), which reserves mass for one unknown word. No n-grams are pruned.

Each history is a state and each n-gram is an arc weighted by its log-probability. Each state also has a failure arc
to h' with weight log(a(h) / (c(h) + a(h))). The full automaton is larger than the corpus and is never materialised:
each document block receives the counts for its reachable states and arcs, then builds and traverses that subset.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import (
    extend_hash,
    factorize_keys,
    lengths_to_offsets,
    sum_segments,
)
from tallywave.llm.automaton import ROOT_STATE, FailureAutomaton
from tallywave.llm.corpus_counts import FAN_OUT, apply_with_corpus_counts
from tallywave.llm.texts import select_id_and_text
from tallywave.llm.word_blocks import WordBlock, unpack_block, build_word_blocks
from tallywave.llm.workspace import workspace

# A block's sub-automaton uses about thirty times as much memory as its text.
BLOCK_BYTES = 5 << 20

# Words never contain whitespace, so no word has this hash. The boundary symbol ends one document and serves as
# the initial history of the next.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _add_boundary_symbols(block: WordBlock) -> np.ndarray:
    """Return the block's word ids with a boundary symbol (id = vocabulary size) before and after each document."""
    return np.insert(
        block.words, lengths_to_offsets(block.lengths), len(block.vocabulary)
    )


def _find_ngram_occurrences(
    block: WordBlock, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes, plus each occurrence's index into them and its end position.

    N-grams never cross a document boundary.
    """
    symbols = _add_boundary_symbols(block)
    vocabulary = np.append(block.vocabulary, _BOUNDARY_HASH)
    if n == 1:
        keys, inverse = factorize_keys(vocabulary)
        return keys, inverse[symbols], np.arange(len(symbols))
    hashes = vocabulary[symbols]
    ends = np.arange(1, len(hashes))
    keys = extend_hash(hashes[:-1], hashes[1:])
    for _ in range(2, n):
        can_extend = hashes[ends] != _BOUNDARY_HASH
        ends = ends[can_extend] + 1
        keys = extend_hash(keys[can_extend], hashes[ends])
    return *factorize_keys(keys), ends


def _count_training_ngrams(block: WordBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram hashes in the block and their counts in its training documents."""
    keys, inverse, ends = _find_ngram_occurrences(block, n)
    is_training_doc = ~block.documents["held_out"].to_numpy(zero_copy_only=False)
    is_training_token = np.concatenate(
        [[False], np.repeat(is_training_doc, block.lengths + 1)]
    )
    return keys, np.bincount(inverse[is_training_token[ends]], minlength=len(keys))


class _NGramIndex:
    """Ids for a block's distinct n-grams, assigned from 1 by length and then by hash; 0 is the empty n-gram.

    `ending[n, i]` is the id of the n-gram ending at position i, or 0 if it would extend into the previous document.
    """

    def __init__(self, block: WordBlock, order: int):
        self.boundary = len(block.vocabulary)
        self.symbols = _add_boundary_symbols(block)
        self.ending = np.zeros((order + 1, len(self.symbols)), np.int32)
        for n in range(1, order + 1):
            _, inverse, ends = _find_ngram_occurrences(block, n)
            self.ending[n, ends] = inverse + self.ending[n - 1].max() + 1


def _compile_automaton(
    ngrams: _NGramIndex, counts: np.ndarray, unigram_mass: float, smoothing: float
) -> FailureAutomaton:
    """Build the sub-automaton reachable from a block. `counts` holds the corpus counts, indexed by n-gram id."""
    order = len(ngrams.ending) - 1
    history, suffix, label, target = np.zeros((4, len(counts)), np.int32)
    probability = np.ones(len(counts))
    is_arc = counts > 0
    backoff_mass = smoothing * np.sqrt(np.maximum(counts, 1))
    for n in range(1, order + 1):
        end_by_id = np.zeros(len(counts), np.int32)
        end_by_id[ngrams.ending[n]] = np.arange(len(ngrams.symbols), dtype=np.int32)
        ids = np.flatnonzero(end_by_id[1:]) + 1
        ends = end_by_id[ids]
        history[ids], suffix[ids] = (
            ngrams.ending[n - 1, ends - 1],
            ngrams.ending[n - 1, ends],
        )
        label[ids] = ngrams.symbols[ends]
        if n == 1:
            probability[ids] = (counts[ids] + 0.5) / unigram_mass
            is_arc[ids] = True
        else:
            unseen_mass = backoff_mass[history[ids]]
            history_counts = counts[history[ids]]
            probability[ids] = (
                counts[ids] + unseen_mass * probability[suffix[ids]]
            ) / (history_counts + unseen_mass)
        is_state = (
            (counts[ids] > 0)
            & (n < order)
            & ((n == 1) | (label[ids] != ngrams.boundary))
        )
        target[ids] = np.where(is_state, ids, target[suffix[ids]])
    return FailureAutomaton(
        sources=history[is_arc],
        labels=label[is_arc],
        targets=target[is_arc],
        failures=suffix,
        memory=order - 1,
        arc_weights=np.log10(probability[is_arc]),
        failure_weights=np.log10(backoff_mass / (counts + backoff_mass)),
    )


def _score_block(
    block: WordBlock,
    totals: np.ndarray,
    order: int,
    unigram_mass: float,
    smoothing: float,
) -> pa.RecordBatch:
    ngrams = _NGramIndex(block, order)
    counts = np.insert(totals, ROOT_STATE, 0)
    _, weights = _compile_automaton(ngrams, counts, unigram_mass, smoothing).traverse(
        ngrams.symbols
    )
    token_counts = counts[ngrams.ending[1, 1:]]
    offsets = lengths_to_offsets(block.lengths + 1)
    return pa.record_batch(
        {
            "doc_id": block.documents["doc_id"],
            "held_out": block.documents["held_out"],
            "n_tokens": block.lengths + 1,
            "n_known": sum_segments(token_counts > 0, offsets, np.int64),
            "base_score": sum_segments(
                np.log10((token_counts + 0.5) / unigram_mass), offsets
            ),
            "score": sum_segments(weights[1:], offsets),
        }
    )


def _count_training_tokens(blocks_df: DataFrame) -> tuple[int, int]:
    """Return the total and distinct token counts of the training documents."""

    def count_tokens(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                tokens, counts = _count_training_ngrams(
                    unpack_block(batch, row_index), n=1
                )
                yield pa.record_batch(
                    {
                        "token": tokens[counts > 0].view(np.int64),
                        "n": counts[counts > 0],
                    }
                )

    counts_df = (
        blocks_df.mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("n"), F.count("*")).first()
    return n_tokens or 0, n_distinct


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: float = 20.0,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train a word n-gram model on the rows where `held_out` is false or null, then score every row.

    To score one corpus against another, union them and mark the first as held out. Text is split on ASCII
    whitespace, A-Z is lowercased, and an end token is appended. Words and n-grams are identified by 64-bit hashes.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (unigram log10 probability), score (log10 probability) and perplexity. Null or empty text yields
    only the end token. Duplicate rows are each counted. With no training rows, every token is out of vocabulary
    and all scores are 0. Other columns are ignored, and `block_bytes` and `fan_out` do not affect the result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("The order must be at least 1 and the smoothing above 0.")
    input_df = select_id_and_text(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    with workspace(docs.sparkSession) as scratch:
        blocks_df = scratch.store(build_word_blocks(input_df, block_bytes))
        n_tokens, n_distinct = _count_training_tokens(blocks_df)
        unigram_mass = n_tokens + 0.5 * (n_distinct + 1)
        scores_df = apply_with_corpus_counts(
            blocks_df,
            [partial(_count_training_ngrams, n=n) for n in range(1, order + 1)],
            partial(
                _score_block,
                order=order,
                unigram_mass=unigram_mass,
                smoothing=smoothing,
            ),
            _SCORES_SCHEMA,
            scratch,
            fan_out,
        )
        scores_df = scratch.deliver(scores_df, "lm-scores")
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
