"""Test the backoff language model automaton against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywave.llm.backoff_lm import score_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_words, split_words

END = b"\n"


class ReferenceBackoffModel:
    def __init__(self, texts, order, smoothing):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def events(self, text):
        tokens = (END, *split_words(text), END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.counts[(), token] + 0.5) / (
                self.histories[()] + 0.5 * (len(self.vocabulary) + 1)
            )
        pseudocount = self.smoothing * math.sqrt(max(self.histories[history], 1))
        backoff_prob = self.probability(history[1:], token)
        return (self.counts[history, token] + pseudocount * backoff_prob) / (
            self.histories[history] + pseudocount
        )

    def figures(self, text):
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.histories[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def sort_by_doc_id(rows):
    return sorted(
        (math.inf if doc_id is None else doc_id, *metrics) for doc_id, *metrics in rows
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 10**7, 8), (2, 10**7, 8), (3, 900, 64), (4, 700, 2)],
)
def test_scores_match_reference_model(spark, order, block_bytes, fan_out):
    rng = random.Random(order)
    rows = [
        (i, " ".join(generate_words(rng, rng.randrange(300), 9 + i))) for i in range(40)
    ]
    rows += EDGE_CASE_ROWS if fan_out > 2 else EDGE_CASE_ROWS[:5]
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    model = ReferenceBackoffModel(
        [text for (_, text), held_out in zip(rows, held_out_mask) if not held_out],
        order,
        2.0,
    )
    scores_df = score_documents(
        documents(spark, rows),
        F.col("doc_id") % 3 == 0,
        order,
        2.0,
        block_bytes,
        fan_out,
    )
    expected = [
        (doc_id, held_out, *model.figures(text))
        for (doc_id, text), held_out in zip(rows, held_out_mask)
    ]
    actual = [tuple(row) for row in scores_df.drop("perplexity").collect()]
    assert sort_by_doc_id(actual) == [
        pytest.approx(row, rel=1e-9) for row in sort_by_doc_id(expected)
    ]


def test_reference_probabilities_sum_to_one_for_any_history():
    model = ReferenceBackoffModel(["a b c a b", "b c", ""], order=3, smoothing=2.0)
    for history in [(), (END,), (b"a", b"b"), (b"c", b"c"), (b"new", b"b")]:
        assert sum(
            model.probability(history, token) for token in [*model.vocabulary, b"new"]
        ) == pytest.approx(1)


def test_word_order_affects_held_out_scores(spark):
    rows = [(i, "the cat sat on the mat") for i in range(1, 200)] + [
        (0, "mat the on sat cat the")
    ]
    scores = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), F.col("doc_id") < 2
        ).collect()
    }
    assert scores[1].score > scores[1].base_score == pytest.approx(scores[0].base_score)
    assert (
        scores[0].score < scores[0].base_score
        and scores[0].perplexity > scores[1].perplexity
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    [row] = score_documents(documents(spark, [(1, "a b")]), F.lit(True)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
