"""PII detection with weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans. Regex, gazetteer and context labeling functions vote on each, or abstain.
Expectation-maximisation estimates their reliabilities from their agreement, and the resulting soft labels train
a logistic span classifier, which is applied as a column expression. Both models are fitted on every candidate in the
corpus, aggregated into counts of the few distinct feature vectors. Only those counts are shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.label_model import (
    estimate_reliabilities,
    fit_soft_label_regression,
    posterior,
)
from tallywave.llm.personal_data_kinds import (
    DISTRACTORS,
    IMPERSONAL_WORDS,
    PII_KINDS,
    PiiKind,
)
from tallywave.llm.spans import let, replace_spans
from tallywave.llm.texts import select_id_and_text, text_or_empty
from tallywave.runtime import collect_bounded

THRESHOLD = 0.6

_CONTEXT_LENGTH = 48
_CHUNK_SIZE = 64
_NO_VOTE_PROBABILITY = 0.05


def _ends_with_cue(cues: str, left_context: Column) -> Column:
    """Check whether the text before a span ends with a cue word, optionally followed by fillers such as `is`."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})({cues})(\W+(am|at|el|id|is|le|me|no|number|on|to|us)){{0,2}}\W*$"
    )


def _vote(condition: Column, label: int) -> Column:
    return F.when(condition, label).otherwise(0)


def _checksum_vote(kind: PiiKind, value: Column, _: Column) -> Column:
    return F.when(kind.checksum(value), 1).otherwise(-1) if kind.checksum else F.lit(0)


# Each labeling function takes the PII kind, the span's text and its left context.
LABELERS: dict[str, Callable[[PiiKind, Column, Column], Column]] = {
    "regex_format": lambda kind, value, _: _vote(value.rlike(kind.strict), 1),
    "regex_checksum": _checksum_vote,
    "regex_filler": lambda kind, value, _: _vote(
        value.rlike(r"(\w)\1{5}|^(\p{L}++) \2\b"), -1
    ),
    "gazetteer_personal": lambda kind, value, _: _vote(value.rlike(kind.gazetteer), 1),
    "gazetteer_impersonal": lambda kind, value, _: _vote(
        value.rlike(rf"(?i)\b({IMPERSONAL_WORDS})(\b|_)"), -1
    ),
    "context_cue": lambda kind, _, left_context: _vote(
        _ends_with_cue(kind.cues, left_context), 1
    ),
    "context_distractor": lambda kind, _, left_context: _vote(
        _ends_with_cue(DISTRACTORS, left_context), -1
    ),
}
_SHAPE_PATTERNS = (r"[0-9]", r"\p{Lu}", r"\p{Ll}", " ", "^.{16}")
_N_FEATURES = len(LABELERS) + len(_SHAPE_PATTERNS) + len(PII_KINDS)


def _array_sum(numbers: Column, initial_value: float = 0) -> Column:
    return F.aggregate(numbers, F.lit(initial_value), lambda acc, x: acc + x)


def _array_cumsum(numbers: Column) -> Column:
    """Return the cumulative sum of a non-empty array. Works in chunks to avoid repeatedly copying a long array."""

    def prefix_sums(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def cumsum_chunks(chunks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(F.transform(chunks, lambda chunk: _array_sum(chunk)), F.lit(0)),
            1,
            F.size(chunks),
        )
        return F.flatten(
            F.zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(
                    prefix_sums(chunk, offset), 2, _CHUNK_SIZE
                ),
            )
        )

    chunk_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CHUNK_SIZE))
    return let(
        F.transform(chunk_starts, lambda start: F.slice(numbers, start, _CHUNK_SIZE)),
        cumsum_chunks,
    )


def _build_candidate(
    kind: PiiKind, value: Column, left_context: Column, end: Column
) -> Column:
    votes = [labeler(kind, value, left_context) for labeler in LABELERS.values()]
    shape_features = [value.rlike(pattern).cast("int") for pattern in _SHAPE_PATTERNS]
    return F.struct(
        F.lit(kind.name).alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        kind.certain(value).alias("certain"),
        F.array(
            *votes, *shape_features, *(F.lit(int(other is kind)) for other in PII_KINDS)
        ).alias("features"),
    )


def _extract_candidates(kind: PiiKind, text: Column) -> Column:
    """Extract one PII kind's candidates in order, deriving offsets from the lengths of the matches and gaps."""

    def build_match(value: Column, gap: Column) -> Column:
        left_context = F.right(gap, F.lit(_CONTEXT_LENGTH))
        length = F.length(gap) + F.length(value)
        return F.struct(
            value.alias("value"), left_context.alias("before"), length.alias("length")
        )

    def build_if_valid(match: Column, end: Column) -> Column:
        return F.when(
            kind.admits(match["value"]),
            _build_candidate(kind, match["value"], match["before"], end),
        )

    def locate_candidates(values: Column) -> Column:
        matches = F.zip_with(
            values, F.slice(F.split(text, kind.pattern), 1, F.size(values)), build_match
        )
        candidates = let(
            matches,
            lambda items: F.zip_with(
                items, let(items["length"], _array_cumsum), build_if_valid
            ),
        )
        return F.when(F.size(values) > 0, F.array_compact(candidates)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_candidates)


def _extract_all_candidates(text: Column) -> Column:
    def extract_by_kind(passes_prefilter: Column) -> Column:
        by_kind = (
            F.when(
                passes_prefilter | kind.in_plain_prose, _extract_candidates(kind, text)
            )
            for kind in PII_KINDS
        )
        return F.flatten(F.array_compact(F.array(*by_kind)))

    # Most kinds only occur in text matching this prefilter, so one search skips all their patterns on plain prose.
    return let(text.rlike("[0-9@=:]|[A-Z]{20}"), extract_by_kind)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return doc_id and `candidates` for each input row, with candidates in `PII_KINDS` order and then by start.

    A candidate has kind, start, end (in code points, exclusive), certain and features, which begin with the votes
    of the `LABELERS`. Candidates of different kinds may overlap. Null or empty text yields no candidates, duplicate
    rows yield identical results, and other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", _extract_all_candidates(F.col("text")).alias("candidates")
    )


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted PII span classifier, holding the estimated labeler reliabilities and the feature weights."""

    reliabilities: dict[str, float]
    weights: list[float]

    def _accepted(self, candidates: Column, threshold: float) -> Column:
        def score_span(span: Column) -> Column:
            log_odds = _array_sum(
                F.zip_with(
                    span["features"], F.lit(self.weights), lambda x, weight: x * weight
                ),
                0.0,
            )
            fields = (
                span[name].alias(name) for name in ("kind", "start", "end", "certain")
            )
            return F.struct(*fields, (1 / (1 + F.exp(-log_odds))).alias("probability"))

        return F.filter(
            F.transform(candidates, score_span),
            lambda span: span.certain | (span.probability >= threshold),
        )

    def spans(self, candidates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """For each row of `find_candidates`, return doc_id and the `spans` that are certain or meet `threshold`.

        A span has kind, start, end, certain and probability.
        """
        return candidates.select(
            "doc_id", self._accepted(F.col("candidates"), threshold).alias("spans")
        )

    def masked(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Replace each PII span in `text` with a placeholder such as `<EMAIL>`, preserving all rows and columns.

        Overlapping spans are merged and use the earliest span's placeholder, with ties broken by `PII_KINDS` order.
        Null text stays null. Requires no shuffle and supports streaming DataFrames.
        """
        spans = self._accepted(_extract_all_candidates(text_or_empty()), threshold)
        masked_text = replace_spans(
            F.col("text"),
            spans,
            lambda span: F.format_string("<%s>", F.upper(span["kind"])),
        )
        return docs.withColumn("text", masked_text)


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit on all rows of `find_candidates`, without ground truth. Candidates with no votes get a low soft label."""
    feature_counts = (
        candidates.select(F.explode("candidates.features").alias("features"))
        .groupBy("features")
        .count()
    )
    max_vectors = 3 ** len(LABELERS) * 2 ** len(_SHAPE_PATTERNS) * len(PII_KINDS)
    rows = sorted(collect_bounded(feature_counts, max_vectors, "feature vectors"))
    features = np.array([row["features"] for row in rows], float).reshape(
        -1, _N_FEATURES
    )
    votes = features[:, : len(LABELERS)]
    counts = np.array([row["count"] for row in rows], float)
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = np.where(
        votes.any(axis=1), posterior(votes, reliabilities), _NO_VOTE_PROBABILITY
    )
    weights = fit_soft_label_regression(features, soft_labels, counts)
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())
