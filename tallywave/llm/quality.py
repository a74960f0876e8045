"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces fitting to summing small
matrices across partitions. The sums are accumulated per fold, so they also yield an out-of-fold score for every
labelled row. The calibration is fitted on those scores. Every labelled row is used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import (
    byte_membership_mask,
    unpack_binary_array,
    extend_hash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    value_counts,
)
from tallywave.llm.texts import select_id_and_text, map_texts, split_words
from tallywave.ml.arrays import as_matrix, feature_array, predicted
from tallywave.runtime import checkpoint_to_shared_dir, collect_bounded

# Each statistic here is the fraction of a text's bytes in the class. Non-ASCII bytes count as letters.
_BYTE_CLASSES = {
    "upper_share": bytes(range(ord("A"), ord("Z") + 1)),
    "digit_share": b"0123456789",
    "punctuation_share": b".,;:'\"()-",
    "symbol_share": b"!#$%&*+/<=>?@[\\]^_`{|}~",
    "newline_share": b"\n",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_N_FOLDS = 5
_N_SCORE_BINS = 1000
_MAX_Z_SCORE = 6.0


def _count_keys_per_text(
    row_ids: np.ndarray, keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct keys and the count of its most frequent key."""
    key_bits = np.uint64(63 - n_texts.bit_length())
    packed_keys, counts = value_counts(
        row_ids.astype(np.uint64) << key_bits | keys & ((np.uint64(1) << key_bits) - 1)
    )
    row_ids = (packed_keys >> key_bits).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, row_ids, counts)
    return np.bincount(row_ids, minlength=n_texts), max_counts


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    (data, offsets), n_texts, statistics = unpack_binary_array(texts), len(texts), {}
    for name, byte_class in _BYTE_CLASSES.items():
        statistics[name] = safe_divide(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(byte_membership_mask(data, byte_class)), offsets
                )
            ),
            np.diff(offsets),
        )

    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    word_ids = _dictionary_encode(words.values)
    row_ids = lengths_to_segment_ids(words.counts)
    word_offsets = lengths_to_offsets(words.counts)
    word_lengths = np.diff(unpack_binary_array(words.values)[1])
    in_same_text = row_ids[:-2] == row_ids[2:]
    trigrams = extend_hash(extend_hash(word_ids[:-2], word_ids[1:-1]), word_ids[2:])
    n_trigrams = np.maximum(words.counts - 2, 0)
    distinct_words, top_word_counts = _count_keys_per_text(row_ids, word_ids, n_texts)
    distinct_trigrams, _ = _count_keys_per_text(
        row_ids[2:][in_same_text], trigrams[in_same_text], n_texts
    )
    distinct_lines, _ = _count_keys_per_text(
        lengths_to_segment_ids(lines.counts), _dictionary_encode(lines.values), n_texts
    )
    statistics |= {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            safe_divide(sum_segments(word_lengths, word_offsets), words.counts)
        ),
        "short_word_share": safe_divide(
            sum_segments(word_lengths <= 3, word_offsets, np.int64), words.counts
        ),
        "top_word_share": safe_divide(np.maximum(top_word_counts - 1, 0), words.counts),
        "repeated_word_share": safe_divide(words.counts - distinct_words, words.counts),
        "repeated_trigram_share": safe_divide(
            n_trigrams - distinct_trigrams, n_trigrams
        ),
        "repeated_line_share": safe_divide(lines.counts - distinct_lines, lines.counts),
    }
    return pa.record_batch(statistics).to_struct_array()


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id and the text `STATISTICS` for each input row. All statistics are 0 for null or empty text."""
    schema = f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    statistics = select_id_and_text(docs).select(
        "doc_id",
        map_texts(_compute_text_statistics, F.col("text"), schema).alias("statistics"),
    )
    return statistics.select("doc_id", "statistics.*")


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel on the standardised statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, followed by a constant intercept column."""
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights for the features, and an isotonic calibration curve from raw score `knots` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        scores = (self.features(statistics) * self.weights).sum(axis=1)
        return np.clip(np.interp(scores, self.knots, self.probabilities), 0, 1)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return doc_id and a score in [0, 1] per row of `document_statistics`. Scores depend only on the text."""
        return statistics.select(
            "doc_id",
            predicted(self.probability, feature_array(STATISTICS)).alias("score"),
        )


def fit_isotonic_curve(
    scores: np.ndarray, rates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending scores. Return each block's mean score and mean rate."""
    blocks = []
    for block in np.stack([weights, scores * weights, rates * weights], axis=1):
        while blocks and blocks[-1][2] / blocks[-1][0] > block[2] / block[0]:
            block = block + blocks.pop()
        blocks.append(block)
    weights, scores, rates = np.array(blocks).T
    return scores / weights, rates / weights


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] per fold by summing within partitions and then tree-aggregating."""
    n_features = 2 * feature_map.frequencies.shape[1] + 1
    shape = (_N_FOLDS, n_features, n_features + 1)

    def sum_partition(batches):
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [feature_map(as_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            for fold in range(_N_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    return (
        np.zeros(np.prod(shape))
        + partial_sums.treeAggregate(0.0, np.add, np.add, depth=3)
    ).reshape(shape)


def _solve_ridge(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(sums[:, :-1] + l2_penalty * np.eye(len(sums)), sums[:, -1])


def _fit_calibration_curve(
    examples: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
):
    """Fit an isotonic regression of the label on out-of-fold scores, after aggregating them into narrow bins."""

    def compute_score_bins(rows: np.ndarray) -> np.ndarray:
        scores = (
            feature_map(rows[:, :-1]) * out_of_fold_weights[rows[:, -1].astype(int)]
        ).sum(axis=1)
        return np.rint(np.clip(scores, -1, 2) * _N_SCORE_BINS)

    score_bin = predicted(
        compute_score_bins, F.array_append("statistics", F.col("fold").cast("double"))
    ).alias("step")
    bins = (
        examples.select(score_bin, "label")
        .groupBy("step")
        .agg(F.avg("label"), F.count("*"))
    )
    bins, rates, counts = np.array(
        sorted(collect_bounded(bins, 3 * _N_SCORE_BINS + 1, "score steps"))
    ).T
    return fit_isotonic_curve(bins / _N_SCORE_BINS, rates, counts)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts `quality` (0 or 1) in `labels` from `document_statistics`, joined on doc_id.

    `bandwidth` is the kernel bandwidth, in standard deviations over all documents. Labels with a null id, null quality
    or no matching document are ignored. Multiple labels for one id are averaged and applied to each row with that id.
    If only one class is present, every score equals that class. If there are no labels, every score is 0.5.
    """
    moments = [
        agg_func(name) for agg_func in (F.avg, F.stddev_pop) for name in STATISTICS
    ]
    means, stddevs = np.nan_to_num(
        np.array(statistics.agg(*moments).first(), float)
    ).reshape(2, -1)
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), n_frequencies)
    )
    feature_map = FourierFeatures(
        means, np.where(stddevs > 1e-9, stddevs, 1), frequencies
    )

    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).dropna()
    mean_labels = checkpoint_to_shared_dir(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    )
    # Duplicate texts have identical statistics, so they hash to the same fold.
    fold = F.pmod(F.xxhash64(*STATISTICS), F.lit(_N_FOLDS)).alias("fold")
    examples = statistics.join(mean_labels, "doc_id").select(
        feature_array(STATISTICS).alias("statistics"), "label", fold
    )
    examples = checkpoint_to_shared_dir(examples)
    sums_by_fold = _normal_equations(examples, feature_map)
    total_sums = sums_by_fold.sum(axis=0)
    if not total_sums.any():
        return QualityModel(
            feature_map, total_sums[:, -1], np.zeros(1), np.full(1, 0.5)
        )
    out_of_fold_weights = np.stack(
        [_solve_ridge(total_sums - fold_sums, l2_penalty) for fold_sums in sums_by_fold]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_sums, l2_penalty),
        *_fit_calibration_curve(examples, feature_map, out_of_fold_weights),
    )
