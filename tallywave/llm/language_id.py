"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised vector of hashed character n-grams, weighted by (1 + log tf) * idf.
Spherical k-means fits a few centroids per language to cover its scripts, topics or styles. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is unusually low.
Short texts score lower against every centroid, so rejection thresholds are calibrated per length band.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    value_counts,
)
from tallywave.llm.texts import (
    bounded_slices,
    select_id_and_text,
    map_texts,
    text_or_empty,
)
from tallywave.runtime import collect_bounded, shipped

UNDETERMINED = "und"
MAX_CENTROIDS = 1000

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_N_BANDS = 32
_BATCH_BYTES = 1 << 18
_KMEANS_ITERATIONS = 8
_OUTLIER_STDDEVS = 6
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _SparseVectors(NamedTuple):
    """Sparse rows in CSR format: row i spans `offsets[i]` to `offsets[i + 1]` in `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> _SparseVectors:
        """Convert counts to L2-normalised TF-IDF vectors."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(sum_segments(weights * weights, self.offsets))
        return self._replace(values=weights / np.repeat(norms, np.diff(self.offsets)))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per vector and one column per centroid."""
        return np.stack(
            [
                sum_segments(centroid[self.features] * self.values, self.offsets)
                for centroid in centroids
            ],
            1,
        )


def _count_ngrams(texts: pa.Array) -> tuple[_SparseVectors, np.ndarray]:
    """Return the hashed n-gram counts and the number of letters for each text.

    Letters are lowercased and combining marks are preserved. Runs of other characters collapse to a single space.
    """
    padded = [f" {text} " for text in texts.to_numpy(zero_copy_only=False)]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(unique_code_points[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(unique_code_points[-1] + 1, bool)
    for code_point in unique_code_points:
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    characters = char_map[code_points]
    keep_mask = characters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    characters = characters[keep_mask]
    key_dtype = np.min_scalar_type(len(padded) << _FEATURE_BITS)
    row_start_keys = np.arange(len(padded) + 1, dtype=key_dtype) << _FEATURE_BITS
    rows = np.repeat(row_start_keys[:-1], sum_segments(keep_mask, offsets, np.int64))
    hashes = characters * _HASH_MULTIPLIER
    keys = [(rows | hashes >> 32 - _FEATURE_BITS)[characters != _SPACE]]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + characters[shift:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (rows[shift:] | hashes >> 32 - _FEATURE_BITS)[rows[shift:] == rows[:-shift]]
        )
    keys, counts = value_counts(np.concatenate(keys))
    vectors = _SparseVectors(
        np.searchsorted(keys, row_start_keys),
        (keys & _N_FEATURES - 1).astype(np.intp),
        counts,
    )
    return vectors, sum_segments(is_letter[code_points], offsets, np.int64)


def _iter_ngram_batches(texts: pa.Array):
    return (
        _count_ngrams(texts[batch_slice])[0]
        for batch_slice in bounded_slices(unpack_binary_array(texts)[1], _BATCH_BYTES)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Centroid i belongs to `languages[i]`. A text in length band b that is nearest to it is accepted if its cosine
    similarity is at least `floors[i, b]`.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def _identify(self, texts: pa.Array) -> pa.Array:
        counts, n_letters = _count_ngrams(texts)
        has_letters = n_letters > 0
        band = np.log2(np.maximum(n_letters, 1)).astype(np.int32)
        similarities = counts.weighted(self.idf).cosines(self.centroids)
        nearest = similarities.argmax(axis=1).astype(np.int32)
        score = np.clip(similarities.max(axis=1).astype(float), 0, 1) * has_letters
        fields = {
            "lang_pred": pa.array(
                np.where(
                    has_letters, np.array(self.languages, object)[nearest], UNDETERMINED
                )
            ),
            "score": score,
            "rejected": ~has_letters | (score < self.floors[nearest, band]),
            "centroid": nearest,
            "band": band,
        }
        return pa.record_batch(fields).to_struct_array()

    def identified(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of lang_pred, score, rejected, centroid and band. Needs no shuffle and supports streaming."""
        get_model = shipped(spark, self)
        schema = "struct<lang_pred: string, score: double, rejected: boolean, centroid: int, band: int>"
        return map_texts(
            lambda texts: get_model()._identify(texts), text, schema, _BATCH_BYTES
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, score (cosine similarity, from 0 to 1) and rejected for each input row.

        Predictions depend only on the text. Rejected texts still report their nearest language, and ties are broken
        alphabetically. A null text, or one without letters, is labelled `und` with a score of 0 and is rejected.
        """
        predictions = select_id_and_text(docs).select(
            "doc_id", self.identified(docs.sparkSession, F.col("text")).alias("found")
        )
        return predictions.select(
            "doc_id", "found.lang_pred", "found.score", "found.rejected"
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        return docs.filter(
            ~self.identified(docs.sparkSession, text_or_empty())["rejected"]
        )


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF: 1 + log((1 + document count) / (1 + document frequency)).

    Counts are aggregated within each partition, then summed across partitions.
    """

    def count_document_frequencies(batches):
        totals = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for vectors in _iter_ngram_batches(batch["text"]):
                totals += np.bincount(vectors.features, minlength=len(totals))
        yield pa.record_batch({"slot": np.flatnonzero(totals), "n": totals[totals > 0]})

    frequencies = (
        labelled.select("text")
        .mapInArrow(count_document_frequencies, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    totals = np.ones(_N_FEATURES + 1)
    table = frequencies.toArrow()
    totals[table["slot"].to_numpy()] += table["n"].to_numpy()
    return (1 + np.log(totals[-1] / totals[:-1])).astype(np.float32)


def _spherical_kmeans(batches: list[_SparseVectors], k: int) -> np.ndarray:
    """Fit at most k unit-length centroids, starting from a round-robin assignment of rows to clusters."""
    batch_offsets = lengths_to_offsets(
        [len(vectors.offsets) - 1 for vectors in batches]
    )
    assignments = np.split(np.arange(batch_offsets[-1]) % k, batch_offsets[1:-1])
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(k * _N_FEATURES)
        for vectors, cluster_ids in zip(batches, assignments):
            flat_indices = (
                cluster_ids[lengths_to_segment_ids(np.diff(vectors.offsets))]
                * _N_FEATURES
                + vectors.features
            )
            sums += np.bincount(flat_indices, vectors.values, len(sums))
        sums = sums.reshape(k, _N_FEATURES)
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums[norms > 0] / norms[norms > 0, None]).astype(np.float32)
        assignments = [vectors.cosines(centroids).argmax(axis=1) for vectors in batches]
    return centroids


def _fit_centroids(
    labelled: DataFrame, idf: np.ndarray, k: int, sample_size: int
) -> list[tuple[str, bytes]]:
    def cluster_sample(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"][:sample_size].combine_chunks()
        centroids = _spherical_kmeans(
            [vectors.weighted(idf) for vectors in _iter_ngram_batches(texts)], k
        )
        return pa.table(
            {
                "lang": sample["lang"][: len(centroids)],
                "centroid": [row.tobytes() for row in centroids],
            }
        )

    # Use approximate counts to pre-filter by hash to about twice the sample size, avoiding a full sort per language.
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    sizes = collect_bounded(
        hashed.groupBy("lang").agg(F.approx_count_distinct("draw")),
        MAX_CENTROIDS,
        "languages",
    )
    if not sizes:
        return []
    sample_fractions = F.create_map(
        *(
            F.lit(value)
            for lang, size in sizes
            for value in (lang, (2 * sample_size + 20) / size)
        )
    )
    sample = hashed.filter(
        F.col("draw") <= sample_fractions[F.col("lang")]
    ).dropDuplicates(["lang", "draw"])
    centroids_df = sample.groupBy("lang").applyInArrow(
        cluster_sample, "lang string, centroid binary"
    )
    return sorted(map(tuple, collect_bounded(centroids_df, MAX_CENTROIDS, "centroids")))


def _compute_similarity_thresholds(
    n_texts: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    min_similarity_ratio: float,
) -> np.ndarray:
    """Compute a language's minimum cosine similarity per length band from the moments of its texts' scores."""
    bands = np.flatnonzero(n_texts)
    if not len(bands):
        return np.zeros(_N_BANDS)
    mean = sums[bands] / n_texts[bands]
    stddev = np.sqrt(np.maximum(sum_squares[bands] / n_texts[bands] - mean**2, 0))
    thresholds = np.clip(
        mean - _OUTLIER_STDDEVS * stddev,
        min_similarity_ratio * mean / 4,
        min_similarity_ratio * mean,
    )
    # Below the shortest observed band, similarity scales with the square root of the text length.
    length_scale = np.sqrt(2.0) ** np.minimum(np.arange(_N_BANDS) - bands[0], 0)
    return np.interp(np.arange(_N_BANDS), bands, thresholds) * length_scale


def _calibrate_thresholds(
    model: LanguageModel, labelled: DataFrame, min_similarity_ratio: float
) -> LanguageModel:
    """Calibrate rejection thresholds on all labelled rows, and drop centroids that mostly match other languages."""
    predictions = labelled.select(
        "lang", model.identified(labelled.sparkSession, F.col("text")).alias("found")
    )
    correct_score = F.when(
        F.col("lang") == F.col("found.lang_pred"), F.col("found.score")
    )
    moments = (
        F.count("*"),
        F.count(correct_score),
        F.sum(correct_score),
        F.sum(correct_score * correct_score),
    )
    stats = np.zeros((len(moments), *model.floors.shape))
    stats_df = predictions.groupBy("found.centroid", "found.band").agg(*moments)
    for centroid, band, *values in collect_bounded(
        stats_df, model.floors.size, "length bands"
    ):
        stats[:, centroid, band] = [value or 0 for value in values]
    thresholds = np.zeros(model.floors.shape)
    keep_mask = 2 * stats[1].sum(axis=1) >= stats[0].sum(axis=1)
    for language in set(model.languages):
        language_mask = np.array(model.languages) == language
        thresholds[language_mask] = _compute_similarity_thresholds(
            *stats[1:, language_mask].sum(axis=1), min_similarity_ratio
        )
        keep_mask[language_mask] |= not keep_mask[language_mask].any()
    languages = [language for language, keep in zip(model.languages, keep_mask) if keep]
    return replace(
        model,
        languages=languages,
        centroids=model.centroids[keep_mask],
        floors=thresholds[keep_mask],
    )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 3,
    sample_per_language: int = 1000,
    min_similarity_ratio: float = 0.4,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`. Duplicate rows count each time.

    Centroids are fitted on at most `sample_per_language` distinct texts per language, sampled by hash. Document
    frequencies and rejection thresholds use all rows. A text is rejected if its cosine similarity is below
    `min_similarity_ratio` times the mean for its language and length band. Where variance is high, as for very short
    texts, the threshold can drop to a quarter of that value. With no training rows, the model predicts `und` for
    every text and rejects only those without letters.
    """
    labelled = docs.select(
        text_or_empty().alias("text"), F.col("lang").cast("string").alias("lang")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled)
    centroid_rows = _fit_centroids(
        labelled, idf, centroids_per_language, sample_per_language
    )
    if not centroid_rows:
        return LanguageModel(
            idf,
            [UNDETERMINED],
            np.zeros((1, _N_FEATURES), np.float32),
            np.zeros((1, _N_BANDS)),
        )
    centroids = np.stack(
        [np.frombuffer(centroid, np.float32) for _, centroid in centroid_rows]
    )
    model = LanguageModel(
        idf,
        [language for language, _ in centroid_rows],
        centroids,
        np.zeros((len(centroid_rows), _N_BANDS)),
    )
    return _calibrate_thresholds(model, labelled, min_similarity_ratio)
