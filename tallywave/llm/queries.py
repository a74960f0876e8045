"""Queries that run each operator on a data directory's full `documents` table, reducing long outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.backoff_lm import score_documents
from tallywave.llm.bpe import BytePairCodec
from tallywave.llm.decontamination import BenchmarkMatcher
from tallywave.llm.exact_dedup import DedupStream
from tallywave.llm.jaccard_join import jaccard_join
from tallywave.llm.language_id import fit_language_model
from tallywave.llm.license_catalog import built_in_catalog
from tallywave.llm.licenses import scan_licenses
from tallywave.llm.personal_data import find_candidates, fit_span_classifier
from tallywave.llm.pieces import read_tokenizer
from tallywave.llm.quality import document_statistics, fit_quality_model
from tallywave.llm.token_files import read_token_files, write_token_files
from tallywave.runtime import checkpoint_to_shared_dir, resolve_output_dir
from tallywave.sources.tables import read_table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_END_TOKENIZER = "word_bpe_49k.json"


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a trigram model trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        n_words=4,
        similarity=0.85,
        count_links=False,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans flagged as `certain`."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    candidates = checkpoint_to_shared_dir(
        find_candidates(read_table(spark, data_dir, "documents"))
    )
    detections = fit_span_classifier(candidates).spans(candidates)
    certain_spans = F.filter("spans", lambda span: span.certain)
    return detections.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    token_dir = resolve_output_dir(spark, "token-files", out_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        read_tokenizer(WORD_END_TOKENIZER),
        end_id=2,
    )
    stored_tokens = read_token_files(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences from the built-in catalogue as a comma-separated string."""
    detections = scan_licenses(
        read_table(spark, data_dir, "documents"), built_in_catalog(spark)
    )
    return detections.withColumn("licenses", F.array_join("licenses", ","))


def with_digests(round_trip: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids and decoded text to a BPE round-trip result, and drop the decoded text."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip.withColumns(digests).drop("decoded")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, read_tokenizer(BYTE_LEVEL_TOKENIZER))
    return with_digests(
        codec.round_trip(read_table(spark, data_dir, "documents"))
    ).drop("packed_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by 10-word benchmark windows and the benchmark items matched."""
    matcher = BenchmarkMatcher(read_table(spark, data_dir, "benchmark"), window=10)
    return matcher.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate by text, reporting each document's canonical row. Reruns with the same `out_dir` read only new files."""
    stream = DedupStream(
        spark,
        f"{data_dir}/documents.parquet",
        resolve_output_dir(spark, "exact-dedup", out_dir),
    )
    return stream.catch_up().decisions().drop("locator")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a model trained on 75% of the labels."""
    held_out = in_fold(2, 4)
    statistics = checkpoint_to_shared_dir(
        document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = fit_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted_label = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(statistics).select(
        "doc_id", held_out.alias("held_out"), "score", predicted_label
    )
