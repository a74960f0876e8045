"""Five-stage pipeline that turns raw documents into training token ids using `tallywave.llm`.

Every stage except the last filters rows and leaves their columns unchanged. Extra columns pass through
regardless of name, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.bpe import BytePairCodec
from tallywave.llm.decontamination import BenchmarkMatcher
from tallywave.llm.exact_dedup import drop_exact_duplicates
from tallywave.llm.jaccard_join import drop_near_duplicates
from tallywave.llm.language_id import fit_language_model
from tallywave.llm.pieces import read_tokenizer
from tallywave.llm.queries import BYTE_LEVEL_TOKENIZER, with_digests
from tallywave.runtime import build_session, resolve_output_dir
from tallywave.sources.files import VersionedOutput
from tallywave.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from rows with a `lang` label.

    Rows are not filtered on their own `lang`, so it may be null. If all labels are null, only documents without
    letters are dropped.
    """
    return fit_language_model(docs).accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest doc_id. Nulls rank lowest; ties keep one row."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest doc_id in each cluster.

    Documents are matched on 5-word shingles with a Jaccard similarity threshold of 0.8. Null ids rank last, and
    ties keep one row. Documents without words never match.
    """
    return drop_near_duplicates(docs, n_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a `benchmark` item or contain a shorter item in full."""
    return BenchmarkMatcher(
        read_table(spark, sf_dir, "benchmark"), window=10
    ).uncontaminated(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning doc_id, n_tokens, packed_ids, ids_sha256 and decoded_sha256.

    Token ids are packed as little-endian unsigned 32-bit integers. Null or empty text yields no tokens, and
    duplicate rows are preserved.
    """
    return with_digests(
        BytePairCodec(spark, read_tokenizer(BYTE_LEVEL_TOKENIZER)).round_trip(docs)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final table. Each stage reads the previous one's Parquet output.

    Pass the `out_dir` of an interrupted run to resume after its last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    out_dir = resolve_output_dir(spark, "corpus", out_dir)
    for name, stage in STAGES:
        stage_output = VersionedOutput(spark, f"{out_dir}/{name}")
        if stage_output.current() is None:
            with stage_output.publish() as version_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{version_dir}/documents")
        docs = spark.read.parquet(f"{stage_output.current()}/documents")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="the folder for every stage's table")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.data_dir, args.out_dir)
    n_documents, n_tokens = encoded_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{n_documents:,} documents with {n_tokens or 0:,} tokens in {args.out_dir}")


if __name__ == "__main__":
    main()
