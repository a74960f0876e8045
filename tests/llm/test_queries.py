"""Integration tests for the LLM queries and the corpus pipeline."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallywave.llm import queries, queries_sql
from tallywave.llm.pieces import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_words,
)
from tests.llm.test_backoff_lm import ReferenceBackoffModel
from tests.llm.test_personal_data import REFERENCE_DETECTORS, find_reference_spans
from tests.llm.test_tokens import pack_token_ids
from tests.support import assert_same_table, query_duckdb, rows


def hash_bucket(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus(small_dir):
    return (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicate_components", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, tiny_dir, name):
    expected = query_duckdb(tiny_dir, getattr(queries_sql, name.upper()))
    assert_same_table(getattr(queries, name)(spark, tiny_dir).toArrow(), expected)


def test_ngram_context_improves_held_out_scores(spark, small_dir, corpus):
    model = ReferenceBackoffModel(
        [text for doc_id, text in corpus.text.items() if hash_bucket(doc_id, 5) != 1],
        1,
        1.0,
    )
    scores = queries.lm_scores(spark, small_dir).toPandas().set_index("doc_id")
    for doc_id, text in corpus.text.items():
        assert list(scores.loc[doc_id][:5]) == pytest.approx(
            [hash_bucket(doc_id, 5) == 1, *model.figures(text)[:4]]
        )
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.8


def test_language_detection_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, small_dir, corpus
):
    actual = (
        queries.document_languages(spark, small_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(actual.held_out) == [
        hash_bucket(doc_id, 4) == 2 for doc_id in corpus.index
    ]
    assert (actual.lang_pred == corpus.lang)[
        actual.held_out
    ].mean() > 0.98 and actual.rejected.mean() < 0.005


def test_quality_scores_have_high_held_out_accuracy_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    scores = queries.quality_scores(spark, small_dir).toArrow()
    held_out = scores.to_pandas().merge(labels).query("held_out")
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_table(queries.quality_scores(spark, str(tmp_path)).toArrow(), scores)


def test_pii_digest_matches_reference_and_extra_spans_are_secrets_or_adjacent_numbers(
    spark, small_dir, corpus
):
    for doc_id, *counts, digest, spans in queries.personal_data_spans(
        spark, small_dir
    ).collect():
        expected = find_reference_spans(corpus.text[doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_DETECTORS
        ]
        actual = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", spans)
        ]
        assert (
            digest == sha256(serialized.encode())
            and tuple(span for span in actual if span in expected) == expected
        )
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', corpus.text[doc_id])
        ]
        assert [
            span for span in actual if span[0] not in REFERENCE_DETECTORS
        ] == secret_spans
        for kind, start, end in set(actual) - {*expected, *secret_spans}:
            numbers = corpus.text[doc_id][start:end].split(" ")
            assert kind in {
                span[0]
                for part in (*numbers, " ".join(numbers[:3]))
                for span in find_reference_spans(part)
            }


def test_token_digests_match_reference_tokenizer(spark, small_dir, corpus):
    def encode_corpus(name):
        return [
            encoding.ids
            for encoding in Tokenizer.from_str(read_tokenizer(name)).encode_batch_fast(
                list(corpus.text)
            )
        ]

    start, expected = 0, []
    for doc_id, ids in zip(corpus.index, encode_corpus(queries.WORD_END_TOKENIZER)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 2])))
        )
        start += len(ids) + 1
    assert rows(queries.stored_token_ids(spark, small_dir), "doc_id") == expected
    assert rows(queries.bpe_round_trip(spark, small_dir), "doc_id") == [
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(text.encode()))
        for (doc_id, text), ids in zip(
            corpus.text.items(), encode_corpus(queries.BYTE_LEVEL_TOKENIZER)
        )
    ]


def test_licenses_are_detected_only_in_documents_with_a_notice(
    spark, small_dir, corpus
):
    actual = (
        queries.document_licenses(spark, small_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(actual.licenses != "") == list(
        corpus.text.str.contains("License|All rights reserved")
    )
    assert list(actual.licenses.str.contains("MIT")) == list(
        corpus.text.str.contains("MIT License")
    )


def test_pipeline_drops_expected_rows_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 150)).translate(
            str.maketrans("0123456789", "aeioulnrst")
        )
        for _ in range(30)
    ]
    benchmark = pd.DataFrame({"item_id": [1], "text": [texts[3][200:300].upper()]})
    injected_rows = [
        (100, "ξένη γλώσσα " * 60),
        (101, texts[1]),
        (102, f"{texts[2]} wan"),
    ]
    input_rows = [(*row, "xx") for row in enumerate(texts)] + [
        (*row, None) for row in injected_rows
    ]
    documents(spark, input_rows, ", lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark.to_parquet(tmp_path / "benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected = (
        pd.read_parquet(tmp_path / "documents.parquet").set_index("doc_id").sort_index()
    )
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, [100, 1, 102, 3]):
        [path] = tmp_path.glob(f"out/{name}/*/documents")
        actual, expected = pd.read_parquet(path).set_index(
            "doc_id"
        ).sort_index(), expected.drop(dropped_id)
        pd.testing.assert_frame_equal(actual, expected)
    encode = Tokenizer.from_str(read_tokenizer(queries.BYTE_LEVEL_TOKENIZER)).encode
    assert rows(result["doc_id", "packed_ids", "decoded_sha256"], "doc_id") == [
        (doc_id, pack_token_ids(encode(text).ids), sha256(text.encode()))
        for doc_id, text in expected.text.items()
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(expected)


@pytest.mark.parametrize(
    ("listed", "survivors"),
    [([], []), (EDGE_CASE_ROWS, [None, -5, 9005, 9006, 9007, 9008, 9008])],
)
def test_stages_handle_edge_cases_and_empty_input(spark, tiny_dir, listed, survivors):
    docs = documents(spark, [(*row, None) for row in listed], ", lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny_dir)
    assert collect_row_counts(docs, "doc_id") == Counter(
        (doc_id,) for doc_id in survivors
    )
    assert all(4 * row.n_tokens == len(row.packed_ids) > 0 for row in docs.collect())
