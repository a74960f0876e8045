"""Test streaming exact deduplication against a reference implementation that groups by text."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywave.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, collect_row_counts, documents

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def write_documents(path, rows):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "digest": pa.int8(),
            "_metadata": pa.int8(),
        }
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
        ),
        path,
    )


def reference_dedup_decisions(rows):
    decisions = Counter()
    for text in {text or "" for _, text in rows}:
        ids = sorted(
            (doc_id for doc_id, doc_text in rows if (doc_text or "") == text),
            key=lambda x: (x is None, -(x or 0)),
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        decisions.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return decisions


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_state_survives_restart_and_hash_collisions_are_resolved(
    spark, tmp_path, digest_bytes
):
    first_batch = [
        (i, "hot" if i % 3 == 0 else f"text {i % 200}") for i in range(100, 500)
    ] + EDGE_CASE_ROWS
    second_batch = [
        (1, "hot"),
        (900, "text 7"),
        (901, "Text 7"),
        (902, "text 7 "),
        (903, LONG_TEXT),
        (9007, EDGE_CASE_ROWS[6][1]),
    ]
    source_dir, ingested_rows = tmp_path / "new docs", []
    for name, rows in (("z first", first_batch), ("a later", second_batch)):
        write_documents(source_dir / f"{name}.parquet", rows)
        ingested_rows += rows
        stream = DedupStream(
            spark, str(source_dir), str(tmp_path / "dedup"), digest_bytes
        )
        query = stream.start()
        query.awaitTermination()
        assert collect_row_counts(
            stream.decisions(), *COLUMNS
        ) == reference_dedup_decisions(ingested_rows)
    [state_metrics] = query.lastProgress["stateOperators"]
    assert state_metrics["numRowsTotal"] == len(
        {
            row[-1][: 2 * digest_bytes]
            for row in reference_dedup_decisions(ingested_rows)
        }
    )
    assert any(name.startswith("rocksdb") for name in state_metrics["customMetrics"])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    write_documents(tmp_path / "docs/0.parquet", EDGE_CASE_ROWS)
    stream = DedupStream(spark, str(tmp_path / "docs"), str(tmp_path / "dedup"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            stream,
            "_record",
            lambda *args, write_batch=stream._record: write_batch(*args) or 1 / 0,
        )
        stream.catch_up()
    write_documents(tmp_path / "docs/1.parquet", [(1, "one")])
    assert collect_row_counts(
        stream.catch_up().decisions(), *COLUMNS
    ) == reference_dedup_decisions([*EDGE_CASE_ROWS, (1, "one")])


def test_drop_exact_duplicates_preserves_columns(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "one")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(
        collect_row_counts(deduped_df, "_metadata", "locator")
    ) == {("extra", "extra")}
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - {(9001, None), (None, None)}
    )


def test_empty_file_produces_no_decisions(spark, tmp_path):
    write_documents(tmp_path / "docs.parquet", [])
    stream = DedupStream(spark, str(tmp_path / "docs.parquet"), str(tmp_path / "dedup"))
    assert stream.decisions().collect() == stream.catch_up().decisions().collect() == []
