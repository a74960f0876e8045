"""Tests for SAS transport (XPORT) decoding and the delivery ingestion jobs. All test files are synthetic."""

import io
import json
import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywave.plans import ingest
from tallywave.runtime import clone_session
from tallywave.sources import deliveries, xport
from tallywave.sources.blocks import decode_blocks
from tallywave.sources.record_store import RecordStore
from tallywave.sources.tables import read_wave
from tallywave.sources.xport_source import read_xport
from tallywave.streaming.deliveries import DELIVERY_SCHEMA
from tests.support import find_plan_nodes, rows, values
from tests.transport import encode_number, read_transport, write_transport

VARIABLES = [
    ("SEQNO", "text", 70),
    ("_LLCPWT", "number", 8),
    ("GenHlth", "number", 2),
    ("checkup1", "number", 3),
]


def make_transport_file(*weights):
    return write_transport(
        VARIABLES, [(f"s{i}", weight, 7, 1 + i % 2) for i, weight in enumerate(weights)]
    )


def make_deliveries_df(spark, *files):
    """Build a deliveries DataFrame from (file_id, file_name, year, export day, file bytes) tuples."""
    delivery_rows = [
        (file_id, name, year, 1, datetime(2024, 1, day), data)
        for file_id, name, year, day, data in files
    ]
    return spark.createDataFrame(delivery_rows, DELIVERY_SCHEMA)


def decode_single_number(data):
    return xport.decode_numbers(
        np.frombuffer(data, np.uint8)[None], [xport.Variable(False, 0, len(data))]
    )[0, 0]


@settings(database=None, derandomize=True)
@given(st.floats(1e-70, 1e70), st.sampled_from([1, -1]))
def test_doubles_round_trip_exactly(magnitude, sign):
    assert decode_single_number(encode_number(sign * magnitude)) == sign * magnitude


def test_decodes_numeric_edge_cases():
    assert all(
        math.isnan(decode_single_number(encode_number(marker)[:length]))
        for marker in "._AZ"
        for length in (2, 8)
    )
    assert [
        repr(float(decode_single_number(zero))) for zero in (bytes(8), b"\x80\x00")
    ] == ["0.0", "0.0"]
    assert (
        decode_single_number(b"\x41\x10") == 1
        and decode_single_number(b"\xc2\x76\xa0") == -118.625
    )
    high_precision_value = 15 + Fraction(7, 2**52)
    assert (
        decode_single_number(encode_number(high_precision_value))
        == float(high_precision_value)
        > 15
    )


def test_transport_writer_output_is_readable_by_pandas():
    pdf = pd.read_sas(io.BytesIO(make_transport_file(1.5, ".", -3e9)), format="xport")
    assert pdf._LLCPWT.tolist() == pytest.approx([1.5, math.nan, -3e9], nan_ok=True)


def test_unreadable_files_report_reason_and_yield_no_records(spark):
    valid_file = make_transport_file(1.0, 2.0)
    files_by_problem = {
        "no content": None,
        "not a transport file": b"Please ask again.",
        "header cut off": valid_file[:900],
        "header damaged": valid_file[:614] + b"00x4" + valid_file[618:],
        "variable descriptor damaged": valid_file[:641] + b"\x09" + valid_file[642:],
        "last record cut off": valid_file[
            : xport.read_layout(valid_file).data_start + 100
        ],
        None: make_transport_file(),
    }
    deliveries_df = make_deliveries_df(
        spark,
        *(
            (file_id, "f", 2020, 1, data)
            for file_id, data in enumerate(files_by_problem.values())
        ),
    )
    ledger_df = deliveries.inspect_deliveries(deliveries_df).orderBy("file_id")
    assert values(ledger_df, "problem") == list(files_by_problem) and values(
        ledger_df, "n_records"
    ) == [None] * 6 + [0]
    assert (
        deliveries.decode_deliveries(
            deliveries_df, {"seqno": True}, ["file_id"]
        ).count()
        == 0
    )


def test_each_file_is_decoded_with_its_own_schema(spark):
    first_file = write_transport(
        [("A", "number", 8), ("t", "text", 4)], [(1.5, " x"), (".", "")]
    )
    second_file = write_transport(
        [("T", "number", 4), ("b", "number", 2), ("a", "number", 3)], [(12, "R", 0)]
    )
    deliveries_df = make_deliveries_df(
        spark,
        (1, "f", 2020, 1, first_file),
        (2, "g", 2020, 1, second_file + b" " * 160),
    )
    variable_types = deliveries.get_variable_types(
        deliveries.inspect_deliveries(deliveries_df)
    )
    assert variable_types == {"a": False, "b": False, "t": True}
    assert rows(
        deliveries.decode_deliveries(
            deliveries_df.coalesce(1), variable_types, ["file_id"]
        )
    ) == [
        (1, 1, 2, 0, 1.5, None, " x"),
        (1, 2, 2, 1, None, None, ""),
        (2, 1, 3, 1, 0.0, None, "12"),
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "wave_2020.xpt").write_bytes(make_transport_file(*range(1001)))
    (tmp_path / "empty.xpt").write_bytes(make_transport_file())
    df = read_xport(
        spark,
        str(tmp_path / "wave_2020.xpt"),
        ["_LLCPWT", "seqno", "absent"],
        split_bytes=10_000,
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() == 9
    assert rows(df, "record_no") == [(i + 1, i, f"s{i}") for i in range(1001)]
    assert read_xport(spark, (tmp_path / "empty.xpt").as_uri()).count() == 0
    wave_df = read_wave(spark, str(tmp_path), 2020)
    assert wave_df.columns == [
        "respondent_id",
        "seqno",
        "_llcpwt",
        "genhlth",
        "checkup1",
    ]
    assert wave_df.select("respondent_id").distinct().count() == 1001


DELIVERY_HISTORY = [
    (1, "a", 2020, 5, make_transport_file(1, 2, 3)),
    (2, "A", 2020, 5, make_transport_file(4)),
    (3, "b", 2021, 5, make_transport_file(5)),
    (4, "a", 2020, 5, make_transport_file(6, 18)),
    (5, "a", 2020, 4, make_transport_file(7)),
    (6, "A", 2020, 9, b"broken"),
    (7, "b", 2021, 6, make_transport_file()),
    (8, "c", 2022, 6, None),
]


@pytest.mark.parametrize(
    "loads", [[range(8)], [range(3), range(2, 5), range(5, 8)], [range(4, 8), range(4)]]
)
def test_record_store_merge_is_idempotent_and_order_independent(spark, tmp_path, loads):
    store = RecordStore(spark, str(tmp_path))
    assert all(
        [
            store.merge(make_deliveries_df(spark, *(DELIVERY_HISTORY[i] for i in load)))
            for load in loads
        ]
    )
    assert not store.merge(make_deliveries_df(spark, *DELIVERY_HISTORY[2:6]))
    for _ in range(2):
        assert sorted(
            rows(store.records().select("file_name", "file_id", "_llcpwt"))
        ) == [
            ("A", 2, 4),
            ("a", 4, 6),
            ("a", 4, 18),
        ]
        assert sorted(values(store.unreadable(), "file_id")) == [6, 8]
        store.compact()


@pytest.mark.parametrize("loads", [[(0, 1)], [(0,), (1,)], [(1,), (0,)]])
def test_conflicting_variable_types_merge_consistently_across_loads(
    spark, tmp_path, loads
):
    files = [
        (
            1,
            "a",
            2020,
            1,
            write_transport([*VARIABLES, ("IDAY", "text", 2)], [("s", 1, 1, 1, "07")]),
        ),
        (
            2,
            "b",
            2020,
            1,
            write_transport(
                [*VARIABLES, ("IDAY", "number", 8)],
                [("", 1, 1, 1, x) for x in (12, ".")],
            ),
        ),
    ]
    store = RecordStore(spark, str(tmp_path))
    for load in loads:
        store.merge(make_deliveries_df(spark, *(files[i] for i in load)))
    assert values(store.records().orderBy("file_id", "record_no"), "iday") == [
        "07",
        "12",
        None,
    ]


@pytest.mark.parametrize("longest_broadcast", [0, 100])
def test_excluding_files_does_not_shuffle_file_bytes(
    spark, monkeypatch, longest_broadcast
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_ROWS", longest_broadcast)
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    excluded_ids_df = session.range(3, 9).toDF("file_id")
    ledger_df = deliveries.process_excluding_files(
        excluded_ids_df,
        deliveries.inspect_deliveries,
        make_deliveries_df(session, *DELIVERY_HISTORY),
    )
    exchanges = find_plan_nodes(ledger_df, "Exchange")
    assert sorted(values(ledger_df, "file_id")) == [1, 2] and bool(exchanges) == (
        longest_broadcast == 0
    )
    assert not any("file_bytes" in exchange for exchange in exchanges)


def test_renamed_variable_resolves_to_latest_column_per_file(spark, tmp_path):
    old_vars = [("PERSDOC2", "number", 2)]
    new_vars = [("PERSDOC3", "number", 2)]
    both_vars_file = write_transport(
        VARIABLES + old_vars + new_vars, [("s", 1, 1, 1, 1, "."), ("s", 2, 1, 1, 1, 2)]
    )
    old_vars_file = write_transport(VARIABLES + old_vars, [("s", 6, 1, 1, 1)])
    deliveries_df = make_deliveries_df(
        spark, (1, "a", 2020, 1, both_vars_file), (2, "b", 2020, 1, old_vars_file)
    )
    deliveries_df.write.parquet(str(tmp_path / "transport_files.parquet"))
    assert (
        ingest.clean_transport_files(spark, str(tmp_path)).first().doctor_rate == 6 / 8
    )


@pytest.mark.parametrize("size", [31, 83, 1000, 10**6])
def test_records_are_reassembled_for_any_block_size(spark, size):
    other_schema_file = write_transport(
        [("EXTRA", "number", 5), *VARIABLES[::-1]], [(0.5, 1, ".", 2, "")] * 3
    )
    files = {
        7: make_transport_file(*range(100)),
        8: other_schema_file,
        9: make_transport_file(),
    }
    blocks = [
        (file_id, offset, data[offset : offset + size])
        for file_id, data in files.items()
        for offset in range(0, len(data), size)
    ]
    blocks_df = spark.createDataFrame(
        blocks[::-1], "file_id long, byte_offset long, block_bytes binary"
    )
    columns = ["seqno", "_llcpwt", "genhlth", "checkup1", "extra"]
    assert rows(
        decode_blocks(blocks_df).select("file_id", "record_no", *columns),
        "file_id",
        "record_no",
    ) == [
        (file_id, record_no, *map(record.get, columns))
        for file_id, data in files.items()
        for record_no, record in enumerate(read_transport(data), 1)
    ]


def test_cleaning_uses_only_current_deliveries(spark, tmp_path):
    make_deliveries_df(spark, *DELIVERY_HISTORY).write.parquet(
        str(tmp_path / "transport_files.parquet")
    )
    summary_df = ingest.clean_transport_files(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert rows(summary_df, "survey_year") == [
        (2020, 2, 1, 3, 3, 28.0, pytest.approx(28 / 3), pytest.approx(10 / 28), None),
        (2021, 1, 0, 0, 0, None, None, None, None),
        (2022, 0, 1, 0, 0, None, None, None, None),
    ]
    (summary_path,) = (tmp_path / "out" / "runs").glob("*/summary.json")
    assert "_psu is absent" in json.loads(summary_path.read_text())[0]["warnings"]
    rerun_df = ingest.clean_transport_files(
        spark, str(tmp_path), str(tmp_path / "out"), years=[2021]
    )
    assert values(rerun_df, "survey_year") == [2021]
    statuses = values(
        ingest.delivery_ledger(spark, str(tmp_path)).orderBy("file_id"), "status"
    )
    assert [status[0] for status in statuses] == list("scscsucu")


def test_file_redelivered_under_new_year_is_excluded_from_original_year(
    spark, tmp_path
):
    deliveries_df = make_deliveries_df(
        spark,
        (1, "a", 2020, 1, make_transport_file(1)),
        (2, "a", 2021, 2, make_transport_file(2)),
    )
    deliveries_df.write.parquet(str(tmp_path / "transport_files.parquet"))
    assert ingest.clean_transport_files(spark, str(tmp_path), years=[2020]).first()[
        :4
    ] == (2020, 0, 0, 0)


def test_ingest_jobs_match_reference_reader(spark, small_dir):
    files = sorted(
        pq.read_table(f"{small_dir}/transport_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    )
    records, current_file_ids = [], {}
    for file in sorted(files, key=lambda file: file["exported_at"]):
        if (decoded := read_transport(file["file_bytes"])) is not None:
            current_file_ids[file["file_name"]] = file["file_id"]
            for record_no, record in enumerate(decoded, 1):
                counts = {
                    "n_variables": len(record),
                    "n_missing": list(record.values()).count(None),
                }
                records.append(file | record | counts | {"record_no": record_no})
    records.sort(key=lambda record: (record["file_id"], record["record_no"]))
    current_records = [
        record for record in records if record["file_id"] in current_file_ids.values()
    ]
    assert 0 < len(current_records) < len(records)
    for job, expected in (
        (ingest.ingest_transport_files, records),
        (ingest.merge_redelivered_files, current_records),
    ):
        actual_df = job(spark, small_dir)
        assert rows(actual_df, "file_id", "record_no") == [
            tuple(map(record.get, actual_df.columns)) for record in expected
        ]
    waves_by_year = dict(list(pd.DataFrame(current_records).groupby("survey_year")))
    for row in ingest.clean_transport_files(spark, small_dir).collect():
        wave = waves_by_year.pop(row.survey_year)
        doctor = wave.persdoc3.fillna(wave.persdoc2).replace([7, 9], np.nan)
        rate = wave._llcpwt[doctor == 1].sum() / wave._llcpwt[doctor.notna()].sum()
        assert (row.n_rows, row.weight_mean, row.doctor_rate) == pytest.approx(
            (len(wave), wave._llcpwt.mean(), rate)
        )
    assert not waves_by_year
