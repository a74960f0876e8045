"""Test exactly-once semantics of streaming queries across restarts and replayed batches."""

from datetime import datetime

import pytest

from tallywave.__main__ import main
from tallywave.streaming import deliveries, interviews
from tallywave.streaming.sinks import AppendOnlyTable, UpsertTable
from tests.support import rows, values
from tests.transport import write_transport

SCHEMA = "respondent_id long, _state long, _ststr long, _psu long, _llcpwt double, idate string, checkup1 double"
FIRST_BATCH_ROWS = [
    (1, 1, 1, 1, 3.0, "01152024", 1.0),
    (2, 2, None, 1, float("nan"), "02302024", 1.0),
]
SECOND_BATCH_ROWS = [
    (3, 1, 1, 2, 1.0, "01202024", 2.0),
    (4, 9, 1, 3, -1.0, "06012024", 9.0),
]


def run_with_batch_replay(
    spark,
    base_dir,
    *query_starters,
    schema=SCHEMA,
    instalments=(FIRST_BATCH_ROWS, SECOND_BATCH_ROWS),
):
    """Run the queries on each input batch in turn, deleting the first batch's commit log entry to force a replay."""
    for batch_index, batch_rows in enumerate(instalments):
        spark.createDataFrame(batch_rows, schema).write.mode("append").parquet(
            str(base_dir / "landing")
        )
        stream_df = spark.readStream.schema(schema).parquet(str(base_dir / "landing"))
        for start_query in query_starters:
            start_query(stream_df, str(base_dir / "out")).awaitTermination()
        if batch_index == 0:
            commit_files = list(base_dir.glob("out/**/commits/*0*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    return str(base_dir / "out")


def test_cleaned_rows_are_appended_once(spark, tmp_path):
    output_dir = run_with_batch_replay(
        spark,
        tmp_path,
        lambda raw_df, path: interviews.start_cleaning(raw_df, 2024, path),
    )
    actual_df = (
        AppendOnlyTable(spark, output_dir)
        .read()
        .select("respondent_id", "recent_checkup", "design_ok")
    )
    assert rows(actual_df, "respondent_id") == [
        (1, 1, True),
        (2, 1, False),
        (3, 0, True),
        (4, None, False),
    ]


def test_state_rates_are_updated_across_batches(spark, tmp_path):
    states_df = spark.createDataFrame(
        [(1, "First")], "state_fips long, state_name string"
    )
    output_dir = run_with_batch_replay(
        spark,
        tmp_path,
        lambda raw_df, path: interviews.start_state_rates(raw_df, states_df, path),
    )
    assert [
        row[:6]
        for row in rows(interviews.read_state_rates(spark, output_dir), "state_fips")
    ] == [
        (1, "First", 2, 4.0, 0.75, None),
        (9, None, 1, -1.0, None, None),
    ]


def test_late_records_are_counted_in_their_interview_month(spark, tmp_path):
    output_dir = run_with_batch_replay(
        spark, tmp_path, interviews.start_monthly_quality
    )
    assert rows(
        interviews.current_monthly_quality(spark, output_dir), "interview_month"
    ) == [
        ("2024-01", 2, 0, 0, 0, 2),
        ("2024-06", 1, 1, 0, 0, 1),
        ("unknown", 1, 1, 1, 0, 1),
    ]


def test_latest_readable_delivery_stays_current(spark, tmp_path):
    def make_delivery(file_id, file_name, export_day, *weights):
        data = write_transport(
            [("_LLCPWT", "number", 8)], [(weight,) for weight in weights]
        )
        return (
            file_id,
            file_name,
            2024,
            1,
            datetime(2024, 1, export_day),
            data if weights else None,
        )

    output_dir = run_with_batch_replay(
        spark,
        tmp_path,
        deliveries.start_ledger,
        lambda _, path: deliveries.start_outcomes(spark, path),
        schema=deliveries.DELIVERY_SCHEMA,
        instalments=(
            [
                make_delivery(1, "a", 5, 1, ".", 2),
                make_delivery(2, "b", 5),
                make_delivery(3, "c", 5, 7),
            ],
            [
                make_delivery(4, "a", 4, 9),
                make_delivery(5, "a", 6),
                make_delivery(6, "c", 5, "."),
            ],
        ),
    )
    assert rows(deliveries.current_deliveries(spark, output_dir), "file_name") == [
        ("a", 3, 1, 1, 3, 3.0),
        ("b", 1, 1, None, None, None),
        ("c", 2, 0, 6, 1, None),
    ]
    assert rows(
        deliveries.read_quarantined_deliveries(spark, output_dir).select("file_id"),
        "file_id",
    ) == [(2,), (5,)]


@pytest.mark.parametrize(
    ("kind", "table", "read", "count"),
    [
        ("quality", "wave_2024", interviews.current_monthly_quality, "n_rows"),
        (
            "deliveries",
            "transport_files",
            deliveries.current_deliveries,
            "n_deliveries",
        ),
    ],
)
def test_cli_processes_available_data_and_stops(
    spark, tiny_dir, tmp_path, kind, table, read, count
):
    source_df = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
    source_df.write.parquet(str(tmp_path / "landing"))
    for _ in range(2):
        assert (
            main(
                [
                    "stream",
                    tiny_dir,
                    str(tmp_path / "landing"),
                    str(tmp_path / "out"),
                    kind,
                ]
            )
            == 0
        )
        assert (
            sum(values(read(spark, str(tmp_path / "out")), count)) == source_df.count()
        )
    assert (
        not spark.streams.active
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_snapshots_limit_batches_merged_on_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    with pytest.raises(LookupError):
        table.read()
    for batch_id, key in enumerate([None, "a", "b", "a", "c"]):
        table.upsert(
            spark.createDataFrame([(key, batch_id)], "key string, value int"), batch_id
        )
        assert len(table.batches.since_snapshot()) <= 2
    assert rows(table.read(), "key") == [(None, 0), ("a", 3), ("b", 2), ("c", 4)]
