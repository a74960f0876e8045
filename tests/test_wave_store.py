"""Tests for WaveStore and the command-line interface."""

import pytest

from tallywave.__main__ import main
from tallywave.functions.codes import count_non_null
from tallywave.operators.reports import pool_report, wave_report
from tallywave.plans import wave_store
from tallywave.plans.cleaning import cleaning_run_summary, pool_waves
from tallywave.plans.quality import recode_audit, wave_inventory
from tallywave.plans.wave_store import WaveStore
from tallywave.sources.files import VersionedOutput
from tallywave.sources.tables import MissingWaveError
from tallywave.study import BASE_CODEBOOK
from tests.support import find_plan_nodes, rows, values
from tests.transport import write_transport


def make_wave_df(spark, *weights):
    records = [
        (i, 1, i, weight, 7.0, 9000.0, "01012020") for i, weight in enumerate(weights)
    ]
    return spark.createDataFrame(
        records,
        "respondent_id long, _ststr long, _psu long, _llcpwt double, genhlth double, _bmi5 double, idate string",
    )


def test_clean_year_writes_tables_report_and_summary(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path))
    summary = store.clean_year(2020, make_wave_df(spark, 1.0, 2.0, 0.0, 9.0, None))
    assert summary == store.summary(2020)
    assert summary["raw"] == {"rows": 5, "columns": 7} and summary["n_recoded"] == 5
    assert (summary["weights"]["median"], summary["weights"]["n_zero"]) == (1.5, 1)
    assert len(summary["warnings"]) == 2 and summary["analysis"]["bytes"] > 0
    modelling_df = store.table(2020, "modelling")
    assert not {"idate", "_psu", "_ststr", "_llcpwt"} & set(modelling_df.columns)
    assert values(modelling_df.orderBy("respondent_id"), "sample_weight") == [
        1 / 3,
        2 / 3,
        0,
        3,
        None,
    ]
    assert ("flags", "good_health", "n_null", 5) in rows(store.table(2020, "quality"))


def test_failed_run_resumes_without_reprocessing_completed_waves(spark, tmp_path):
    def load_wave(year):
        return make_wave_df(spark, 4.0, 8.0)

    def load_failing_wave(year):
        return load_wave(year).selectExpr(
            "*", f"int(assert_true({year} + respondent_id != 2022)) AS extra"
        )

    first_run = WaveStore(spark, str(tmp_path)).run(
        load_failing_wave, [2020, 2021], pool=True
    )
    assert [step["status"] for step in first_run] == [
        "written",
        "failed",
        "refused",
    ] and "2021" in first_run[2]["error"]
    assert not list((tmp_path / "2021").rglob("*.parquet"))
    store = WaveStore(spark, str(tmp_path))
    assert store.summary() == first_run and store.folder(2021) is None
    with pytest.raises(MissingWaveError, match="2021"):
        store.pool([2020, 2021])

    completed_dir = store.folder(2020)
    assert [
        step["status"] for step in store.run(load_wave, [2020, 2021], True, True)
    ] == ["kept", "written", "written"]
    assert [
        step["status"] for step in store.run(load_wave, [2020, 2021], True, True)
    ] == ["kept"] * 3
    assert sorted(values(store.table("pool", "analysis"), "pooled_weight")) == [
        2,
        2,
        4,
        4,
    ]

    store.add_wave(2021, make_wave_df(spark, 30.0).drop("_bmi5"))
    pooled_df = store.table("pool", "analysis")
    assert (
        sorted(values(pooled_df, "pooled_weight")) == [2, 4, 15]
        and "_bmi5" not in pooled_df.columns
    )
    assert store.folder(2020) == completed_dir


def test_run_summary_recode_counts_match_audit(spark, rough_dir):
    summary_df = cleaning_run_summary(spark, rough_dir).filter(
        "status = 'written' AND raw_rows = stored_rows"
    )
    audit_df = (
        recode_audit(spark, rough_dir).select("survey_year", "wave_hits").distinct()
    )
    assert rows(summary_df.select("survey_year", "n_recoded"), "survey_year") == rows(
        audit_df, "survey_year"
    )


def test_clean_year_reads_raw_wave_once(spark, tmp_path):
    raw_df = make_wave_df(spark, 1.0, 2.0, 3.0)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    summary = WaveStore(spark, str(tmp_path)).clean_year(
        2020, raw_df.mapInArrow(count_rows, raw_df.schema)
    )
    assert (rows_read.value, summary["raw"]["rows"], summary["n_recoded"]) == (3, 3, 3)


def test_stale_wave_is_not_pooled_after_failed_rerun(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "store"))
    store.clean_year(2021, make_wave_df(spark, 1.0))
    make_wave_df(spark, 2.0).write.parquet(str(tmp_path / "wave_2020.parquet"))
    with pytest.raises(RuntimeError, match="Cannot pool without 2021"):
        pool_waves(spark, str(tmp_path), store.root, [2020, 2021])
    assert store.folder("pool") is None


def test_missing_wave_error_includes_year(spark, tmp_path):
    with pytest.raises(MissingWaveError, match="2020"):
        wave_inventory(spark, str(tmp_path))


def test_uncommitted_version_is_never_current(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    with versions.publish() as first_version:
        assert versions.current() is None
    (tmp_path / "00000002-left-by-a-crash").mkdir()
    assert versions.current() == first_version
    with versions.publish() as second_version:
        pass
    assert list(versions.published().values()) == [first_version, second_version]


def test_cli_converts_cleans_and_pools_transport_files(spark, tmp_path, capsys):
    raw_dir, data_dir, store_dir = (
        str(tmp_path / name) for name in ("", "data", "store")
    )
    for year in (2020, 2021):
        xpt_bytes = write_transport(
            [("_LLCPWT", "number", 8), ("GENHLTH", "number", 8)], [(10, 1), (30, 9)]
        )
        (tmp_path / f"wave_{year}.xpt").write_bytes(xpt_bytes)
    assert main(["convert", raw_dir, data_dir, "--years", "2020"]) == 0
    assert (
        main(["clean", data_dir, store_dir, "--years", "2020", "2021", "--pool"]) == 1
    )
    assert "2020: written (2 rows" in capsys.readouterr().out
    assert (
        main(["pool", store_dir]) == 1
        and main(["pool", store_dir, "--years", "2020"]) == 0
    )
    assert main(["add-wave", raw_dir, store_dir, "2021"]) == 0
    assert sorted(
        values(WaveStore(spark, store_dir).table("pool", "analysis"), "pooled_weight")
    ) == [5, 5, 15, 15]


def test_cli_runs_jobs_and_merges_deliveries_idempotently(
    spark, tiny_dir, tmp_path, capsys
):
    assert (
        main(["run", "quality.range_audit", tiny_dir, "--out-dir", str(tmp_path)]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "range_audit")).count() == 5
    for _ in range(2):
        assert (
            main(
                [
                    "merge",
                    f"{tiny_dir}/transport_files.parquet",
                    str(tmp_path / "records"),
                ]
            )
            == 0
        )
    assert capsys.readouterr().out.endswith("merged\nnothing new\n")
    with pytest.raises(SystemExit):
        main(["run", "quality.nothing", tiny_dir])


def test_pool_report_counts_nulls_without_rescanning_all_columns(
    spark, tmp_path, monkeypatch
):
    original_write_table = wave_store.write_table
    scans = []

    def spy_write_table(df, path):
        if "/pool/" in path and path.endswith("quality"):
            scans.extend(find_plan_nodes(df, "Scan parquet"))
        return original_write_table(df, path)

    monkeypatch.setattr(wave_store, "write_table", spy_write_table)
    raw_df = make_wave_df(spark, 1.0, None, 3.0).selectExpr(
        "*", "nullif(respondent_id, 1) AS side_question"
    )
    store = WaveStore(spark, str(tmp_path))
    wave_store.raise_failures(store.run(lambda year: raw_df, [2020, 2021], pool=True))
    assert scans and not any("side_question" in scan for scan in scans)
    expected_df = pool_report(store.table("pool", "analysis"), [2020, 2021], "_llcpwt")
    stored_rows = sorted(
        rows(store.table("pool", "quality").filter("section = 'missing'"))
    )
    assert stored_rows == sorted(rows(expected_df.filter("section = 'missing'")))
    assert ("missing", "side_question", "n_null", 2) in stored_rows


def test_count_non_null_skips_whole_stage_codegen_for_wide_rows(spark, tmp_path):
    columns = [f"c{i}" for i in range(90)]
    exprs = (f"nullif(id, {i % 3}) AS {name}" for i, name in enumerate(columns))
    spark.range(2, 4).selectExpr(*exprs).write.parquet(str(tmp_path / "wide"))
    counts_df = spark.read.parquet(str(tmp_path / "wide")).select(
        count_non_null(columns).alias("n")
    )
    [projection] = find_plan_nodes(counts_df, "Project")
    assert "codegen id" not in projection and sorted(values(counts_df, "n")) == [60, 90]


def test_wide_wave_null_counts_use_batched_parquet_scans(spark, tmp_path):
    columns = [f"c{i}" for i in range(130)]
    exprs = (f"IF(id < {i % 3}, NULL, id) AS {name}" for i, name in enumerate(columns))
    spark.range(0, 4, 1, 1).selectExpr(*exprs).write.parquet(str(tmp_path / "wide"))
    report_df = wave_report(
        spark.read.parquet(str(tmp_path / "wide")), columns, BASE_CODEBOOK
    )
    assert {
        "Batched: true" in scan for scan in find_plan_nodes(report_df, "Scan parquet")
    } == {True}
    null_counts = dict(
        rows(report_df.filter("section = 'missing'").select("var_name", "metric_value"))
    )
    assert null_counts == {name: i % 3 for i, name in enumerate(columns) if i % 3}
