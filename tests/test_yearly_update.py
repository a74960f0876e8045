"""Tests for the yearly update, which loads a sixth wave from its raw file into the estimates and models."""

import numpy as np
import pandas as pd
import pytest
from tallywave.plans import estimates, yearly_update
from tests.support import assert_same_table, rows
from tests.transport import read_transport


@pytest.fixture(scope="module")
def new_wave(tiny_dir):
    blocks = pd.read_parquet(f"{tiny_dir}/transport_blocks.parquet").sort_values(
        "byte_offset"
    )
    return pd.DataFrame(read_transport(b"".join(blocks.block_bytes))).rename(
        columns={"resp_id": "respondent_id"}
    )


@pytest.fixture(scope="module")
def store(spark, tiny_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    yearly_update.new_wave_estimates(spark, tiny_dir, store_dir)
    return store_dir


def test_large_transport_file_matches_reference_reader(spark, tiny_dir, new_wave):
    actual = (
        yearly_update.read_wave_transport_file(spark, tiny_dir)
        .orderBy("record_no")
        .toPandas()
    )
    assert list(actual.record_no) == list(range(1, len(new_wave) + 1)) and set(
        actual.n_variables
    ) == {114}
    columns = list(actual.columns[3:-2])
    pd.testing.assert_frame_equal(
        actual[columns], new_wave[columns], check_dtype=False, check_exact=True
    )
    assert list(actual.n_missing) == list(new_wave.isna().sum(axis=1))


def test_estimates_include_new_year_and_leave_prior_years_unchanged(
    spark, tiny_dir, store, new_wave
):
    updated_df, baseline_df = (
        estimates.prevalence_by_wave(spark, data_dir) for data_dir in (store, tiny_dir)
    )
    assert_same_table(
        updated_df.where("survey_year < 2025").toArrow(), baseline_df.toArrow()
    )
    assert updated_df.where("survey_year = 2025").count() == 12

    trends = (
        yearly_update.state_trends(spark, store)
        .where("indicator = 'got_flushot'")
        .toPandas()
    )
    valid_responses = new_wave[
        new_wave.flushot7.notna()
        & ~new_wave.flushot7.isin([7, 9])
        & new_wave._llcpwt.notna()
    ]
    for state, group in valid_responses.groupby("_state"):
        periods = trends[trends.state_fips == state].set_index("period")[
            ["n_rows", "weight_sum", "rate"]
        ]
        weight = group._llcpwt.sum()
        vaccinated_weight = group._llcpwt[group.flushot7 == 1].sum()
        assert list(periods.loc["2025"]) == pytest.approx(
            [len(group), weight, vaccinated_weight / weight], nan_ok=True
        )
        assert list(periods.drop("pooled").sum()[:2]) == pytest.approx(
            list(periods.loc["pooled"][:2] * [1, 6])
        )
