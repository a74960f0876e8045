"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywave.runtime import build_session
from tallywave.study import YEARS

WAVE_TABLES = [f"wave_{year}" for year in YEARS]
TABLES_ALLOWING_DUPLICATES = ["holdout_ids", "model_scores", "attributions"]
STATIC_TABLES = ["states", "codebook", "tree_nodes", "transport_files", "embeddings"]
NON_NULLABLE_COLUMNS = {"respondent_id", "case_id", "model_name", "y_true", "feature"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_dir():
    """Path to a dataset of about 2,000 respondents."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset of about 20,000 respondents, large enough to train models."""
    return _data_dir("sf0.01")


def _inject_dirty_values(
    column: str, values: pa.ChunkedArray, rng: np.random.Generator
) -> pa.Array:
    dirty_values = np.array(values.to_pylist(), object)
    draws = rng.random(len(values))
    if column in ("_state", "_ststr", "_psu", "state_fips"):
        dirty_values[::3] = 30
    if column == "_llcpwt":
        dirty_values[draws > 0.98] = rng.choice([0.0, -12.5], (draws > 0.98).sum())
    if column in ("marital", "_age_g", "_educag", "employ1", "_incomg1"):
        dirty_values[draws > 0.99] = rng.choice([-1.0, 4.5, 31.0], (draws > 0.99).sum())
    if pa.types.is_floating(values.type):
        dirty_values[draws < 0.03] = np.nan
    dirty_values[draws < 0.015] = None
    return pa.array(dirty_values.tolist(), values.type)


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    """Path to a copy of the tiny dataset with injected nulls, NaNs, invalid weights and codes, duplicates and skew."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for table_name in (*WAVE_TABLES, *TABLES_ALLOWING_DUPLICATES, *STATIC_TABLES):
        table = pq.read_table(Path(tiny_dir, f"{table_name}.parquet"))
        if table_name not in STATIC_TABLES:
            for i, column in enumerate(table.column_names):
                if column not in NON_NULLABLE_COLUMNS:
                    table = table.set_column(
                        i, column, _inject_dirty_values(column, table[column], rng)
                    )
        if table_name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables([table, table[: len(table) // 10]])
        pq.write_table(
            table.take(rng.permutation(len(table))),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
