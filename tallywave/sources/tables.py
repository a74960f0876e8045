"""Read Parquet tables and raw waves from a data directory, and write job output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL, nan_to_null_sql
from tallywave.functions.sqltext import quote
from tallywave.runtime import map_concurrently
from tallywave.sources.files import (
    VersionedOutput,
    exists,
    glob_paths,
    list_versioned_folders,
)
from tallywave.sources.xport_source import read_xport
from tallywave.study import YEARS

_IDS_PER_YEAR = 10**13
_YEAR_GLOB = "[0-9]" * 4


class MissingWaveError(LookupError):
    """Raised when a required wave is not found."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, converting NaN to null. Unused columns are still pruned from the scan."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.selectExpr(
        *(f"{nan_to_null_sql(field)} AS {quote(field.name)}" for field in df.schema)
    )


def read_wave(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read one year's raw records in their source schema from `wave_<year>.parquet`, or else `wave_<year>.xpt`.

    XPORT files have no IDs, so respondent_id is derived from the year and record number.
    If `data_dir` is a wave store, the year's cleaned records are returned instead; cleaning is idempotent.
    """
    base_path = f"{data_dir}/wave_{year}"
    if exists(spark, f"{base_path}.parquet"):
        return spark.read.parquet(f"{base_path}.parquet")
    if exists(spark, f"{base_path}.xpt"):
        respondent_id = (F.col("record_no") + year * _IDS_PER_YEAR).alias(
            "respondent_id"
        )
        return (
            read_xport(spark, f"{base_path}.xpt")
            .select(respondent_id, "*")
            .drop("record_no")
        )
    if version_dir := VersionedOutput(spark, f"{data_dir}/{year}").current():
        return spark.read.parquet(f"{version_dir}/analysis").drop(WAVE_COL)
    raise MissingWaveError(
        f"Wave {year} is missing: found neither {base_path}.parquet nor {base_path}.xpt."
    )


def list_wave_years(spark: SparkSession, data_dir: str) -> list[int]:
    """List the years in a wave store or, for a directory of raw waves, the study years plus any others present."""
    stored_years = list_versioned_folders(spark, f"{data_dir}/{_YEAR_GLOB}")
    raw_years = (
        path.stem.removeprefix("wave_")
        for path in glob_paths(spark, f"{data_dir}/wave_{_YEAR_GLOB}.{{parquet,xpt}}")
    )
    return sorted({*map(int, stored_years or YEARS), *map(int, raw_years)})


def read_waves(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> dict[int, DataFrame]:
    """Read the waves for `years` (default: `list_wave_years`). Raises `MissingWaveError` naming a missing wave."""
    years = years or list_wave_years(spark, data_dir)
    return dict(
        zip(
            years,
            map_concurrently(
                spark, lambda year: read_wave(spark, data_dir, year), years
            ),
        )
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quote, df.columns))
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return _read_back(df, path)


def write_by_wave(df: DataFrame, path: str, years: Iterable[int]) -> DataFrame:
    """Write unioned waves as a table partitioned by year and read it back.

    Each partition is written by a separate job that scans only that wave. This avoids the sort of
    very wide rows that `partitionBy` would require.
    """

    def write_partition(year: int) -> None:
        df.filter(F.col(WAVE_COL) == year).drop(WAVE_COL).write.parquet(
            f"{path}/{WAVE_COL}={year}"
        )

    map_concurrently(df.sparkSession, write_partition, years)
    return _read_back(df, path)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    out_dir: str,
) -> dict[str, DataFrame]:
    """Write report tables concurrently to `<out_dir>/<name>` and read them back.

    A table may be passed as a callable so that it is also built concurrently with the others.
    """

    def write_named_table(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), f"{out_dir}/{name}"
        )

    return dict(zip(tables, map_concurrently(spark, write_named_table, tables)))
