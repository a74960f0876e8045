"""Projections and filters for cleaning a survey wave. All are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tallywave.codebook import WAVE_COL, Codebook, SurveyDesign
from tallywave.functions.codes import column
from tallywave.functions.sqltext import quote

log = logging.getLogger(__name__)


def add_wave_column(df: DataFrame, year: int) -> DataFrame:
    """Prepend the wave year as a literal column, so Spark can prune the wave when a filter excludes it."""
    return df.drop(WAVE_COL).selectExpr(f"{int(year)} AS {WAVE_COL}", "*")


def apply_codebook(
    raw_df: DataFrame, codebook: Codebook, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace non-response codes and add derived variables in a single projection, keeping every row.

    If `columns` is given, return exactly those columns, filling any that the wave lacks with nulls.
    """
    cleaned_exprs = codebook.cleaned_sql(raw_df.schema)
    if columns is not None:
        cleaned_exprs = {
            name: cleaned_exprs.get(name, f"CAST(NULL AS {codebook.dtype(name)})")
            for name in columns
        }
    return raw_df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in cleaned_exprs.items())
    )


def clean_wave(
    raw_df: DataFrame,
    year: int,
    codebook: Codebook,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build the analysis table for a raw wave: the year, the cleaned columns and the derived variables."""
    return add_wave_column(apply_codebook(raw_df, codebook, columns), year)


def count_recodes(raw_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Add n_to_null and n_to_zero, the number of values per row that cleaning will recode to null and to zero."""
    recodes = codebook.hits(raw_df.schema).values()
    to_null_sql = " + ".join(f"IF({recode.to_null}, 1, 0)" for recode in recodes)
    to_zero_sql = " + ".join(f"IF({recode.to_zero}, 1, 0)" for recode in recodes)
    return raw_df.selectExpr(
        "*", f"{to_null_sql or 0} AS n_to_null", f"{to_zero_sql or 0} AS n_to_zero"
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping missing columns. Values that fail to cast become null."""
    return df.withColumns(
        {
            name: column(name).try_cast(dtype)
            for name, dtype in types.items()
            if name in df.columns
        }
    )


def select_existing_columns(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and optionally rename `columns`, skipping missing ones with a warning."""
    if missing_cols := [name for name in columns if name not in df.columns]:
        log.warning("Skipping absent columns: %s", ", ".join(missing_cols))
    return df.select(
        *(quote(name) for name in columns if name not in missing_cols)
    ).withColumnsRenamed(rename or {})


def add_missing_columns(
    df: DataFrame, columns: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Add an all-null column for each of `columns` that is missing from the DataFrame."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quote(name)}"
        for name in columns
        if name not in df.columns
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def add_missing_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `<name>_missing` indicator (1 where null) per column, so later imputation loses no information."""
    return df.withColumns(
        {f"{name}_missing": column(name).isNull().cast("int") for name in columns}
    )


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no nulls in `columns` (all columns by default)."""
    columns = df.columns if columns is None else columns
    return df.filter(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns) or "TRUE"
    )


def filter_valid_weights(
    df: DataFrame, weight_col: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with a positive weight and no nulls in `required_cols`."""
    return complete_cases(df, required_cols).filter(column(weight_col) > 0)


def exclude_values(df: DataFrame, col_name: str, values: Sequence) -> DataFrame:
    """Drop rows where the column is in `values`. Unlike SQL's NOT IN, this keeps nulls."""
    return df.filter(column(col_name).isNull() | ~column(col_name).isin(*values))


def has_valid_design(design: SurveyDesign) -> Column:
    """Return a never-null predicate that checks a cleaned row has a stratum, a cluster and a positive weight."""
    weight, stratum, cluster = map(column, design)
    return stratum.isNotNull() & cluster.isNotNull() & weight.isNotNull() & (weight > 0)
