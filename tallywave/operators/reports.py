"""Quality reports for waves and pooled data, in long format: section, var_name, metric and metric_value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywave.codebook import WAVE_COL, Codebook
from tallywave.functions.codes import code_text
from tallywave.functions.sqltext import quote, text
from tallywave.operators.cleaning import add_missing_columns
from tallywave.operators.describe import melt
from tallywave.operators.pooling import POOLED_WEIGHT
from tallywave.operators.quality import (
    design_check,
    rank_columns_by_nulls,
    null_counts,
    range_audit,
    value_counts,
    weight_profile,
)
from tallywave.runtime import create_small_dataframe, union_all

POOLED = "pooled"
TOP_MISSING_PER_WAVE = 50
TOP_MISSING_POOLED = 30

_REPORT_COLUMNS = "(section, var_name, metric, metric_value)"

# Spark's whole-stage codegen is limited to 100 columns, so wide tables are aggregated in batches of columns.
_AGGREGATES_PER_SCAN = 56


def _to_report_rows(
    df: DataFrame, metric_exprs: Mapping[tuple[str, str, str], str]
) -> DataFrame:
    """Build report rows from SQL expressions, which may be aggregates and must yield a single row from `df`."""
    values_df = df.selectExpr(
        f"array({', '.join(f'double({sql})' for sql in metric_exprs.values())}) AS metric_value"
    )
    keys_sql = ", ".join(
        f"array({', '.join(map(text, part))})" for part in zip(*metric_exprs)
    )
    return values_df.selectExpr(
        f"inline(arrays_zip({keys_sql}, metric_value)) AS {_REPORT_COLUMNS}"
    )


def _build_section(name: str, df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot a DataFrame with var_name and one column per metric into report rows."""
    return melt(df, ["var_name"], metrics, "metric", "metric_value").select(
        F.lit(name).alias("section"), "*"
    )


def wave_report(
    cleaned_df: DataFrame, raw_columns: Sequence[str], codebook: Codebook
) -> DataFrame:
    """Build the overview, weight, weight_shape, missing, distribution and flags sections for a cleaned wave."""
    count_exprs = {
        ("overview", "all", "rows"): "count(*)",
        ("overview", "all", "columns"): str(len(raw_columns)),
    }
    for name in raw_columns:
        count_exprs["missing", name, "n_null"] = f"count(*) - count({quote(name)})"
    for flag in codebook.flags:
        if flag in cleaned_df.columns:
            count_exprs["flags", flag, "n_one"] = f"count_if({quote(flag)} = 1)"
            count_exprs["flags", flag, "n_zero"] = (
                f"count({quote(flag)}) - count_if({quote(flag)} = 1)"
            )
            count_exprs["flags", flag, "n_null"] = f"count(*) - count({quote(flag)})"
    counts_df = union_all(
        _to_report_rows(cleaned_df, dict(batch))
        for batch in batched(count_exprs.items(), _AGGREGATES_PER_SCAN)
    )
    sections = [counts_df.filter("section != 'missing' OR metric_value > 0")]

    weight = codebook.design.weight
    weight_metrics = {
        ("weight", weight, name): f"weight_{name}"
        for name in ("min", "max", "mean", "median", "std", "sum")
    }
    shape_metrics = {
        "skewness": "weight_skewness",
        "n_zero": "n_zero",
        "n_negative": "n_negative",
    }
    weight_metrics |= {
        ("weight_shape", weight, name): source_col
        for name, source_col in shape_metrics.items()
    }
    sections.append(
        _to_report_rows(
            weight_profile(add_missing_columns(cleaned_df, [weight]), weight),
            weight_metrics,
        )
    )

    if key_variables := [
        name for name in codebook.key_variables if name in cleaned_df.columns
    ]:
        sections.append(
            value_counts(cleaned_df, key_variables).select(
                F.lit("distribution").alias("section"),
                "var_name",
                code_text("code_value").alias("metric"),
                F.col("n_rows").cast("double").alias("metric_value"),
            )
        )
    return union_all(sections)


def recoding_count_exprs(
    schema: StructType, codebook: Codebook
) -> dict[tuple[str, str, str], str]:
    """Build SQL aggregates counting a raw wave's rows (raw section) and values to recode per variable (recoded)."""
    count_exprs = {("raw", "all", "rows"): "count(*)"}
    for name, conditions in codebook.hits(schema).items():
        count_exprs["recoded", name, "n_recoded"] = (
            f"count(IF({conditions.to_null} OR {conditions.to_zero}, 1, NULL))"
        )
    return count_exprs


def recoding_report(
    spark: SparkSession, counts: Mapping[tuple[str, str, str], int]
) -> DataFrame:
    """Convert the evaluated `recoding_count_exprs` to report rows, omitting variables with no recoded values."""
    rows = [
        (*key, float(count))
        for key, count in counts.items()
        if count or key[0] == "raw"
    ]
    return create_small_dataframe(
        spark,
        rows,
        "section string, var_name string, metric string, metric_value double",
    ).coalesce(1)


def validation_report(cleaned_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Build a cleaned wave's design and range sections, which the cleaning job uses for its warnings."""
    design_df = design_check(cleaned_df, codebook.design)
    ranges_df = range_audit(cleaned_df, codebook.ranges, codebook.top_codes)
    return _build_section("design", design_df, design_df.columns[1:]).unionByName(
        _build_section(
            "range", ranges_df.withColumn("var_name", F.lit("all")), ranges_df.columns
        )
    )


def duplicate_for_pooled_group(df: DataFrame) -> DataFrame:
    """Emit each row twice, with its year and with 'pooled' as wave_name, so that one groupBy covers both."""
    wave_names = F.array(F.col(WAVE_COL).cast("string"), F.lit(POOLED))
    return df.select(F.explode(wave_names).alias("wave_name"), "*").drop(WAVE_COL)


def pad_missing_waves(totals_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Add a row with n_rows 0 for each year, so that empty waves still appear after the totals are summed."""
    padding_df = create_small_dataframe(
        totals_df.sparkSession,
        [(year, 0) for year in years],
        f"{WAVE_COL} int, n_rows bigint",
    )
    return totals_df.unionByName(padding_df, allowMissingColumns=True)


def pooling_report(
    pooled_df: DataFrame, years: Sequence[int], weight: str
) -> DataFrame:
    """Report respondent counts, weight sums and the represented population, per wave and for the pooled data."""
    totals_df = pooled_df.groupBy(WAVE_COL).agg(
        F.count("*").alias("n_rows"),
        F.sum(weight).alias("weight_sum"),
        F.sum(POOLED_WEIGHT).alias("pooled_weight_sum"),
    )
    rollup_df = (
        duplicate_for_pooled_group(pad_missing_waves(totals_df, years))
        .groupBy("wave_name")
        .agg(*(F.sum(name).alias(name) for name in totals_df.columns[1:]))
    )
    return rollup_df.select(
        "wave_name",
        "n_rows",
        F.try_divide(
            100 * F.col("n_rows"), F.max("n_rows").over(Window.partitionBy())
        ).alias("row_pct"),
        "weight_sum",
        "pooled_weight_sum",
        F.try_divide("pooled_weight_sum", "weight_sum").alias("weight_ratio"),
        F.expr(
            f"IF(wave_name = {text(POOLED)}, pooled_weight_sum, weight_sum) AS population"
        ),
    )


def pool_report(
    pooled_df: DataFrame,
    years: Sequence[int],
    weight: str,
    known_nulls: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the pooled report: row counts and weight sums per wave, columns with the most nulls, and shared columns."""
    waves_df = pooling_report(pooled_df, years, weight).withColumnRenamed(
        "wave_name", "var_name"
    )
    null_counts_df = null_counts(pooled_df, known_nulls)
    missing_df = rank_columns_by_nulls(
        null_counts_df, top=TOP_MISSING_POOLED
    ).withColumnRenamed("column_name", "var_name")
    shared_cols_df = create_small_dataframe(
        pooled_df.sparkSession,
        [(name, len(years)) for name in pooled_df.columns if name != POOLED_WEIGHT],
        "var_name string, n_waves int",
    )
    sections = {
        "waves": waves_df,
        "missing": missing_df,
        "shared_columns": shared_cols_df,
    }
    return union_all(
        _build_section(name, df, df.columns[1:]) for name, df in sections.items()
    )
