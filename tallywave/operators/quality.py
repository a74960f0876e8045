"""Data quality audits of raw and cleaned waves. They count problems and never drop rows.

An audit of hundreds of columns runs as one aggregation, and only the single-row result is
unpivoted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL, Codebook, SurveyDesign, nan_to_null_sql
from tallywave.functions.codes import code_text, column
from tallywave.functions.sqltext import number, quote, text
from tallywave.functions.weighted import adjusted_skewness
from tallywave.operators.describe import exact_quantiles, melt
from tallywave.operators.pooling import Waves, apply_per_wave
from tallywave.operators.ranking import rank_rows


def _aggregate_by_column(
    df: DataFrame, columns: Sequence[str], **count_exprs: Sequence[str]
) -> DataFrame:
    """Return n_rows, column_name and one column per keyword. Each keyword lists a SQL aggregate for each of `columns`."""
    metric_arrays = (
        f"CAST(array({', '.join(sql)}) AS array<bigint>) AS {metric}"
        for metric, sql in count_exprs.items()
    )
    name_array = (
        f"CAST(array({', '.join(map(text, columns))}) AS array<string>) AS column_name"
    )
    totals_df = df.selectExpr("count(*) AS n_rows", name_array, *metric_arrays)
    return totals_df.selectExpr(
        "n_rows", f"inline(arrays_zip(column_name, {', '.join(count_exprs)}))"
    )


def null_counts(
    cleaned: DataFrame, known_nulls: Mapping[str, int] | None = None
) -> DataFrame:
    """Return n_rows, column_name and n_null per column, assuming no NaNs. Columns in `known_nulls` aren't scanned."""
    known_exprs = {
        name: f"count(*) - {n_null}" for name, n_null in (known_nulls or {}).items()
    }
    non_null_exprs = [
        known_exprs.get(name, f"count({quote(name)})") for name in cleaned.columns
    ]
    counts_df = _aggregate_by_column(cleaned, cleaned.columns, n_filled=non_null_exprs)
    return counts_df.selectExpr("n_rows", "column_name", "n_rows - n_filled AS n_null")


def rank_columns_by_nulls(
    counts_df: DataFrame, by: Sequence[str] = (), top: int | None = None
) -> DataFrame:
    """Rank the columns with nulls in a `null_counts` result by descending null count and add pct_null."""
    ranked_df = rank_rows(
        counts_df.filter("n_null > 0"), "n_null", F.lower("column_name"), by, limit=top
    )
    return ranked_df.selectExpr(
        *by, "column_name", "rank_no", "n_null", "100 * n_null / n_rows AS pct_null"
    )


def availability(cleaned: DataFrame) -> DataFrame:
    """Compute the count and share of non-null values in each column."""
    return null_counts(cleaned).selectExpr(
        "column_name AS var_name",
        "n_rows",
        "n_rows - n_null AS n_present",
        "try_divide(n_rows - n_null, n_rows) AS present_share",
    )


def wave_inventory(raw_waves: Waves) -> DataFrame:
    """Report every column's presence and non-null count in each wave, and the number of waves that contain it."""
    all_cols = sorted(
        {name for raw_df in raw_waves.values() for name in raw_df.columns}
    )

    def count_non_nulls(raw_df: DataFrame) -> DataFrame:
        count_exprs = {
            field.name: f"count({nan_to_null_sql(field)})" for field in raw_df.schema
        }
        counts_df = _aggregate_by_column(
            raw_df,
            all_cols,
            n_filled=[count_exprs.get(name, "NULL") for name in all_cols],
        )
        return counts_df.withColumn("wave_columns", F.lit(len(count_exprs)))

    is_present = F.col("n_filled").isNotNull()
    n_waves = F.count("n_filled").over(Window.partitionBy("column_name")).cast("int")
    return apply_per_wave(raw_waves, count_non_nulls).select(
        WAVE_COL,
        "column_name",
        is_present.alias("is_present"),
        n_waves.alias("n_waves"),
        (n_waves == len(raw_waves)).alias("is_shared"),
        "n_filled",
        F.col("n_rows").alias("wave_rows"),
        "wave_columns",
    )


def recode_audit(raw_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Return n_to_null and n_to_zero for each variable with at least one value to recode."""
    recode_conditions = codebook.hits(raw_df.schema)
    counts_df = _aggregate_by_column(
        raw_df,
        list(recode_conditions),
        n_to_null=[
            f"count(IF({conditions.to_null}, 1, NULL))"
            for conditions in recode_conditions.values()
        ],
        n_to_zero=[
            f"count(IF({conditions.to_zero}, 1, NULL))"
            for conditions in recode_conditions.values()
        ],
    )
    return counts_df.filter("n_to_null + n_to_zero > 0").selectExpr(
        "column_name AS var_name", "n_to_null", "n_to_zero"
    )


def design_check(df: DataFrame, design: SurveyDesign) -> DataFrame:
    """Validate weight, stratum and cluster, returning one row each with invalid and distinct counts and a pass flag.

    A missing column produces a failed row with null counts instead of raising an error.
    """

    def build_check_sql(name: str) -> str:
        count_exprs, passed_sql = (
            dict.fromkeys(["n_null", "n_zero", "n_negative", "n_distinct"], "NULL"),
            "FALSE",
        )
        if name in df.columns:
            value_sql = nan_to_null_sql(df.schema[name])
            count_exprs |= {
                "n_null": f"count_if({value_sql} IS NULL)",
                "n_zero": f"count_if({value_sql} = 0)",
                "n_negative": f"count_if({value_sql} < 0)",
            }
            if name == design.weight:
                passed_sql = f"count_if({value_sql} > 0) = count(*)"
            else:
                count_exprs["n_distinct"], passed_sql = (
                    f"count(DISTINCT {value_sql})",
                    f"{count_exprs['n_null']} = 0",
                )
        metrics_sql = ", ".join(
            f"bigint({sql}) AS {metric}" for metric, sql in count_exprs.items()
        )
        return f"struct({text(name)} AS var_name, {name in df.columns} AS is_present, {metrics_sql}, {passed_sql} AS passed)"

    return df.agg(
        F.expr(f"array({', '.join(map(build_check_sql, design))}) AS checks")
    ).select(F.inline("checks"))


def weight_profile(cleaned: DataFrame, weight: str) -> DataFrame:
    """Return one row of weight statistics, with the exact median. Zero and negative weights are included."""
    weights_df = cleaned.select(column(weight).cast("double").alias("weight"))
    return weights_df.agg(
        F.count("*").alias("n_rows"),
        F.count("weight").alias("n_weights"),
        F.min("weight").alias("weight_min"),
        F.max("weight").alias("weight_max"),
        F.avg("weight").alias("weight_mean"),
        F.sum("weight").alias("weight_sum"),
        exact_quantiles(weights_df, [], "weight", {"median": 0.5})
        .scalar()
        .alias("weight_median"),
        F.stddev_samp("weight").alias("weight_std"),
        adjusted_skewness("weight").alias("weight_skewness"),
        F.count_if(F.col("weight") == 0).alias("n_zero"),
        F.count_if(F.col("weight") < 0).alias("n_negative"),
    )


def range_audit(
    cleaned: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    top_codes: Mapping[str, float],
) -> DataFrame:
    """Return one row of out-of-range and top-coded value counts. Ranges are inclusive; missing columns are skipped."""
    count_exprs = {"n_rows": "count(*)"}
    for name, (low, high) in ranges.items():
        if name in cleaned.columns:
            count_exprs[f"n_{name}"] = f"count({quote(name)})"
            count_exprs[f"n_{name}_low"] = f"count_if({quote(name)} < {number(low)})"
            count_exprs[f"n_{name}_high"] = f"count_if({quote(name)} > {number(high)})"
    for name, code in top_codes.items():
        if name in cleaned.columns:
            count_exprs[f"n_{name}_top_coded"] = (
                f"count_if({quote(name)} = {number(code)})"
            )
    return cleaned.selectExpr(
        *(f"{sql} AS {quote(metric)}" for metric, sql in count_exprs.items())
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each observed var_name and code_value, including nulls."""
    long_df = melt(df, by, columns, value="code_value")
    return long_df.groupBy(*by, "var_name", "code_value").agg(
        F.count("*").alias("n_rows")
    )


def frequency_table(
    df: DataFrame, columns: Sequence[str], labels_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts with code_label from `labels_df` and their percentage of all rows, including 'Missing'."""
    counts_df = value_counts(df, columns, by).withColumn(
        "pct",
        100
        * F.col("n_rows")
        / F.sum("n_rows").over(Window.partitionBy(*by, "var_name")),
    )
    labelled_df = counts_df.join(
        labels_df.select("var_name", "code_value", "code_label"),
        ["var_name", "code_value"],
        "left",
    )
    label = F.when(F.col("code_value").isNull(), "Missing").otherwise(
        F.coalesce("code_label", code_text("code_value"))
    )
    return labelled_df.select(
        *by,
        "var_name",
        code_text("code_value").alias("code_text"),
        label.alias("code_label"),
        "n_rows",
        "pct",
    )


def evaluate_checks(
    metrics_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return check_name, observed and passed for each named metric of a single-row DataFrame. A null metric fails."""
    checks = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).cast("double").alias("observed"),
            F.coalesce(condition, F.lit(False)).alias("passed"),
        )
        for name, condition in conditions.items()
    )
    return metrics_df.select(F.array(*checks).alias("checks")).select(
        F.inline("checks")
    )
