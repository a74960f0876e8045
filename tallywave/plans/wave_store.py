"""Versioned storage for cleaned and pooled waves, and the pipeline steps that populate it.

    <root>/<year>/<version>/   analysis, modelling, quality, summary.json
    <root>/pool/<version>/     analysis, modelling, quality, summary.json
    <root>/runs/<version>/     summary.json

Each step publishes its outputs atomically, and a rerun publishes a new version.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywave.codebook import WAVE_COL, Codebook
from tallywave.operators.cleaning import clean_wave, add_missing_columns
from tallywave.operators.pooling import POOLED_WEIGHT, build_modelling_table, pool_waves
from tallywave.operators.reports import (
    POOLED,
    pool_report,
    recoding_report,
    recoding_count_exprs,
    validation_report,
    wave_report,
)
from tallywave.runtime import (
    collect_bounded,
    map_concurrently,
    run_concurrently,
    union_all,
)
from tallywave.sources.files import (
    VersionedOutput,
    read_json,
    size_in_bytes,
    write_json,
)
from tallywave.sources.tables import MissingWaveError, write_by_wave, write_table
from tallywave.study import BASE_CODEBOOK

log = logging.getLogger(__name__)

POOL = "pool"

Step = int | str
WaveSource = Callable[[int], DataFrame]

_SUMMARY_SECTIONS = (
    "raw",
    "recoded",
    "overview",
    "weight",
    "weight_shape",
    "design",
    "range",
)
_MAX_SUMMARY_FIGURES = 100_000


def _collect_report_metrics(
    report_df: DataFrame, sections: Sequence[str]
) -> dict[str, dict[str, dict[str, float]]]:
    """Collect small sections of a stored report into a dict nested by section, variable and metric."""
    metrics = {section: {} for section in sections}
    rows = collect_bounded(
        report_df.filter(F.col("section").isin(*sections)),
        _MAX_SUMMARY_FIGURES,
        "summary figures",
    )
    for section, name, metric, value in sorted(rows, key=lambda row: row[:3]):
        metrics[section].setdefault(name, {})[metric] = value
    return metrics


def _build_warnings(design: dict, ranges: dict) -> list[str]:
    warnings = []
    for name, check in design.items():
        if not check["is_present"]:
            warnings.append(f"{name} is absent")
        elif not check["passed"]:
            counts = (
                f"{check[f'n_{kind}']:.0f} {kind}"
                for kind in ("null", "zero", "negative")
            )
            warnings.append(f"{name} has bad values: {', '.join(counts)}")
    for metric, count in ranges.items():
        if count and metric.endswith(("_low", "_high")):
            warnings.append(f"{count:.0f} values are out of range ({metric})")
    return warnings


def _get_timing(start_time: float) -> dict:
    finished_at = datetime.now(UTC).isoformat(timespec="seconds")
    return {
        "seconds": round(time.monotonic() - start_time, 1),
        "finished_at": finished_at,
    }


def raise_failures(results: Sequence[dict]) -> None:
    """Raise a single RuntimeError listing all failed or refused steps of a run, if there are any."""
    if errors := {
        result["step"]: result["error"] for result in results if "error" in result
    }:
        raise RuntimeError(f"Some steps could not be done: {errors}")


class WaveStore:
    """Versioned store of cleaned and pooled waves under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, codebook: Codebook = BASE_CODEBOOK
    ):
        self.spark = spark
        self.root = root
        self.codebook = codebook

    def _versions(self, step: Step) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root}/{step}")

    def folder(self, step: Step) -> str | None:
        """Return the current output directory for a year or 'pool', or None if the step has never completed."""
        return self._versions(step).current()

    def table(self, step: Step, name: str) -> DataFrame:
        """Read the current 'analysis', 'modelling' or 'quality' table for a year or 'pool'."""
        version_dir = self.folder(step)
        if version_dir is None:
            raise MissingWaveError(f"{self.root} holds no finished output for {step}.")
        return self.spark.read.parquet(f"{version_dir}/{name}")

    def summary(self, step: Step = "runs"):
        """Read the JSON summary for a year, 'pool' or the latest run (default). Return None if there is none."""
        version_dir = self.folder(step)
        return (
            None
            if version_dir is None
            else read_json(self.spark, f"{version_dir}/summary.json")
        )

    def _shape(self, df: DataFrame, path: str, n_rows: float) -> dict:
        n_bytes = size_in_bytes(self.spark, path)
        return {
            "path": path,
            "rows": int(n_rows),
            "columns": len(df.columns),
            "bytes": n_bytes,
        }

    def clean_year(self, year: int, raw: DataFrame) -> dict:
        """Clean and store one wave, replacing that year's previous outputs, and return its summary."""
        start_time = time.monotonic()
        codebook = self.codebook
        weight_col = self.codebook.design.weight
        with self._versions(year).publish() as version_dir:
            # Collect recoding counts with an Observation during cleaning, so the raw wave is scanned only once.
            count_exprs = recoding_count_exprs(raw.schema, codebook)
            observation = Observation()
            mean_weight = F.expr(
                f"avg({codebook.cleaned_sql(raw.schema).get(weight_col, 'NULL')}) AS mean"
            )
            observed_df = raw.observe(
                observation,
                F.expr(f"array({', '.join(count_exprs.values())}) AS counts"),
                mean_weight,
            )
            analysis_df = write_table(
                clean_wave(observed_df, year, codebook), f"{version_dir}/analysis"
            )
            raw_columns = [
                name for name in raw.columns if name != codebook.layout_column
            ]
            modelling_df = build_modelling_table(
                add_missing_columns(analysis_df, [weight_col]),
                codebook,
                weight_col,
                observation.get["mean"],
            )

            def write_report() -> dict:
                report_dfs = (
                    recoding_report(
                        self.spark, dict(zip(count_exprs, observation.get["counts"]))
                    ),
                    validation_report(analysis_df, codebook),
                    wave_report(analysis_df, raw_columns, codebook),
                )
                return _collect_report_metrics(
                    write_table(union_all(report_dfs), f"{version_dir}/quality"),
                    _SUMMARY_SECTIONS,
                )

            metrics, _ = run_concurrently(
                self.spark,
                write_report,
                lambda: modelling_df.write.parquet(f"{version_dir}/modelling"),
            )
            n_rows = metrics["overview"]["all"]["rows"]
            summary = {
                "raw": {
                    "rows": int(metrics["raw"]["all"]["rows"]),
                    "columns": len(raw_columns),
                },
                "n_recoded": int(
                    sum(
                        variable["n_recoded"]
                        for variable in metrics["recoded"].values()
                    )
                ),
                "analysis": self._shape(analysis_df, f"{version_dir}/analysis", n_rows),
                "modelling": self._shape(
                    modelling_df, f"{version_dir}/modelling", n_rows
                ),
                "weights": metrics["weight"][weight_col]
                | metrics["weight_shape"][weight_col],
                "design": metrics["design"],
                "warnings": _build_warnings(metrics["design"], metrics["range"]["all"]),
                **_get_timing(start_time),
            }
            write_json(self.spark, f"{version_dir}/summary.json", summary)
        for warning in summary["warnings"]:
            log.warning("Wave %s: %s", year, warning)
        return summary

    def _mean_weight(self, sources: dict[int, str]) -> float:
        """Compute the mean weight of the source waves from their summaries, or 0 if they have no weights."""
        weight_sum, n_weights = 0.0, 0
        for source_dir in sources.values():
            summary = read_json(self.spark, f"{source_dir}/summary.json")
            if summary["weights"]["sum"] is not None:
                weight_sum += summary["weights"]["sum"]
                n_weights += (
                    summary["analysis"]["rows"]
                    - summary["design"][self.codebook.design.weight]["n_null"]
                )
        return weight_sum / max(n_weights, 1)

    def _reported_nulls(
        self, sources: dict[int, str], columns: Sequence[str]
    ) -> dict[str, int]:
        """Sum null counts from the source waves' quality reports for the shared raw and flag columns in `columns`."""
        reports_df = self.spark.read.parquet(
            *(f"{source_dir}/quality" for source_dir in sources.values())
        )
        flags = self.codebook.flags
        section_expr = F.when(F.col("var_name").isin(flags), "flags").otherwise(
            "missing"
        )
        counts_df = reports_df.filter(
            (F.col("section") == section_expr) & (F.col("metric") == "n_null")
        )
        totals_df = counts_df.groupBy("var_name").sum("metric_value")
        null_counts = dict(
            collect_bounded(totals_df, _MAX_SUMMARY_FIGURES, "columns with nulls")
        )
        derived_cols = {
            WAVE_COL,
            POOLED_WEIGHT,
            *(variable.name for variable in self.codebook.derived),
        } - set(flags)
        return {
            name: int(null_counts.get(name, 0))
            for name in columns
            if name not in derived_cols
        }

    def pool(self, years: Sequence[int]) -> dict:
        """Pool the stored waves of `years`, replacing any previous pool, and return its summary."""
        start_time = time.monotonic()
        weight_col = self.codebook.design.weight
        sources = {year: self.folder(year) for year in years}
        if missing_years := [
            str(year) for year, source_dir in sources.items() if source_dir is None
        ]:
            raise MissingWaveError(
                f"Cannot pool: no cleaned wave for {', '.join(missing_years)}."
            )
        waves = map_concurrently(
            self.spark,
            lambda year: self.spark.read.parquet(f"{sources[year]}/analysis"),
            years,
        )
        pooled_df = pool_waves(dict(zip(years, waves)), weight_col)
        modelling_df = build_modelling_table(
            pooled_df,
            self.codebook,
            POOLED_WEIGHT,
            self._mean_weight(sources) / len(years),
        )
        null_counts = self._reported_nulls(sources, pooled_df.columns)
        with self._versions(POOL).publish() as version_dir:
            report_df = pool_report(pooled_df, years, weight_col, null_counts)
            metrics, _, _ = run_concurrently(
                self.spark,
                lambda: _collect_report_metrics(
                    write_table(report_df, f"{version_dir}/quality"), ["waves"]
                ),
                lambda: write_by_wave(pooled_df, f"{version_dir}/analysis", years),
                lambda: write_by_wave(modelling_df, f"{version_dir}/modelling", years),
            )
            totals = metrics["waves"][POOLED]
            weight_ratio = totals["weight_ratio"]
            if weight_ratio is not None and not math.isclose(
                weight_ratio, 1 / len(years), rel_tol=1e-6
            ):
                raise ValueError(
                    f"Pooled weights sum to {weight_ratio} of the originals instead of 1/{len(years)}."
                )
            summary = {
                "sources": {
                    str(year): source_dir for year, source_dir in sources.items()
                },
                "analysis": self._shape(
                    pooled_df, f"{version_dir}/analysis", totals["n_rows"]
                ),
                "modelling": self._shape(
                    modelling_df, f"{version_dir}/modelling", totals["n_rows"]
                ),
                "waves": metrics["waves"],
                **_get_timing(start_time),
            }
            write_json(self.spark, f"{version_dir}/summary.json", summary)
        return summary

    def add_wave(self, year: int, raw: DataFrame) -> dict:
        """Add or replace one year and pool it with the previously pooled years, without cleaning those again."""
        previous_summary = self.summary(POOL)
        self.clean_year(year, raw)
        return self.pool(
            sorted(
                {
                    year,
                    *map(int, previous_summary["sources"] if previous_summary else ()),
                }
            )
        )

    def _attempt_year(self, year: int, source: WaveSource, resume: bool) -> dict:
        if resume and (previous_summary := self.summary(year)):
            return {"step": str(year), "status": "kept", **previous_summary}
        try:
            return {
                "step": str(year),
                "status": "written",
                **self.clean_year(year, source(year)),
            }
        except Exception as error:
            log.exception("Wave %s failed; the other waves go on.", year)
            return {
                "step": str(year),
                "status": "failed",
                "error": f"{type(error).__name__}: {error}",
            }

    def _attempt_pool(
        self, years: Sequence[int], results: Sequence[dict], resume: bool
    ) -> dict:
        if failed_steps := [
            result["step"] for result in results if result["status"] == "failed"
        ]:
            return {
                "step": POOL,
                "status": "refused",
                "error": f"Cannot pool without {', '.join(failed_steps)}.",
            }
        previous_summary = self.summary(POOL)
        if (
            resume
            and previous_summary
            and previous_summary["sources"]
            == {str(year): self.folder(year) for year in years}
        ):
            return {"step": POOL, "status": "kept", **previous_summary}
        try:
            return {"step": POOL, "status": "written", **self.pool(years)}
        except Exception as error:
            log.exception("Pooling failed.")
            return {
                "step": POOL,
                "status": "failed",
                "error": f"{type(error).__name__}: {error}",
            }

    def run(
        self,
        source: WaveSource,
        years: Sequence[int],
        pool: bool = False,
        resume: bool = False,
    ) -> list[dict]:
        """Clean the years concurrently, optionally pool them, then store and return each step's result.

        A step's status is 'written' or 'failed'; the pool step is 'refused' if any wave failed. With
        `resume`, steps completed by a previous run are skipped and reported as 'kept'.
        """
        results = map_concurrently(
            self.spark, lambda year: self._attempt_year(year, source, resume), years
        )
        if pool:
            results.append(self._attempt_pool(years, results, resume))
        with self._versions("runs").publish() as version_dir:
            write_json(self.spark, f"{version_dir}/summary.json", results)
        return results
