"""Command-line interface: `python -m tallywave <command>`. Set Spark options in `PYSPARK_SUBMIT_ARGS`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tallywave import plans
from tallywave.plans.stored_trees import load_ensembles
from tallywave.plans.wave_store import WaveStore
from tallywave.runtime import build_session, map_concurrently
from tallywave.sources.record_store import RecordStore
from tallywave.sources.tables import (
    MissingWaveError,
    read_table,
    read_wave,
    write_table,
)
from tallywave.streaming import deliveries, interviews
from tallywave.streaming.state import with_few_state_partitions
from tallywave.study import YEARS


def _convert(spark: SparkSession, args: argparse.Namespace) -> int:
    def convert_wave(year: int) -> None:
        write_table(
            read_wave(spark, args.data_dir, year), f"{args.out_dir}/wave_{year}.parquet"
        )

    map_concurrently(spark, convert_wave, args.years)
    return 0


def _clean(spark: SparkSession, args: argparse.Namespace) -> int:
    wave_reader = partial(read_wave, spark, args.data_dir)
    step_results = WaveStore(spark, args.store).run(
        wave_reader, args.years, args.pool, args.resume
    )
    for result in step_results:
        detail = result.get("error") or "{rows:,} rows, {columns} columns".format(
            **result["analysis"]
        )
        print(f"{result['step']}: {result['status']} ({detail})")
    return int(any("error" in result for result in step_results))


def _pool(spark: SparkSession, args: argparse.Namespace) -> int:
    print(
        "pool: {rows:,} rows in {path}".format(
            **WaveStore(spark, args.store).pool(args.years)["analysis"]
        )
    )
    return 0


def _add_wave(spark: SparkSession, args: argparse.Namespace) -> int:
    summary = WaveStore(spark, args.store).add_wave(
        args.year, read_wave(spark, args.data_dir, args.year)
    )
    print("pool: {rows:,} rows in {path}".format(**summary["analysis"]))
    return 0


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    print(
        "merged"
        if RecordStore(spark, args.store).merge(spark.read.parquet(args.deliveries))
        else "nothing new"
    )
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    sink_args = (args.out_dir, args.every)
    if args.kind == "deliveries":
        delivery_stream = spark.readStream.schema(deliveries.DELIVERY_SCHEMA).parquet(
            args.landing
        )
        # The ledger must exist before the outcomes stream reads it. In a one-off run it must also be complete.
        deliveries.start_ledger(delivery_stream, args.out_dir).awaitTermination()
        queries = [deliveries.start_outcomes(spark, *sink_args)]
        if args.every:
            queries.append(deliveries.start_ledger(delivery_stream, *sink_args))
    else:
        schema = read_wave(spark, args.data_dir, args.year).schema
        raw_df = (
            with_few_state_partitions(spark)
            .readStream.schema(schema)
            .parquet(args.landing)
        )
        query_starters = {
            "cleaning": lambda: interviews.start_cleaning(
                raw_df, args.year, *sink_args
            ),
            "quality": lambda: interviews.start_monthly_quality(raw_df, *sink_args),
            "rates": lambda: interviews.start_state_rates(
                raw_df, read_table(spark, args.data_dir, "states"), *sink_args
            ),
            "scoring": lambda: interviews.start_scoring(
                raw_df,
                args.year,
                load_ensembles(spark, args.data_dir)["boosted"],
                *sink_args,
            ),
        }
        queries = [query_starters[args.kind]()]
    while not any(query.awaitTermination(1) for query in queries):
        pass
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("out_dir", "model_dir")
        if name in job_params
    }
    result_df = job(spark, args.data_dir, **options)
    if args.out_dir and "out_dir" not in job_params:
        result_df = write_table(result_df, f"{args.out_dir}/{job.__name__}")
    result_df.orderBy(*result_df.columns).show(args.rows, truncate=False)
    return 0


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs in `plans`, keyed by 'module.function'.

    A job is a public function that requires only `spark` and `data_dir` and returns a DataFrame.
    """
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required_params = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if (
                is_public
                and required_params == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            ):
                jobs[f"{module_info.name}.{name}"] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywave",
        description="Clean, pool and analyse yearly health interviews.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable,
        description: str,
        *path_args: str,
        years: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if years:
            subparser.add_argument(
                "--years",
                type=int,
                nargs="+",
                default=YEARS,
                help="default: all of the study's",
            )
        return subparser

    add_command(
        "convert",
        _convert,
        "turn wave_<year>.xpt into wave_<year>.parquet",
        "data_dir",
        "out_dir",
        years=True,
    )
    clean = add_command(
        "clean", _clean, "clean raw waves into a store", "data_dir", "store", years=True
    )
    clean.add_argument("--pool", action="store_true", help="pool the waves afterwards")
    clean.add_argument(
        "--resume",
        action="store_true",
        help="keep the steps that an earlier run finished",
    )
    add_command("pool", _pool, "pool the cleaned waves of a store", "store", years=True)
    add_wave = add_command(
        "add-wave",
        _add_wave,
        "add or replace one year of a store's pool",
        "data_dir",
        "store",
    )
    add_wave.add_argument("year", type=int)
    add_command(
        "merge",
        _merge,
        "merge a Parquet table of deliveries into a record store",
        "deliveries",
        "store",
    )
    stream = add_command(
        "stream",
        _stream,
        "process Parquet files as they land",
        "data_dir",
        "landing",
        "out_dir",
    )
    stream.add_argument(
        "kind", choices=["cleaning", "quality", "rates", "scoring", "deliveries"]
    )
    stream.add_argument(
        "--year",
        type=int,
        default=YEARS[-1],
        help="the wave in data_dir whose schema the files have",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    run = add_command("run", _run, "run a job of tallywave.plans and show its result")
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of those listed below"
    )
    run.add_argument(
        "data_dir",
        help="a folder of raw waves, a store of cleaned ones, or for models a written split",
    )
    run.add_argument("--out-dir", help="a new folder for the job's tables")
    run.add_argument(
        "--model-dir",
        help="the saved network or folder of models, for the jobs that examine them",
    )
    run.add_argument("--rows", type=int, default=60, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return args.action(build_session(), args)
    except MissingWaveError as error:
        print(error, file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
