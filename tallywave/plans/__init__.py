"""Spark jobs for the study. Each takes a SparkSession and a data directory and returns its main table.

Jobs that write output also accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `<topic>_sql` module holds the DuckDB reference queries used to test the jobs in `<topic>` with exact results.
"""
