"""Encoders, classifiers, clustering and model explanations as `pyspark.ml` stages and Spark jobs.

All row processing runs on the executors; only parameters and metrics are collected to the driver.
"""
