"""Cleaning, pooling, estimation and modelling of weighted multi-year health survey data on Spark."""

import sys

from pyspark import cloudpickle

# Serialise helpers by value with each task, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
