"""Cleaning, profiling and modelling of tabular, sensor and text data on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value with the tasks that call them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
