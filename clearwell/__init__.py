"""Ingest, validate, model and analyse drinking-water results with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
