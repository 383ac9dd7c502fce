"""Spark data pipelines for a video service's machine learning platform."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
