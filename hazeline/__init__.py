"""Hazeline: an air-quality data lake and its analytics, written for Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# The package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
