"""Operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
