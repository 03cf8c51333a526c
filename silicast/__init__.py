"""Forecasting slow laboratory quality results from fast plant sensors, as Spark DataFrame jobs."""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (batch kernels, per-series recursions) is
# shipped with the task by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
