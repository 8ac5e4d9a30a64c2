"""Features, forecasts and reports for strength-training logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
